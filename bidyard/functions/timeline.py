"""As-of joins that match each row to the latest or next entry of a timeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.ordered import max_before, min_after, ordered_groups
from bidyard.scratch import materialize

# Enough for half a year of hourly sweeps.
MAX_INLINE_ENTRIES = 4095


class Timeline:
    """Entries with timestamp and numeric columns, sorted by `order` columns that form a unique, non-null key.

    The entries are inlined in the query plan as sorted arrays, so a lookup is a binary search with no join
    or shuffle. Above `MAX_INLINE_ENTRIES`, they are unioned and sorted with the input rows instead.
    """

    def __init__(self, entries: DataFrame, order: Sequence[str]):
        self._entries = entries
        self._order = list(order)
        self._types = dict(entries.dtypes)
        string_cols = [
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in entries.columns
        ]
        self._head = (
            entries.orderBy(*order)
            .limit(MAX_INLINE_ENTRIES + 1)
            .select(*string_cols)
            .collect()
        )

    def first(self, column: str) -> Column:
        """Return `column` from the first entry, or null if the timeline is empty."""
        return F.expr(self._value(column, "0"))

    def attach_latest(self, df: DataFrame, *as_of: Column) -> DataFrame:
        """Add the columns of the last entry at or before `as_of`, or nulls if there is none."""
        return self._attach(df, as_of, looks_ahead=False)

    def attach_next(self, df: DataFrame, *as_of: Column) -> DataFrame:
        """Add the columns of the first entry strictly after `as_of`, or nulls if there is none."""
        return self._attach(df, as_of, looks_ahead=True)

    def _attach(
        self, df: DataFrame, as_of: Sequence[Column], looks_ahead: bool
    ) -> DataFrame:
        lookup_key = F.struct(
            [value.alias(name) for value, name in zip(as_of, self._order, strict=True)]
        )
        lookup_fn = (
            self._sort_in if len(self._head) > MAX_INLINE_ENTRIES else self._inline
        )
        return lookup_fn(df, lookup_key, looks_ahead)

    def _inline(
        self, df: DataFrame, lookup_key: Column, looks_ahead: bool
    ) -> DataFrame:
        # Each binary search step finds one bit of the number of entries at or before `_at`. The steps form a
        # single expression, since a filter pushed down through chained projections would grow exponentially.
        entry_count = len(self._head)
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(max(entry_count.bit_length(), 1)))
        )
        probe_fields = ", ".join(
            f"'{name}', {self._value(name, '_known + _step - 1')}"
            for name in self._order
        )
        can_advance = (
            f"_known + _step <= {entry_count} AND named_struct({probe_fields}) <= _at"
        )
        index = F.expr(
            f"aggregate(array({steps}), 0, (_known, _step) -> if({can_advance}, _known + _step, _known))"
        )
        exprs = [
            f"{self._value(name, '_passed' if looks_ahead else '_passed - 1')} AS {name}"
            for name in self._types
        ]
        indexed = df.withColumn("_at", lookup_key).withColumn("_passed", index)
        return indexed.selectExpr("* EXCEPT (_at, _passed)", *exprs)

    def _value(self, column: str, index: str) -> str:
        """Build the SQL expression for `column` of the entry at `index`.

        Spark constant-folds the string into an array, which is far cheaper than parsing an array literal.
        """
        values = ",".join(entry[column] for entry in self._head)
        return f"get(try_cast(split('{values}', ',') AS ARRAY<{self._types[column]}>), {index})"

    def _sort_in(
        self, df: DataFrame, lookup_key: Column, looks_ahead: bool
    ) -> DataFrame:
        value_cols = [name for name in self._types if name not in self._order]
        entries = self._entries.select(
            F.struct(self._order).alias("_at"),
            F.lit(False).alias("_asks"),
            F.struct(*self._order, *value_cols).alias("_entry"),
        )
        # Rows with the same lookup key can be in any order. A hash tiebreaker lets them be split across slices.
        probe_rows = df.withColumns(
            {"_at": lookup_key, "_asks": F.lit(True), "_tie": F.xxhash64(*df.columns)}
        )
        combined = materialize(
            probe_rows.unionByName(entries, allowMissingColumns=True)
        )
        nearest = (min_after if looks_ahead else max_before)(F.col("_entry"))
        with_nearest = (
            ordered_groups(combined, [], ["_at", "_asks", "_tie"])
            .running(_nearest=nearest)
            .rows
        )
        entry_cols = [F.col("_nearest")[name].alias(name) for name in self._types]
        return with_nearest.where("_asks").select(*df.columns, *entry_cols)
