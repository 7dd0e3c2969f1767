"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task, which is a bottleneck when keys are skewed.
`ordered_groups` therefore range-partitions hot groups into consecutive slices. Each slice is scanned in
its own task, and a summary of one row per slice carries the aggregates across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidyard.scratch import checkpoint

SLICE = "_slice"

# Groups with more rows than this setting are split into slices of about that size. A single task
# processes a smaller group in seconds, so slicing it is not worth the overhead.
SLICE_ROWS_SETTING = "spark.bidyard.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000

# The slice size grows to stay within this limit, which bounds the number of both slices and hot groups.
MAX_SLICES = 20_000


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following each row in its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return self.aggregate(self.value).over(
            _build_window_spec(keys, order, self.looks_ahead)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows (0 for the first row)."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows (0 for the last row)."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows. Acts like `lag` on a struct that starts with the order columns."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=False)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows. Acts like `lead` on a struct that starts with the order columns."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`. Tied rows share a slice and have no defined order.

    `whole` holds the groups that fit in one task. `sliced` holds the hot groups, if any, with one
    sorted partition per slice, numbered in order by the `SLICE` column. A slice may span a group
    boundary.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE))
        )

    def where(self, condition: Column) -> OrderedGroups:
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate."""
        unsliced = self.whole.withColumns(
            {
                name: agg.merge(agg.over(self.keys, self.order), F.lit(None))
                for name, agg in aggregates.items()
            }
        )
        sliced = None if self.sliced is None else self._run_across_slices(aggregates)
        return replace(self, whole=unsliced, sliced=sliced)

    def _run_across_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        slice_keys = [*self.keys, SLICE]
        agg_cols, carry_cols, merged_cols = [], [], {}
        for name, agg in aggregates.items():
            agg_cols.append(agg.aggregate(agg.value).alias(name))
            carry_cols.append(
                agg._replace(value=F.col(name)).over(self.keys, [SLICE]).alias(name)
            )
            merged_cols[name] = agg.merge(
                agg.over(slice_keys, self.order), F.col("_carry")[name]
            )
        carry = (
            self.sliced.groupBy(slice_keys)
            .agg(*agg_cols)
            .select(*slice_keys, F.struct(carry_cols).alias("_carry"))
        )
        # Safe to broadcast: one row per slice plus one per hot group, at most 2 * MAX_SLICES.
        return (
            self.sliced.join(F.broadcast(carry), slice_keys)
            .withColumns(merged_cols)
            .drop("_carry")
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
    keep_dups: bool = True,
) -> OrderedGroups:
    """Group `df` by `keys` and split hot groups into slices. With no keys, all rows form one group.

    Group sizes are counted first. If `df` is expensive to compute, pass a cheaper DataFrame with the same
    keys and similar row counts per key as `sized_by`. If `keep_dups` is false, hot groups are deduplicated
    first, since identical rows cannot be split across slices.
    """
    sizing_df = df if sized_by is None else sized_by
    row_count = sizing_df.count()
    min_slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    slice_rows = max(min_slice_rows, ceil(row_count / MAX_SLICES))
    if row_count <= slice_rows:
        return OrderedGroups(keys, order, df)

    hot_groups = checkpoint(
        sizing_df.groupBy(*keys).count().where(F.col("count") > slice_rows)
    )
    hot_row_count = hot_groups.agg(F.sum("count")).first()[0]
    if not hot_row_count:
        return OrderedGroups(keys, order, df)

    unsliced, hot_rows = df.limit(0), df
    if keys:
        # Safe to broadcast: each hot group holds over 1 / MAX_SLICES of the rows, so there are fewer than MAX_SLICES.
        hot_keys = F.broadcast(hot_groups.drop("count"))
        unsliced = df.join(hot_keys, list(keys), "left_anti")
        hot_rows = df.join(hot_keys, list(keys), "left_semi")
    sliced = (
        (hot_rows if keep_dups else hot_rows.distinct())
        .repartitionByRange(ceil(hot_row_count / slice_rows), *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn(SLICE, F.spark_partition_id())
    )
    # Spark resamples the range boundaries for every job, so checkpoint to keep the slices stable.
    return OrderedGroups(keys, order, unsliced, checkpoint(sliced))


def top_rows(
    df: DataFrame, sort_col: str, tiebreakers: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the `limit` rows with the highest `sort_col`, ranked from 1. `tiebreakers` sort ascending."""
    top_df = df.orderBy(F.desc(sort_col), *tiebreakers).limit(limit)
    sort_struct = F.struct(
        -F.col(sort_col), *tiebreakers, F.struct(df.columns).alias("row")
    )
    ranked = top_df.agg(F.sort_array(F.collect_list(sort_struct)).alias("ranked"))
    return ranked.select(F.posexplode("ranked")).select(
        (F.col("pos") + 1).alias(rank_col), "col.row.*"
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    # Spark recomputes an unbounded following frame for every row, so use a preceding frame in reverse order.
    direction = F.desc if looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
