"""Change detection and three-way merge for tables that other jobs may have modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.errors import MergeConflictError
from bidyard.scratch import materialize


def get_changed_rows(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that are new or changed since `previous_df`. Both are keyed by their first column."""
    key = df.columns[0]
    joined = df.join(
        _pack_row_struct(previous_df.select(df.columns), "_before"), key, "left"
    )
    return joined.where(~F.struct(df.columns).eqNullSafe(F.col("_before"))).select(
        df.columns
    )


def three_way_merge(
    base: DataFrame, ours: DataFrame, stored: DataFrame, group_col: str
) -> DataFrame:
    """Apply the inserts, updates and deletes between `base` and `ours` to `stored`.

    The first column is the key. Rows with the same `group_col` value are only valid together, so the merge
    raises `MergeConflictError` if `ours` and `stored` changed the same group in different ways. Rows missing
    from `stored` are inserted.
    """
    key = ours.columns[0]
    joined = _pack_row_struct(base.select(ours.columns), "base").join(
        _pack_row_struct(ours, "ours"), key, "full"
    )
    joined = joined.join(
        _pack_row_struct(stored.select(ours.columns), "stored"), key, "full"
    )
    joined = materialize(joined.withColumn("stored", F.coalesce("stored", "base")))

    def differs(left: str, right: str) -> Column:
        return ~F.col(left).eqNullSafe(F.col(right))

    diffs = joined.where(differs("ours", "stored")).groupBy(
        F.coalesce("ours", "stored")[group_col].alias(group_col)
    )
    both_changed = F.bool_or(differs("ours", "base")) & F.bool_or(
        differs("stored", "base")
    )
    if conflict := diffs.agg(both_changed.alias("conflict")).where("conflict").first():
        raise MergeConflictError(
            f"Another job has changed {group_col} {conflict[group_col]} too. Use a new output folder."
        )
    merged_row = F.when(differs("ours", "base"), F.col("ours")).otherwise(
        F.col("stored")
    )
    return joined.select(merged_row.alias("row")).dropna().select("row.*")


def _pack_row_struct(df: DataFrame, alias: str) -> DataFrame:
    return df.select(df.columns[0], F.struct(df.columns).alias(alias))
