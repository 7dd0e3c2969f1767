"""Join utilities that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.ordered import max_before, ordered_groups, sum_before
from bidyard.scratch import materialize

# `range_join` matches ranges against blocks of 2 ** BLOCK_BITS consecutive points.
BLOCK_BITS = 7

# Maximum number of ranges that `build_pruning_filter` uses to cover a batch's keys.
KEY_RANGES = 32

# Sweep-line event types, ordered so that both range bounds are inclusive.
RANGE_START, POINT, RANGE_END = range(3)


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping `None` inputs and filling missing columns with nulls."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )


def anti_join(
    df: DataFrame, other_df: DataFrame | None, keys: str | list[str]
) -> DataFrame:
    """Return the rows of `df` with no matching keys in `other_df`, or all rows if `other_df` is `None`."""
    return (
        df
        if other_df is None
        else df.join(other_df, keys, "left_anti").select(df.columns)
    )


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a DataFrame that has just been aggregated or joined on the same key.

    Spark would reuse that DataFrame's partitioning, but adaptive query execution splits a skewed join only
    if both sides come directly from a shuffle. Rebalancing the small side keeps the split possible.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` for whether `key` exists in `lookup_df`, where it is unique (see `join_lookup`)."""
    lookup_keys = lookup_df.select(
        key, lookup_df.colRegex("`known_from`"), F.lit(True).alias(flag_col)
    )
    return join_lookup(df, lookup_keys, key).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def join_lookup(calls: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join `calls` to `lookup_df` on `key`, using an as-of join if the lookup table is versioned.

    A versioned table has several rows per key, each valid from its `known_from` until the next version.
    Each call gets the version in effect at `called_at`, with ties resolved to the greatest row. Versions and
    calls are unioned and sorted, so the cost per key is the sum of their row counts rather than the product.
    """
    if "known_from" not in lookup_df.columns:
        return calls.join(lookup_df, key, "left")
    version = F.struct(
        "known_from", F.struct(lookup_df.drop(key, "known_from").columns).alias("row")
    )
    versions = lookup_df.select(
        key, F.col("known_from").alias("called_at"), version.alias("_version")
    )
    has_key = F.col(key).isNotNull()
    # Versions have a null `call_id`, so they sort before calls with the same timestamp.
    groups = ordered_groups(
        union_by_name(calls, versions).where(has_key), [key], ["called_at", "call_id"]
    )
    enriched_calls = groups.running(_held=max_before(F.col("_version"))).rows.where(
        F.col("_version").isNull()
    )
    return union_by_name(
        enriched_calls.select(*calls.columns, "_held.row.*"), calls.where(~has_key)
    )


def find_unmatched_keys(calls: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the keys of calls that `join_lookup` would leave unmatched, without shuffling the call rows."""
    if "known_from" not in lookup_df.columns:
        return anti_join(calls.select(key).distinct(), lookup_df, key)
    # Keys never expire, so it is enough to compare each key's first call with its first version.
    first_calls = calls.groupBy(key).agg(F.min("called_at").alias("called_at"))
    first_seen = first_calls.join(
        lookup_df.groupBy(key).agg(F.min("known_from").alias("known_from")), key, "left"
    )
    return first_seen.where(
        ~F.coalesce(F.col("known_from") <= F.col("called_at"), F.lit(False))
    ).select(key)


def build_pruning_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering every `key` in `batch_df`, for data skipping on files sorted by that key."""
    partitions = (
        batch_df.select(key)
        .repartitionByRange(KEY_RANGES, key)
        .groupBy(F.spark_partition_id())
    )
    predicates = [
        F.col(key).between(low, high)
        for _, low, high in partitions.agg(F.min(key), F.max(key)).collect()
    ]
    return reduce(or_, predicates, F.lit(False))


def upsert(
    target_df: DataFrame | None, updates_df: DataFrame, keys: str | list[str]
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, replacing rows with matching keys and inserting the rest."""
    return (
        updates_df
        if target_df is None
        else updates_df.unionByName(anti_join(target_df, updates_df, keys))
    )


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    between: tuple[str, str],
    order: tuple[str, str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join each range to the points that have the same keys and fall within its inclusive bounds.

    `between` names the lower and upper bound columns, and `ranges` must have no duplicate rows. `order` names
    a point's position column and a unique numeric tiebreaker. The result has the keys, `range` and `point`
    structs of the remaining columns, and `points_after`, the number of later points in the same range.
    See `ordered_groups` for `sized_by`.

    A join on the keys alone would compare every range of a key with all of its points. Instead, the
    points are indexed, each range is converted to a span of indices, and the join is on blocks of
    indices. The cost is then proportional to the input and output sizes.
    """
    (start_col, end_col), (position_col, tiebreaker_col) = between, order
    endpoints = F.array(
        F.struct(F.col(start_col).alias("_at"), F.lit(RANGE_START).alias("_kind")),
        F.struct(F.col(end_col).alias("_at"), F.lit(RANGE_END).alias("_kind")),
    )
    range_struct = F.struct(ranges.drop(*keys).columns)
    range_events = ranges.where(F.col(start_col) <= F.col(end_col)).select(
        *keys,
        F.inline(endpoints),
        F.xxhash64(range_struct).alias("_tie"),
        range_struct.alias("range"),
    )
    point_events = points.select(
        *keys,
        F.col(position_col).alias("_at"),
        F.lit(POINT).alias("_kind"),
        F.col(tiebreaker_col).alias("_tie"),
        F.struct(points.drop(*keys).columns).alias("point"),
    )
    is_point = F.col("_kind") == POINT
    groups = ordered_groups(
        union_by_name(range_events, point_events),
        keys,
        ["_at", "_kind", "_tie"],
        sized_by,
    )
    indexed_events = materialize(
        groups.running(_number=sum_before(is_point.cast("long"))).rows.drop(
            "_at", "_tie"
        )
    )

    block_ids = F.sequence(
        F.shiftright("_first", BLOCK_BITS), F.shiftright("_last", BLOCK_BITS)
    )
    ranges_by_block = (
        indexed_events.where(~is_point)
        .groupBy(*keys, "range")
        .agg(F.min("_number").alias("_first"), (F.max("_number") - 1).alias("_last"))
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("_block", F.explode(block_ids))
    )
    points_by_block = indexed_events.where(is_point).select(
        *keys, "point", "_number", F.shiftright("_number", BLOCK_BITS).alias("_block")
    )
    return (
        ranges_by_block.join(points_by_block, [*keys, "_block"])
        .where(F.col("_number").between(F.col("_first"), F.col("_last")))
        .select(
            *keys,
            "range",
            "point",
            (F.col("_last") - F.col("_number")).alias("points_after"),
        )
    )
