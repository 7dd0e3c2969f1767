"""Compare the core functions with brute-force results on both their small-input and large-input code paths."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from bidyard.functions.clock import (
    floor_time,
    from_event_time,
    moment,
    seconds_between,
    to_event_time,
)
from bidyard.functions.graph import connected_components
from bidyard.functions.joins import range_join
from bidyard.functions.money import average
from bidyard.functions.ordered import (
    SLICE,
    max_before,
    min_after,
    ordered_groups,
    sum_after,
    sum_before,
)
from bidyard.functions.sieve import KeyBitmapFilter
from bidyard.functions.timeline import MAX_INLINE_ENTRIES, Timeline
from tests.support.tables import assert_same_rows, settings, to_tuples


def generate_skewed_rows(num_rows: int) -> list[tuple]:
    """Generate (key, time, id, value) rows in which two hot keys dominate and a third of the times are tied."""
    rng = Random(7)
    keys = [0] * 20 + [5] * 10 + list(range(20))
    times = [50] * 50 + list(range(100))
    values = [None] * 17 + list(range(-5, 12))
    return [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice(values))
        for row_id in range(num_rows)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_slices(spark, small_slices, keys):
    rows = generate_skewed_rows(400)
    value = F.col("value")
    groups = ordered_groups(
        spark.createDataFrame(rows, "key int, time int, id int, value int"),
        keys,
        ["time", "id"],
    )
    totals = groups.running(
        a=sum_before(value), b=max_before(value), c=sum_after(value), d=min_after(value)
    )

    def compute_expected_row(row: tuple) -> tuple:
        group_rows = [
            other
            for other in rows
            if other[3] is not None and (not keys or other[0] == row[0])
        ]
        before = [other[3] for other in group_rows if other[1:3] < row[1:3]]
        after = [other[3] for other in group_rows if other[1:3] > row[1:3]]
        return (
            *row,
            sum(before),
            max(before, default=None),
            sum(after),
            min(after, default=None),
        )

    assert_same_rows(totals.rows, map(compute_expected_row, rows))


def test_only_hot_groups_are_sliced_and_slice_size_is_bounded(spark, small_slices):
    df = spark.createDataFrame(
        generate_skewed_rows(400), "key int, time int, id int, value int"
    )
    groups = ordered_groups(df, ["key"], ["time", "id"])
    assert {key for (key,) in to_tuples(groups.sliced.select("key"))} == {0, 5}
    assert (
        max(size for _, size in to_tuples(groups.sliced.groupBy(SLICE).count()))
        <= 2 * 25
    )
    assert max(size for _, size in to_tuples(groups.whole.groupBy("key").count())) <= 25


@pytest.mark.parametrize(
    "length, limit", [(0, 64), (3, 64), (64, 64), (65, 64), (MAX_INLINE_ENTRIES,) * 2]
)
def test_timeline_attaches_latest_and_next_entries(
    spark, small_slices, monkeypatch, length, limit
):
    monkeypatch.setattr("bidyard.functions.timeline.MAX_INLINE_ENTRIES", limit)
    entries = [(None if i == 1 else -i, 3 * i) for i in range(length)]
    timeline = Timeline(
        spark.createDataFrame(entries, "note int, since long"), ["since"]
    )
    times = range(-2, 3 * length + 2)
    null_entry = (None, None)
    df = spark.range(times.start, times.stop)
    expected_latest = [
        (
            time,
            *next((entry for entry in entries[::-1] if entry[1] <= time), null_entry),
        )
        for time in times
    ]
    expected_next = [
        (time, *next((entry for entry in entries if entry[1] > time), null_entry))
        for time in times
    ]
    assert_same_rows(timeline.attach_latest(df, F.col("id")), expected_latest)
    assert_same_rows(timeline.attach_next(df, F.col("id")), expected_next)
    assert timeline.attach_next(df, F.col("id")).where("since = 0").count() == min(
        2, 2 * length
    )


def test_range_join_matches_each_point_once_per_range(spark, small_slices):
    rng = Random(3)
    points = generate_skewed_rows(900)
    bounds = [0, 50, 50, 51, 80, 99]
    ranges = [
        (rng.choice([0, 0, 5, 7, 99]), range_id, *rng.choices(bounds, k=2))
        for range_id in range(60)
    ]
    joined_df = range_join(
        spark.createDataFrame(ranges, "key int, name int, low int, high int"),
        spark.createDataFrame(points, "key int, time int, id int, value int"),
        ["key"],
        between=("low", "high"),
        order=("time", "id"),
    )
    expected_rows = []
    for key, range_id, low, high in ranges:
        matches = sorted(
            (
                point[1:3]
                for point in points
                if point[0] == key and low <= point[1] <= high
            ),
            reverse=True,
        )
        expected_rows += [
            (range_id, point_id, points_after)
            for points_after, (_, point_id) in enumerate(matches)
        ]
    assert_same_rows(
        joined_df.select("range.name", "point.id", "points_after"), expected_rows
    )


def test_connected_components_labels_long_chain_and_star_graph(spark):
    chain = Random(5).sample(range(-1000, 1000), 2000)
    pairs = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 3000)),
        (7001, 7000),
    ]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high long, low long"
    ).repartition(8)
    # Disable AQE coalescing, or the edges would soon end up in one partition and be resolved by a single task.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labelled_df = connected_components(edges_df)
    components = [chain, [5000, *range(2000, 3000)], [7000, 7001]]
    assert_same_rows(
        labelled_df,
        [(node, min(component)) for component in components for node in component],
    )


def test_average_rounds_half_up_without_double_rounding(spark):
    cases = [
        ("0.0001", 2),
        ("-0.0001", 2),
        ("1", 3),
        ("-2", 3),
        ("0", 5),
        ("999999999999999.9999", 1),
    ]
    cases += [
        ("49999999.9999", 10**12),
        ("50000000", 10**12),
        ("123456789012345678901234.5678", 10**10 + 7),
    ]
    df = spark.createDataFrame(
        [(Decimal(amount), count) for amount, count in cases],
        "amount decimal(38,4), n long",
    )
    with localcontext(prec=60):
        expected = [
            ((Decimal(amount) / count).quantize(Decimal("0.0001"), ROUND_HALF_UP),)
            for amount, count in cases
        ]
    assert to_tuples(df.select(average(F.col("amount"), F.col("n")))) == expected


@pytest.mark.parametrize(
    "time",
    [
        datetime(
            2024, 3, 10, 2, 30, 0, 1
        ),  # DST gap: does not exist in the session time zone
        datetime(
            2024, 11, 3, 1, 59, 59, 999999
        ),  # DST overlap: ambiguous in the session time zone
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, time):
    result_df = spark.range(1).select(
        floor_time(moment(time), timedelta(hours=1)).alias("hour"),
        from_event_time(to_event_time(moment(time))).alias("second"),
        seconds_between(
            moment(time - timedelta(days=1, microseconds=999999)), moment(time)
        ).alias("day"),
    )
    assert to_tuples(result_df) == [
        (
            time.replace(minute=0, second=0, microsecond=0),
            time.replace(microsecond=0),
            86_400,
        )
    ]


def test_bitmap_filter_matches_all_keys_with_few_false_positives(spark):
    keys = [(None,), (-(2**63),), *((key,) for key in range(0, 5000, 7))]
    df = spark.createDataFrame(
        [*keys[:2], *((key,) for key in range(5000))], "key long"
    )
    matched_df, unmatched_df = KeyBitmapFilter(
        spark.createDataFrame(keys, "key long"), "key"
    ).split(df)
    assert (
        set(keys) <= set(to_tuples(matched_df)) and matched_df.count() < len(keys) + 5
    )
    assert_same_rows(matched_df.union(unmatched_df), df)
