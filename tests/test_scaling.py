"""Test query plan properties that affect scalability on a cluster."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import bidyard
from bidyard.functions.joins import (
    join_aggregated,
    join_lookup,
    build_pruning_filter,
    range_join,
)
from bidyard.functions.ordered import ordered_groups
from bidyard.operators.auctions import history, sequencing
from bidyard.operators.auctions.replay import replay
from bidyard.plans import call_log, procedures, site_selection
from bidyard.sources.tables import Tables
from tests.support import expected
from tests.support.tables import (
    assert_same_rows,
    get_query_plan,
    settings,
    to_tuples,
    write_tables,
)

START = datetime(2024, 11, 20)

SCALED_DOWN_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


def test_join_aggregated_uses_skew_join_for_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(90_000, numPartitions=8).withColumn("key", key)
    with settings(spark, SCALED_DOWN_CLUSTER_CONF):
        joined_df = join_aggregated(df, df.groupBy("key").count(), "key")
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals_df.toArrow()
    assert "skew=true" in get_query_plan(totals_df)


def test_procedure_pushes_down_filters_and_prunes_columns(spark, sample):
    plan = get_query_plan(procedures.check_listings(spark, sample))
    assert "EqualTo(op,list)" in plan and "EqualTo(auction_status,Active)" in plan
    assert "struct<call_id:bigint,op:string,product_id:bigint>" in plan


def test_settings_are_attached_without_a_join(spark, sample):
    assert "Join" not in get_query_plan(procedures.attach_rules(spark, sample))


def test_country_and_customer_filters_are_pushed_down(spark, sample):
    plan = get_query_plan(site_selection.city_demand(spark, sample))
    assert "EqualTo(country_code,US)" in plan and "IsNull(store_id)" in plan
    assert "address_line" not in plan and "postal_code" not in plan


def test_rankings_apply_top_n_per_partition_first(spark, sample):
    assert "TakeOrderedAndProject" in get_query_plan(
        site_selection.top_resellers(spark, sample)
    )
    assert "row_number(), 30, Partial" in get_query_plan(
        site_selection.site_choice_by_year(spark, sample)
    )


def test_yearly_trend_date_filter_is_pushed_down(spark, sample):
    trend_df = site_selection.site_yearly_trend(spark, sample)
    trend_df.toArrow()
    assert "GreaterThanOrEqual(order_date" in get_query_plan(trend_df)


def test_only_state_dependent_calls_are_processed_sequentially(
    spark, awkward, monkeypatch
):
    input_dfs = []
    monkeypatch.setattr(
        sequencing,
        "ordered_groups",
        lambda *args: input_dfs.append(args[0]) or ordered_groups(*args),
    )
    replay(Tables(spark, awkward))
    op_error_pairs = set(to_tuples(input_dfs[0].select("op", "error_code")))
    assert op_error_pairs == {
        ("stored", None),
        ("list", None),
        ("list", 50003),
        ("bid", None),
        ("cancel", None),
    }


def test_hot_product_passes_prune_partitions_by_slice(
    spark, tmp_path, small_slices, monkeypatch
):
    def make_call(call_id: int) -> tuple:
        timestamp = START + timedelta(seconds=call_id)
        return call_id, timestamp, timestamp, ["list", "bid"][call_id % 2], 1, 7

    def spy_try_slices(df, entries):
        passes.append((len(entries), get_query_plan(df), df.rdd.getNumPartitions()))
        return original_try_slices(df, entries)

    calls = list(map(make_call, range(200)))
    products = [(1, None, Decimal("3.70"), True)]
    data_dir = write_tables(
        tmp_path, auction_calls=calls, products=products, customer_accounts=[(7,)]
    )
    passes = []
    original_try_slices = sequencing._try_slices
    monkeypatch.setattr(sequencing, "_try_slices", spy_try_slices)
    assert_same_rows(
        call_log.replay_call_outcomes(spark, data_dir),
        expected.replay_call_outcomes(data_dir),
    )
    assert len(passes) > 4 and sum(num_slices for num_slices, _, _ in passes) <= 4 * 8
    assert all(
        re.search(r"PartitionFilters: .*_slice", plan) and num_tasks == num_slices
        for num_slices, plan, num_tasks in passes[1:]
    )


@pytest.mark.parametrize("asked_first, active_only", [(True, False), (False, True)])
def test_history_range_join_excludes_later_bids_and_closed_auctions(
    spark, tmp_path, monkeypatch, asked_first, active_only
):
    def make_call(call_id: int, op: str) -> tuple:
        return (
            call_id,
            START,
            START,
            op,
            1,
            7,
            None,
            None,
            START,
            START + timedelta(days=1),
            active_only,
        )

    auction_ops = ["list", *["bid"] * 300, "cancel"]
    history_ops = ["history"] * 300
    calls = [
        make_call(*args)
        for args in enumerate(
            history_ops + auction_ops if asked_first else auction_ops + history_ops
        )
    ]
    data_dir = write_tables(
        tmp_path,
        auction_calls=calls,
        products=[(1, None, Decimal(999))],
        customer_accounts=[(7,)],
    )
    joined_dfs = []
    monkeypatch.setattr(
        history,
        "range_join",
        lambda *args: joined_dfs.append(range_join(*args)) or joined_dfs[-1],
    )
    assert (
        call_log.bid_history_at_call_time(spark, data_dir).isEmpty()
        and joined_dfs[0].isEmpty()
    )


def test_as_of_lookup_avoids_fan_out_across_product_versions(spark, small_slices):
    calls = [(call_id, call_id // 2, 1) for call_id in range(100)]
    calls += [(100, 5, 2), (101, 6, 2), (102, 9, 3), (103, 9, None)]
    versions = [(1, ts, price) for ts in range(3, 60, 2) for price in (-ts, None)] + [
        (2, 6, 70),
        (4, 0, 80),
    ]
    joined_df = join_lookup(
        spark.createDataFrame(calls, "call_id long, called_at long, product_id long"),
        spark.createDataFrame(versions, "product_id long, known_from long, price long"),
        "product_id",
    )

    def get_price_as_of(called_at: int, product_id: int | None) -> int | None:
        known_prices = [
            row[2]
            for row in versions
            if row[0] == product_id and row[1] <= called_at and row[2] is not None
        ]
        return known_prices[-1] if known_prices else None

    assert_same_rows(joined_df, [(*call, get_price_as_of(*call[1:])) for call in calls])
    assert not re.search("Join.*known_from", get_query_plan(joined_df))


def test_batch_key_pruning_filter_is_pushed_down(spark, sample):
    batch_df = spark.createDataFrame([(3,), (10**9,)], "order_id long")
    assert to_tuples(
        spark.range(10)
        .toDF("order_id")
        .where(build_pruning_filter(batch_df, "order_id"))
    ) == [(3,)]
    assert "LessThanOrEqual(order_id,3)" in get_query_plan(
        Tables(spark, sample).order_details.where(
            build_pruning_filter(batch_df, "order_id")
        )
    )


def test_executors_do_not_need_the_package_installed(awkward, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(bidyard.__file__).parents[1])!r})
from bidyard.plans import auction_reports, call_log
from bidyard.session import build_session
spark = build_session("local[4]", {{"spark.bidyard.sliceRows": "150", "spark.sql.shuffle.partitions": "4"}})
auction_reports.rival_bidder_groups(spark, {awkward!r})
print(call_log.replay_call_outcomes(spark, {awkward!r}, "output").count())
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split()[-1:] == [
        str(len(expected.replay_call_outcomes(awkward)))
    ], result.stderr[-3000:]


def test_history_skips_range_join_for_low_volume_customers(spark, awkward, monkeypatch):
    monkeypatch.setattr(
        history, "range_join", lambda *args: pytest.fail("No customer is busy.")
    )
    assert_same_rows(
        call_log.bid_history_at_call_time(spark, awkward),
        expected.bid_history_at_call_time(awkward),
    )


def test_history_matches_reference_for_high_volume_customers(
    spark, awkward, small_slices, monkeypatch
):
    monkeypatch.setattr(history, "PAIRS_PER_ROW", 1)
    assert_same_rows(
        call_log.bid_history_at_call_time(spark, awkward),
        expected.bid_history_at_call_time(awkward),
    )
