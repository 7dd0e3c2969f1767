"""Test merging into tables already written by earlier runs or other jobs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest

from bidyard.errors import MergeConflictError
from bidyard.operators.auctions import corrections
from bidyard.operators.auctions.replay import replay
from bidyard.operators.auctions.sequencing import deduplicate_sorted_calls
from bidyard.plans import call_log, incremental, procedures
from bidyard.sources.store import TOMBSTONE_COLUMN, TableStore
from bidyard.sources.tables import Tables
from tests.support import expected
from tests.support.tables import (
    assert_same_rows,
    get_query_plan,
    settings,
    to_tuples,
    write_tables,
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 11, day_of_month)


def make_call(call_id: int, day_of_month: int, op: str, product_id: int) -> tuple:
    return call_id, day(day_of_month), day(day_of_month), op, product_id, 7


EXPORTS = {
    "products": [(product_id, None, Decimal(10)) for product_id in (1, 2)],
    "customer_accounts": [(7,)],
    "auctions": [(1, 1, Decimal(1), Decimal(2), day(1), day(8), "Active", Decimal(10))],
    "bids": [(1, 1, 7, Decimal(2), "Active", day(2))],
}


@pytest.mark.parametrize("calls", [[], [make_call(10, 3, "list", 2)]])
def test_replay_preserves_other_jobs_changes_to_unrelated_products(
    spark, tmp_path, output_dir, calls
):
    data_dir = write_tables(tmp_path, auction_calls=calls, **EXPORTS)
    procedures.update_auction_status(spark, data_dir, output_dir, day(9))
    auctions_df = call_log.replay_auctions(spark, data_dir, output_dir).select(
        "auction_id", "auction_status"
    )
    assert_same_rows(
        auctions_df, [(1, "FINISHED by TIME"), *[(10, "Active")] * len(calls)]
    )
    assert to_tuples(
        call_log.replay_bids(spark, data_dir, output_dir).select("bid_status")
    ) == [("Winner",)]


def test_late_listing_retracts_conflicting_listing(spark, tmp_path, output_dir):
    calls = [
        make_call(10, 5, "list", 2),
        make_call(11, 6, "bid", 2),
        make_call(12, 6, "bid", 1),
    ]
    call_log.replay_bids(
        spark,
        write_tables(tmp_path / "before", auction_calls=calls, **EXPORTS),
        output_dir,
    )
    calls += [make_call(13, 4, "list", 2), make_call(14, 4, "cancel", 1)]
    data_dir = write_tables(tmp_path / "after", auction_calls=calls, **EXPORTS)
    assert_same_rows(
        call_log.replay_bids(spark, data_dir, output_dir),
        expected.replay_bids(data_dir),
    )
    assert_same_rows(
        TableStore(spark, output_dir).read("auctions"),
        expected.replay_auctions(data_dir),
    )


def test_replay_raises_merge_conflict_for_product_changed_by_another_job(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path, auction_calls=[make_call(10, 3, "bid", 1)], **EXPORTS
    )
    procedures.update_auction_status(spark, data_dir, output_dir, day(9))
    with pytest.raises(MergeConflictError, match="product_id 1"):
        call_log.replay_bids(spark, data_dir, output_dir)
    assert TableStore(spark, output_dir).read("bids").count() == 1


def test_batch_replays_only_from_its_earliest_call(
    spark, tmp_path, output_dir, monkeypatch
):
    calls = [
        make_call(10, 1, "list", 2),
        *(make_call(10 + i, i, "bid", 2) for i in range(2, 8)),
    ]
    data_dir = write_tables(
        tmp_path, auction_calls=[*calls, make_call(20, 7, "bid", 1)], **EXPORTS
    )
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    replayed_calls = []
    incremental.apply_call_batch(
        store, tables, tables.auction_calls.where("call_id != 16"), 1
    )
    monkeypatch.setattr(
        corrections,
        "replay",
        lambda *args: replayed_calls.extend(args[0].auction_calls.collect())
        or replay(*args),
    )
    incremental.apply_call_batch(
        store, tables, tables.auction_calls.where("call_id = 16"), 2
    )
    assert {row.call_id for row in replayed_calls} == {16, 17}
    assert {
        row.bid_id for row in spark.read.parquet(store.folders("bids")[-1]).collect()
    } == {16, 17}
    assert_same_rows(Tables(spark, output_dir).bids, expected.replay_bids(data_dir))


def test_patches_are_merged_on_read_and_compacted(spark, output_dir, monkeypatch):
    monkeypatch.setattr("bidyard.sources.store.MAX_PATCHES", 2)
    rng, expected_by_key, folder_counts = Random(1), {}, []
    for step in range(12):
        keys = rng.sample(range(900), [600, 5, 5, 5, 800, 5][step % 6])
        changes = [(key, step, rng.random() < 0.2) for key in keys]
        changes_df = spark.createDataFrame(
            changes, f"key long, step long, {TOMBSTONE_COLUMN} boolean"
        ).coalesce(1)
        TableStore(spark, output_dir).publish(update={"table": changes_df})
        expected_by_key |= {
            key: None if is_deleted else step for key, _, is_deleted in changes
        }
        store = TableStore(spark, output_dir)
        assert_same_rows(
            store.read("table"),
            [row for row in expected_by_key.items() if row[1] is not None],
        )
        folder_counts.append(len(store.folders("table")))
    assert folder_counts[:6] == [1, 2, 3, 2, 3, 1] and max(folder_counts) == 3


def test_appended_folders_are_compacted(spark, output_dir, monkeypatch):
    monkeypatch.setattr("bidyard.sources.store.APPENDS_PER_MERGE", 3)
    store = TableStore(spark, output_dir)
    folder_counts = []
    for row_id in range(11):
        store.publish(append={"table": spark.range(row_id, row_id + 1)})
        folder_counts.append(len(store.folders("table")))
    assert folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert_same_rows(store.read("table"), spark.range(11))


def test_batch_replay_avoids_sort_merge_join(spark, tmp_path, output_dir, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        auction_calls=[make_call(10, 3, "bid", 1), make_call(11, 3, "list", 2)] * 2,
        **EXPORTS,
    )
    tables = Tables(spark, data_dir)
    replay_results = []
    monkeypatch.setattr(
        corrections,
        "replay",
        lambda *args: replay_results.append(replay(*args)) or replay_results[-1],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        incremental.apply_call_batch(
            TableStore(spark, output_dir), tables, tables.auction_calls, 1
        )
        assert "SortMergeJoin" not in get_query_plan(replay_results[0].ledger)
    assert_same_rows(Tables(spark, output_dir).bids, expected.replay_bids(data_dir))


def test_late_calls_preserve_unrelated_bids_when_bitmap_filter_is_saturated(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr("bidyard.functions.sieve.MAX_WORDS", 1)
    keys = range(1, 81)
    call_specs = [(1000, 2, "list"), (2000, 3, "bid"), (3000, 5, "bid")]
    calls = [
        make_call(base_id + key, day_of_month, op, key)
        for key in keys
        for base_id, day_of_month, op in call_specs
    ]
    calls += [make_call(4000 + key, 4, "cancel", key) for key in keys[::2]]
    products = [(key, None, Decimal(10)) for key in keys]
    data_dir = write_tables(
        tmp_path, auction_calls=calls, products=products, customer_accounts=[(7,)]
    )
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    for batch_id, condition in enumerate(["op != 'cancel'", "op = 'cancel'"], 1):
        incremental.apply_call_batch(
            store, tables, tables.auction_calls.where(condition), batch_id
        )
    assert_same_rows(Tables(spark, output_dir).bids, expected.replay_bids(data_dir))
    assert_same_rows(store.sift("bids"), store.read("bids"))


@pytest.mark.parametrize("size", [1, 2, 7])
def test_removes_duplicates_across_batch_boundaries(size):
    calls = pa.table(
        {
            "product_id": [1] * 7,
            "called_at": [None, 5, 5, 5, 5, 6, 6],
            "call_id": [2, 2, 2, 2, 3, 4, 4],
        }
    )
    deduplicated = pa.Table.from_batches(
        deduplicate_sorted_calls(calls.to_batches(size))
    )
    assert to_tuples(deduplicated) == [(1, None, 2), (1, 5, 2), (1, 5, 3), (1, 6, 4)]


def test_batch_and_previous_calls_are_each_scanned_once(
    spark, tmp_path, output_dir, plans
):
    calls = [
        make_call(10, 3, "list", 2),
        make_call(11, 5, "bid", 2),
        make_call(12, 4, "bid", 2),
        make_call(13, 9, "sweep", None),
    ]
    data_dir = write_tables(tmp_path, auction_calls=calls, **EXPORTS)
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    incremental.apply_call_batch(
        store, tables, tables.auction_calls.where("call_id < 12"), 1
    )
    (previous_calls_dir,) = store.folders("received_calls")
    plans.clear()
    incremental.apply_call_batch(
        store, tables, tables.auction_calls.where("call_id >= 12"), 2
    )
    assert [
        "".join(plans).count(path)
        for path in ("auction_calls.parquet", previous_calls_dir)
    ] == [1, 1]
    assert_same_rows(Tables(spark, output_dir).bids, expected.replay_bids(data_dir))


def test_merge_matches_replay_with_empty_batches_duplicate_calls_and_null_ids(
    spark, tmp_path, output_dir
):
    null_id_calls = [
        (10 + i, day(3), day(3), op)
        for i, op in enumerate(["list", "bid", "cancel", None, ""])
    ]
    calls = [
        *null_id_calls,
        make_call(20, 4, "BID", 1),
        make_call(21, 4, "bid", 1),
        make_call(22, 5, "list", 2),
    ] * 2
    data_dir = write_tables(tmp_path, auction_calls=calls, **EXPORTS)
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    for batch_id, condition in enumerate(["false", "true"], 1):
        incremental.apply_call_batch(
            store, tables, tables.auction_calls.where(condition), batch_id
        )
    assert_same_rows(
        Tables(spark, output_dir).auctions, expected.replay_auctions(data_dir)
    )
    assert_same_rows(Tables(spark, output_dir).bids, expected.replay_bids(data_dir))
    assert_same_rows(
        store.read("received_calls"),
        tables.auction_calls.where("op IN ('list', 'bid', 'cancel')"),
    )


def test_staged_rows_are_visible_only_after_publish_and_preserve_table_layout(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("bidyard.sources.store.APPENDS_PER_MERGE", 3)
    store = TableStore(spark, output_dir)
    df = spark.range(4, numPartitions=1).selectExpr("id", "id % 2 AS part")
    store.publish(append={"table": df.where("id = 0")})
    with pytest.raises(RuntimeError, match="made-up crash"), store.appending(
        "table", df, "part"
    ):
        raise RuntimeError("made-up crash")
    for row_id in (1, 2, 3):
        with store.appending("table", df.where(f"id = {row_id}"), "part") as staged_df:
            assert to_tuples(staged_df) == [(row_id, row_id % 2)]
            assert TableStore(spark, output_dir).read("table").count() == row_id
            store.publish()
    assert len(store.folders("table")) == 2
    assert_same_rows(TableStore(spark, output_dir).read("table"), df)
