"""Tests for the tables that jobs write to their output directory and how reruns affect them."""

from __future__ import annotations

import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bidyard.errors import JobError, MissingInputError
from bidyard.plans import call_log, installation, procedures
from bidyard.sources.store import TableStore
from tests.support import expected
from tests.support.model import (
    AuctionHouse,
    Record,
    read_sorted_calls,
    get_current_price,
)
from tests.support.tables import assert_same_rows, run_query, to_tuples, write_tables


def assert_store_matches_model(model: AuctionHouse, store: TableStore) -> None:
    assert_same_rows(store.read("auctions"), model.auction_rows())
    assert_same_rows(store.read("bids"), model.bid_rows())


def test_procedures_share_state_and_are_idempotent(spark, awkward, output_dir):
    model = AuctionHouse(awkward)
    rejected_calls = []
    sweep_time = datetime(2024, 11, 24)
    jobs = {
        "list": procedures.add_products_to_auction,
        "bid": procedures.place_bids,
        "cancel": procedures.cancel_auctions,
    }
    for op, job in jobs.items():
        job(spark, awkward, output_dir)
        results = model.run(read_sorted_calls(awkward, [op]))
        rejected_calls += [
            (call.call_id, op, outcome.error_code)
            for call, outcome in results
            if outcome.error_code
        ]
    procedures.update_auction_status(spark, awkward, output_dir, sweep_time)
    model.apply(Record(op="sweep", called_at=sweep_time))
    assert_store_matches_model(model, TableStore(spark, output_dir))

    for op, job in jobs.items():
        assert job(spark, awkward, output_dir).count() == len(
            read_sorted_calls(awkward, [op])
        )
    procedures.update_auction_status(spark, awkward, output_dir, sweep_time)
    store = TableStore(spark, output_dir)
    assert_store_matches_model(model, store)
    assert_same_rows(store.read("refused_calls").drop("error_message"), rejected_calls)
    prices_df = procedures.current_prices(spark, [output_dir, awkward]).select(
        "auction_id", "current_price"
    )
    assert_same_rows(
        prices_df,
        [
            (auction.auction_id, get_current_price(auction))
            for auction in model.active()
        ],
    )


def test_repair_preserves_all_rows_and_is_idempotent(spark, awkward, output_dir):
    assert not procedures.repair_open_auctions(spark, awkward, output_dir).isEmpty()
    assert procedures.repair_open_auctions(spark, awkward, output_dir).isEmpty()
    store = TableStore(spark, output_dir)
    assert_same_rows(
        store.read("bids").drop("bid_status"),
        run_query(awkward, "SELECT * EXCLUDE (bid_status) FROM bids"),
    )
    assert store.read("auctions").count() == 120


@pytest.mark.parametrize("include_closed", [False, True])
def test_customer_bid_history_matches_model(spark, awkward, include_closed):
    params = {
        "customer_id": 100,
        "start_time": datetime(2024, 11, 22, 13),
        "end_time": datetime(2024, 11, 22, 15),
    }
    expected_rows = AuctionHouse(awkward).history(
        Record(call_id=0, active_only=not include_closed, **params)
    )
    history_df = procedures.customer_bid_history(
        spark, awkward, **params, include_closed=include_closed
    )
    assert expected_rows and to_tuples(history_df) == [row[3:] for row in expected_rows]
    with pytest.raises(JobError, match="50031"):
        procedures.customer_bid_history(spark, awkward, **params | {"customer_id": 999})


def test_replay_merges_into_installed_tables(spark, awkward, output_dir):
    installation.install_auction_tables(spark, awkward, output_dir)
    for _ in range(2):
        call_log.replay_bids(spark, awkward, output_dir)
        assert_store_matches_model(
            expected.replay_calls(awkward), TableStore(spark, output_dir)
        )


def test_reinstall_inserts_missing_rows_without_overwriting(
    spark, tmp_path, output_dir
):
    def make_auction(key: int, status: str) -> tuple:
        return (
            key,
            1,
            Decimal(1),
            None,
            datetime(2024, 1, 1),
            datetime(2024, 1, 2),
            status,
            Decimal(2),
        )

    initial_dir = write_tables(tmp_path / "first", auctions=[make_auction(1, "Active")])
    updated_dir = write_tables(
        tmp_path / "later",
        auctions=[make_auction(1, "Cancelled"), make_auction(2, "Active")],
        auction_config=[(datetime(2024, 1, 1), *[Decimal(9)] * 4)],
    )
    multipliers = Decimal(1), Decimal("0.75"), Decimal("0.5")
    summary_df = installation.install_auction_tables(spark, initial_dir, output_dir)
    assert to_tuples(summary_df) == [(1, 1, 0, Decimal("0.05"), *multipliers)]
    installation.change_settings(spark, output_dir, min_bid_increment=Decimal("0.20"))
    summary_df = installation.install_auction_tables(spark, updated_dir, output_dir)
    assert to_tuples(summary_df) == [(1, 2, 0, Decimal("0.20"), *multipliers)]
    assert_same_rows(
        TableStore(spark, output_dir).read("auctions"),
        [make_auction(1, "Active"), make_auction(2, "Active")],
    )


def test_settings_change_applies_to_later_bids(spark, tmp_path, output_dir):
    days = [datetime(2024, 1, day) for day in (1, 2, 3)]
    input_dir = write_tables(
        tmp_path,
        auctions=[(1, 1, Decimal(10), None, days[0], days[2], "Active", Decimal(99))],
        auction_calls=[(key, day, day, "bid", 1, 7) for key, day in enumerate(days, 2)],
        customer_accounts=[(7,)],
    )
    installation.install_auction_tables(spark, input_dir, output_dir)
    installation.change_settings(
        spark, output_dir, min_bid_increment=Decimal(1), valid_from=days[1]
    )
    installation.change_settings(
        spark, output_dir, min_bid_increment=Decimal(5), valid_from=days[2]
    )
    bid_values_df = procedures.place_bids(spark, input_dir, output_dir).select(
        "bid_value"
    )
    assert_same_rows(
        bid_values_df, [(Decimal("10.05"),), (Decimal("11.05"),), (Decimal("16.05"),)]
    )


def test_stopped_run_resumes_and_reprocesses_only_changed_input(
    spark, awkward, tmp_path, output_dir
):
    input_dir = str(shutil.copytree(awkward, tmp_path / "input"))
    partial_counts = dict(
        to_tuples(
            installation.run_setup_and_reports(
                spark, input_dir, output_dir, stop_after="setup"
            )
        )
    )
    assert partial_counts == {"settings": 1, "auctions": 120, "bids": 500}

    full_counts = dict(
        to_tuples(installation.run_setup_and_reports(spark, input_dir, output_dir))
    )
    assert (
        tuple(full_counts) == installation.DELIVERED_TABLES
        and partial_counts.items() <= full_counts.items()
    )
    output_paths = sorted(Path(output_dir).rglob("*"))
    assert (
        dict(
            to_tuples(installation.run_setup_and_reports(spark, input_dir, output_dir))
        )
        == full_counts
    )
    assert sorted(Path(output_dir).rglob("*")) == output_paths

    doubled_bids = run_query(
        awkward,
        "FROM bids UNION ALL SELECT * REPLACE (bid_id + 500 AS bid_id) FROM bids",
    )
    pq.write_table(doubled_bids, f"{input_dir}/bids.parquet")
    assert dict(
        to_tuples(installation.run_setup_and_reports(spark, input_dir, output_dir))
    ) == full_counts | {"bids": 1000}


def test_missing_table_or_column_fails_before_any_write(
    spark, awkward, tmp_path, output_dir
):
    input_dir = shutil.copytree(
        awkward, tmp_path / "input", ignore=shutil.ignore_patterns("products.*")
    )
    pq.write_table(
        run_query(awkward, "SELECT * EXCLUDE (city) FROM addresses"),
        input_dir / "addresses.parquet",
    )
    with pytest.raises(
        MissingInputError, match="column addresses.city, table products"
    ):
        installation.run_setup_and_reports(spark, str(input_dir), output_dir)
    assert not Path(output_dir).exists()
