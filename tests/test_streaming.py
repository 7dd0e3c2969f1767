"""Streaming jobs produce the same results regardless of micro-batch boundaries, restarts or crashes."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from bidyard.errors import JobError
from bidyard.filesystem import Location
from bidyard.functions.joins import find_unmatched_keys
from bidyard.operators.auctions.replay import replay
from bidyard.plans import live, live_sql, procedures
from bidyard.plans.live import Feed
from bidyard.plans.site_selection_sql import RANK_CITIES_SQL
from bidyard.sources.schemas import AUCTION_CONFIG
from bidyard.sources.store import Release, TableStore
from bidyard.sources.tables import Tables
from bidyard.streaming import live_auctions
from bidyard.streaming.backfill import Backfill
from bidyard.streaming.job import StreamJob
from tests.support import expected
from tests.support.model import Record, read_sorted_calls, is_late
from tests.support.tables import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    run_query,
    to_tuples,
    write_tables,
)


def at_hour(hours: float) -> datetime:
    return datetime(2024, 11, 20) + timedelta(hours=hours)


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def deliver(inbox: Path, rows: pa.Table | list[tuple]) -> Feed:
    table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table("auction_calls", rows)
    )
    pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")
    return Feed(str(inbox))


def run_with_simulated_crash(spark, job, input_dir: str, inbox: Path, output_dir: str):
    """Split the log between duplicates of a call, crash right after the second batch is published, then restart."""
    calls = run_query(input_dir, "FROM auction_calls ORDER BY logged_at, call_id")
    ids = calls["call_id"].to_pylist()
    split_index = next(
        index
        for index in range(len(ids) // 2, len(ids))
        if ids[index - 1] == ids[index]
    )
    job(spark, input_dir, output_dir, deliver(inbox, calls[:split_index]))

    original_publish = TableStore.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(TableStore, "publish", publish_and_crash)
        job(spark, input_dir, output_dir, deliver(inbox, calls[split_index:]))
    return job(spark, input_dir, output_dir, Feed(str(inbox), last=True))


def test_outcomes_are_appended_exactly_once_after_crash(
    spark, awkward, inbox, output_dir
):
    outcomes_df = run_with_simulated_crash(
        spark, live.stream_call_outcomes, awkward, inbox, output_dir
    )
    assert_same_rows(outcomes_df, expected.stream_call_outcomes(awkward))
    late_calls = [
        tuple(vars(call).values())
        for call in read_sorted_calls(awkward)
        if is_late(call)
    ]
    assert_same_rows(TableStore(spark, output_dir).read("late_calls"), late_calls)


@pytest.mark.parametrize(
    "job",
    [live.stream_call_load, live.stream_hot_products, live.stream_bidder_sessions],
)
def test_monitors_count_calls_exactly_once_after_crash(
    spark, job, awkward, inbox, output_dir
):
    sql = getattr(live_sql, f"{job.__name__.upper()}_SQL")
    assert_matches_sql(
        run_with_simulated_crash(spark, job, awkward, inbox, output_dir), awkward, sql
    )


def test_call_is_buffered_until_watermark_passes(spark, tmp_path, inbox, output_dir):
    input_dir = write_tables(
        tmp_path, products=[(1, None, Decimal(10), True)], customer_accounts=[(7,)]
    )

    def process_calls(*calls: tuple) -> list[tuple]:
        outcomes_df = live.stream_call_outcomes(
            spark, input_dir, output_dir, deliver(inbox, list(calls))
        )
        return sorted(to_tuples(outcomes_df.select("call_id", "outcome")))

    bid = (2, at_hour(0), at_hour(0), "bid", 1, 7)
    assert process_calls(bid, (8, at_hour(1), at_hour(1), "history")) == []
    accepted = [(1, "accepted"), (2, "accepted")]
    assert (
        process_calls(
            (1, at_hour(0), at_hour(1), "list", 1),
            (9, at_hour(2), at_hour(2), "history"),
        )
        == accepted
    )
    # Two calls arrive out of order: a duplicate, which is ignored, and a new call behind the watermark.
    assert process_calls(bid, (3, at_hour(0), at_hour(0), "cancel", 1)) == [
        *accepted,
        (3, "late"),
    ]


def test_idle_auction_closes_on_schedule_while_stream_runs(
    spark, tmp_path, inbox, output_dir
):
    auctions = [
        (key, key, Decimal(1), None, at_hour(0), at_hour(hours), "Active", Decimal(9))
        for key, hours in [(1, 2), (2, 3)]
    ]
    input_dir = write_tables(tmp_path, auctions=auctions)
    closed_df = live.stream_scheduled_settlement(
        spark,
        input_dir,
        output_dir,
        deliver(inbox, [(9, at_hour(4), at_hour(4), "history")]),
    )
    assert to_tuples(closed_df.select("auction_id", "closed_at")) == [(1, at_hour(3))]
    assert to_tuples(
        TableStore(spark, output_dir).read("board").select("auction_id")
    ) == [(2,)]
    closed_df = live.stream_scheduled_settlement(
        spark, input_dir, output_dir, Feed(str(inbox), last=True)
    )
    assert_same_rows(
        closed_df.select("auction_id", "closed_at"), [(1, at_hour(3)), (2, at_hour(4))]
    )
    late_source = deliver(inbox, [(10, at_hour(9), at_hour(9), "cancel", 2)])
    assert_same_rows(
        live.stream_scheduled_settlement(spark, input_dir, output_dir, late_source),
        closed_df,
    )
    assert to_tuples(
        TableStore(spark, output_dir).read("late_calls").select("call_id")
    ) == [(10,)]


def test_session_is_written_after_watermark_passes_its_end(
    spark, empty, inbox, output_dir, caplog
):
    def process_calls(*calls: tuple) -> list[tuple]:
        live.stream_bidder_sessions(
            spark, empty, output_dir, deliver(inbox, list(calls))
        )
        return to_tuples(TableStore(spark, output_dir).read("sessions"))

    assert (
        process_calls(
            (1, at_hour(0), at_hour(0), "bid", 5, 7),
            (2, at_hour(1.5), at_hour(1.5), "bid", 5, 8),
        )
        == []
    )
    session = (7, at_hour(0), at_hour(0.5), 1, 1, 1)
    assert process_calls(
        (3, at_hour(0.5), at_hour(1.5), "history", 6, 7),
        (4, at_hour(2.6), at_hour(2.6), "bid", 5, 9),
    ) == [session]
    assert process_calls((5, at_hour(0.2), at_hour(0.2), "bid", 5, 7)) == [session]
    assert "1 rows came behind the watermark" in caplog.text


def test_call_load_is_independent_of_arrival_order(spark, awkward, inbox, output_dir):
    calls = run_query(awkward, "FROM auction_calls")
    for batch in (calls[:700], calls[700:]):
        load_df = live.stream_call_load(
            spark, awkward, output_dir, deliver(inbox, batch)
        )
    assert_matches_sql(load_df, awkward, live_sql.STREAM_CALL_LOAD_SQL)


def test_backfill_is_idempotent_and_output_dir_rejects_other_streams(
    spark, awkward, output_dir
):
    for _ in range(2):
        load_df = live.stream_call_load(spark, awkward, output_dir, Feed(deliveries=2))
    assert_matches_sql(load_df, awkward, live_sql.STREAM_CALL_LOAD_SQL)
    with pytest.raises(JobError, match="belongs to the stream CallLoad"):
        live.stream_hot_products(spark, awkward, output_dir)


def test_city_ranking_matches_sql_after_every_batch(spark, awkward, inbox, output_dir):
    for start, end in [(0, 250), (250, 600)]:
        source = deliver(
            inbox,
            run_query(
                awkward,
                f"FROM order_headers WHERE order_id > {start} AND order_id <= {end}",
            ),
        )
        cumulative_sql = f"WITH order_headers AS (FROM main.order_headers WHERE order_id <= {end}) FROM ({RANK_CITIES_SQL})"
        assert_matches_sql(
            live.stream_city_ranking(spark, awkward, output_dir, source),
            awkward,
            cumulative_sql,
        )


@pytest.mark.parametrize("processed", [True, False])
def test_stopped_backfill_resumes_with_different_batch_boundaries(
    spark, awkward, output_dir, processed
):
    original_run = StreamJob.run

    def run_and_stop(*args):
        if processed:
            original_run(*args)
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(StreamJob, "run", run_and_stop)
        live.stream_call_load(spark, awkward, output_dir, Feed(deliveries=5))
    load_df = live.stream_call_load(
        spark, awkward, output_dir, Feed(deliveries=1, delivery_rows=700)
    )
    assert_matches_sql(load_df, awkward, live_sql.STREAM_CALL_LOAD_SQL)
    assert len(list(Path(output_dir, "_backfill/inbox").iterdir())) == 3


def test_backfill_ingests_new_archive_rows_and_rejects_modified_history(
    spark, tmp_path, output_dir
):
    def backfill_and_count(*hours: int) -> int:
        input_dir = write_tables(
            tmp_path,
            auction_calls=[
                (hour, at_hour(hour), at_hour(hour), "bid") for hour in hours
            ],
        )
        return sum(
            row.call_count
            for row in live.stream_call_load(spark, input_dir, output_dir).collect()
        )

    assert [
        backfill_and_count(),
        backfill_and_count(1, 2, 3),
        backfill_and_count(1, 2, 3, 4, 5, 6),
    ] == [0, 3, 6]
    with pytest.raises(JobError, match="archive has changed"):
        backfill_and_count(0, 2, 3, 4, 5, 6)


@pytest.mark.parametrize("last", [False, True])
def test_stream_continues_from_inbox_after_backfill(
    spark, tmp_path, inbox, output_dir, last
):
    tables = {"products": [(1, None, Decimal(10))], "customer_accounts": [(7,)]}
    input_dir = write_tables(
        tmp_path, auction_calls=[(1, at_hour(0), at_hour(0), "list", 1)], **tables
    )
    assert (
        live.stream_call_outcomes(spark, input_dir, output_dir, Feed(last=last)).count()
        == last
    )
    deliver(inbox, [(2, at_hour(0.1), at_hour(0.1), "bid", 1, 7)])
    outcomes_df = live.stream_call_outcomes(
        spark, input_dir, output_dir, Feed(str(inbox), last=True)
    )
    assert_same_rows(
        outcomes_df.select("call_id", "outcome"), [(1, "accepted"), (2, "accepted")]
    )


def test_any_call_closes_idle_sessions_and_end_of_log_closes_all(
    spark, empty, inbox, output_dir
):
    calls = [
        (1, at_hour(0), at_hour(0), "bid", 5, 7),
        (2, at_hour(9.9), at_hour(0), "bid", 5, 8),
        (3, at_hour(10), at_hour(10), "sweep"),
    ]
    for source, customers in [
        (deliver(inbox, calls), [(7,)]),
        (Feed(str(inbox), last=True), [(7,), (8,)]),
    ]:
        assert (
            live.stream_bidder_sessions(spark, empty, output_dir, source).count() == 2
        )
        assert_same_rows(
            TableStore(spark, output_dir).read("sessions").select("customer_id"),
            customers,
        )


def test_batch_replays_and_writes_only_affected_auctions(
    spark, tmp_path, inbox, output_dir, monkeypatch
):
    auctions = [
        (key, key, Decimal(1), None, at_hour(0), at_hour(key), "Active", Decimal(9))
        for key in range(1, 101)
    ]
    input_dir = write_tables(tmp_path, auctions=auctions, customer_accounts=[(7,)])
    live.stream_auction_board(spark, input_dir, output_dir, deliver(inbox, []))
    replayed = []
    monkeypatch.setattr(
        live_auctions,
        "replay",
        lambda *args: replayed.append(to_tuples(args[0].auctions)) or replay(*args),
    )
    calls = [
        (201, at_hour(2), at_hour(2), "bid", 50, 7),
        (202, at_hour(2), at_hour(2), "sweep"),
        (203, at_hour(4), at_hour(4), "history"),
    ]
    board_df = live.stream_auction_board(
        spark, input_dir, output_dir, deliver(inbox, calls)
    )
    assert board_df.count() == 99 and to_tuples(
        board_df.dropna().select("auction_id", "leader_id")
    ) == [(50, 7)]
    written_ids = pq.read_table(TableStore(spark, output_dir).folders("board")[-1])[
        "auction_id"
    ].to_pylist()
    assert sorted(written_ids) == sorted(row[0] for row in replayed[0]) == [1, 50]


def test_new_order_does_not_rescan_order_details(
    spark, awkward, inbox, output_dir, plans
):
    for condition in ("order_id > 1", "order_id = 1"):
        plans.clear()
        source = deliver(
            inbox, run_query(awkward, f"FROM order_headers WHERE {condition}")
        )
        assert_matches_sql(
            live.stream_city_ranking(spark, awkward, output_dir, source),
            awkward,
            RANK_CITIES_SQL,
        )
    assert "order_details" not in "".join(
        plans
    ) and "LessThanOrEqual(order_id,1)" in "".join(plans)


def test_live_tables_serve_history_queries_after_crash(
    spark, awkward, inbox, output_dir
):
    ledger_df = run_with_simulated_crash(
        spark, live.stream_bid_ledger, awkward, inbox, output_dir
    )
    assert_same_rows(ledger_df, expected.stream_bid_ledger(awkward))
    params = {"customer_id": 100, "start_time": at_hour(0), "end_time": at_hour(999)}
    model = expected.replay_calls(awkward, expected.read_on_time_calls(awkward))
    expected_rows = model.history(Record(call_id=0, active_only=False, **params))
    history_df = procedures.customer_bid_history(
        spark, [output_dir, awkward], include_closed=True, **params
    )
    assert to_tuples(history_df) == [row[3:] for row in expected_rows]


def test_running_stream_reloads_customers_and_settings_between_batches(
    spark, tmp_path, inbox, output_dir
):
    input_dir = write_tables(tmp_path / "tables", products=[(1, None, Decimal(10))])
    job = live_auctions.LiveAuctions(
        TableStore(spark, output_dir), Tables(spark, input_dir)
    )
    deliver(
        inbox,
        [
            (1, at_hour(0), at_hour(0), "list", 1),
            (2, at_hour(0), at_hour(0), "bid", 1, 7),
            (3, at_hour(2), at_hour(2), "bid", 1, 7),
        ],
    )
    query = job.start(job.read(str(inbox)), "1 second")
    try:
        query.processAllAvailable()
        new_lookups = {
            "customer_accounts": [(7,)],
            "auction_config": [(at_hour(1), *[Decimal(2)] * 4)],
        }
        for name, rows in new_lookups.items():
            pq.write_table(make_arrow_table(name, rows), f"{input_dir}/{name}.parquet")
        pq.write_table(
            make_arrow_table("auction_calls", [(4, at_hour(4), at_hour(4), "history")]),
            tmp_path / "draft",
        )
        (tmp_path / "draft").rename(inbox / "next.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    outcomes_df = job.store.read("outcomes").select(
        "call_id", "customer_id", "error_code", "price"
    )
    assert_same_rows(
        outcomes_df,
        [(1, None, None, Decimal(5)), (2, 7, 50011, None), (3, 7, None, Decimal(7))],
    )


@pytest.mark.parametrize("deliveries", [1, 3])
def test_calls_are_evaluated_with_point_in_time_lookups(spark, tmp_path, deliveries):
    product = {"product_id": 1, "list_price": Decimal(10)}
    settings = dict(zip(AUCTION_CONFIG.names, (at_hour(5), *[Decimal(2)] * 4)))
    events = [
        (1, at_hour(0), at_hour(0), "list", 1),
        (2, at_hour(2.5), at_hour(3.5), "bid", 1, 7),
        {"logged_at": at_hour(3), "customer": {"customer_id": 7}},
        (3, at_hour(3), at_hour(3), "bid", 1, 7),
        *[
            {
                "logged_at": at_hour(4),
                "product": {**product, "sell_end_date": at_hour(4)},
            }
        ]
        * 2,
        {"logged_at": at_hour(5), "settings": settings},
        (4, at_hour(5), at_hour(5), "bid", 1, 7),
        (5, at_hour(8), at_hour(8), "cancel", 1),
        (6, at_hour(9), at_hour(9), "list", 1),
    ]
    input_dir = write_tables(tmp_path, calls_and_changes=events, products=[product])
    outcomes_df = live.stream_with_changing_lookups(
        spark, input_dir, feed=Feed(last=True, deliveries=deliveries)
    )
    expected_rows = [
        (None, 5),
        (50011, None),
        (None, Decimal("5.05")),
        (None, Decimal("7.05")),
        (None, None),
        (50003, None),
    ]
    assert (
        to_tuples(outcomes_df.orderBy("call_id").select("error_code", "price"))
        == expected_rows
    )


def test_ledger_settles_only_stored_bids_that_can_change(
    spark, tmp_path, inbox, output_dir, plans
):
    auctions = [
        (key, key, Decimal(1), Decimal(2), at_hour(0), at_hour(9), "Active", Decimal(9))
        for key in (1, 2)
    ]
    bids = [(key, key, 7, Decimal(2), "Active", at_hour(0)) for key in (1, 2)]
    input_dir = write_tables(
        tmp_path, auctions=auctions, bids=bids, customer_accounts=[(7,)]
    )
    source = deliver(
        inbox,
        [
            (10, at_hour(1), at_hour(1), "bid", 1, 7),
            (11, at_hour(3), at_hour(3), "history"),
        ],
    )
    ledger_df = live.stream_bid_ledger(spark, input_dir, output_dir, source)
    settlement_plans = [plan for plan in plans if "deciding_date" in plan]
    assert settlement_plans and not any(
        "bids.parquet" in plan for plan in settlement_plans
    )
    assert_same_rows(
        ledger_df.select("bid_id", "bid_status"),
        [(1, "Inactive"), (2, "Active"), (10, "Active")],
    )


def test_first_sweep_updates_only_unsettled_exported_bids(
    spark, tmp_path, inbox, output_dir, plans
):
    one, two = Decimal(1), Decimal(2)
    auctions = [
        (key, key, one, two, at_hour(-9), at_hour(-1), "FINISHED by TIME", Decimal(9))
        for key in (1, 2)
    ]
    cases = [
        ((1, 1, 7, two, "Active", at_hour(-3)), "Winner"),
        *[((2, 1, 7, one, "Inactive", at_hour(-4)), "Lost")] * 2,
        ((3, 1, 7, one, None, at_hour(-4)), None),
        ((4, None, 7, two, "Active", at_hour(-4)), "Active"),
        # A later bid at the final price decides the auction, even though it is cancelled and cannot win.
        ((5, 2, 7, two, "Active", at_hour(-3)), "Lost"),
        ((6, 2, 7, two, "Cancelled", at_hour(-2)), "Cancelled"),
    ]
    input_dir = write_tables(
        tmp_path, auctions=auctions, bids=[bid for bid, _ in cases]
    )
    source = deliver(
        inbox,
        [
            (10, at_hour(1), at_hour(1), "sweep"),
            (11, at_hour(3), at_hour(3), "history"),
        ],
    )
    ledger_df = live.stream_bid_ledger(spark, input_dir, output_dir, source)
    assert_same_rows(
        ledger_df.select("bid_id", "bid_status"),
        [(bid[0], status) for bid, status in cases],
    )
    assert "In(bid_status, [Active,Inactive])" in "".join(plans)


def test_keys_without_version_at_first_call_are_unmatched(spark):
    calls_df = spark.createDataFrame(
        [(1, 5), (1, 9), (2, 4), (2, 9), (3, 9), (None, 9)], "key long, called_at long"
    )
    versions_df = spark.createDataFrame(
        [(1, 5), (1, 7), (2, 5), (4, 0)], "key long, known_from long"
    )
    assert_same_rows(
        find_unmatched_keys(calls_df, versions_df, "key"), [(2,), (3,), (None,)]
    )


def test_batch_aggregates_bids_once_for_board_and_closings(
    spark, tmp_path, inbox, output_dir, plans
):
    auctions = [(1, 1, Decimal(1), None, at_hour(0), at_hour(9), "Active", Decimal(9))]
    input_dir = write_tables(tmp_path, auctions=auctions, customer_accounts=[(7,)])
    source = deliver(
        inbox,
        [
            (10, at_hour(1), at_hour(1), "bid", 1, 7),
            (11, at_hour(3), at_hour(3), "history"),
        ],
    )
    board_df = live.stream_auction_board(spark, input_dir, output_dir, source)
    assert sum("max_by(customer_id" in plan for plan in plans) == 1
    assert to_tuples(board_df.select("new_bids", "leader_id")) == [(1, 7)]


def test_single_scan_separates_due_bids_from_other_calls_including_invalid(
    spark, tmp_path, inbox, output_dir, plans
):
    auctions = [(1, 1, Decimal(1), None, at_hour(0), at_hour(9), "Active", Decimal(9))]
    input_dir = write_tables(
        tmp_path,
        auctions=auctions,
        products=[(2, None, Decimal(9))],
        customer_accounts=[(7,)],
    )
    due = [
        (10, at_hour(1), at_hour(1), "bid", 1, 7),
        (11, at_hour(1), at_hour(1), "list", 2),
        (12, at_hour(1), at_hour(1), "bid"),
    ]
    late = (13, at_hour(0), at_hour(3), "bid", 1, 7)
    pending = (14, at_hour(3), at_hour(3), "bid", 2, 7)
    invalid = [
        (15, None, at_hour(1), "bid", 1, 7),
        (16, at_hour(1), None, "bid", 1, 7),
        (17, at_hour(1), None, "cancel", 1),
        (18, at_hour(1)),
    ]
    live.stream_auction_board(
        spark,
        input_dir,
        output_dir,
        deliver(inbox, [*due, late, pending, *invalid] * 2),
    )
    batch_scans = "".join(plans).count(f"{inbox}/0.parquet")
    store = TableStore(spark, output_dir)
    assert to_tuples(store.read("waiting_calls").select("call_id")) == [(14,), (14,)]

    plans.clear()
    source = deliver(inbox, [due[0], late, (19, at_hour(5), at_hour(5), "history")])
    board_df = live.stream_auction_board(spark, input_dir, output_dir, source)
    stored_scans = [
        "".join(plans).count(store.folders(name)[0])
        for name in ("waiting_calls", "outcomes")
    ]
    store = TableStore(spark, output_dir)
    expected_outcomes = [
        (10, "accepted"),
        (11, "accepted"),
        (12, "refused"),
        (13, "late"),
        (14, "accepted"),
    ]
    assert_same_rows(
        store.read("outcomes").select("call_id", "outcome"), expected_outcomes
    )
    assert_same_rows(
        store.read("late_calls"), make_arrow_table("auction_calls", [late])
    )
    assert_same_rows(board_df.select("auction_id", "new_bids"), [(1, 1), (11, 1)])
    assert (batch_scans, stored_scans) == (5, [2, 1])


def test_batch_of_whole_files_is_read_in_place(spark, inbox, output_dir):
    class Recorder(StreamJob):
        def release(self, batch):
            captured_rows.extend(
                to_tuples(batch.select("call_id", "_metadata.file_size"))
            )
            return Release({})

    captured_rows = []
    path = inbox / "calls [1] 50%.parquet"
    pq.write_table(
        make_arrow_table(
            "auction_calls", [(key, at_hour(0), at_hour(0), "bid") for key in (1, 2)]
        ),
        path,
        row_group_size=1,
    )
    Recorder(TableStore(spark, output_dir)).run(str(inbox))
    assert sorted(captured_rows) == [(key, path.stat().st_size) for key in (1, 2)]


def test_hot_products_retains_only_calls_in_open_windows(
    spark, empty, inbox, output_dir, caplog
):
    def make_bid(call_id: int, called_hour: float, logged_hour: float) -> tuple:
        return call_id, at_hour(called_hour), at_hour(logged_hour), "bid", 1, 7

    for calls in (
        [make_bid(1, 0, 0), make_bid(2, 5, 5)],
        [make_bid(2, 5, 5), make_bid(3, 4.9, 5.5)],
        [make_bid(4, 0, 0)],
    ):
        hot_products_df = live.stream_hot_products(
            spark, empty, output_dir, deliver(inbox, calls)
        )
    counts = {-0.75: 1, -0.5: 1, -0.25: 1, 0: 1, 4: 1, 4.25: 2, 4.5: 2, 4.75: 2, 5: 1}
    assert_same_rows(
        hot_products_df.select("window_start", "bid_calls"),
        [(at_hour(start), count) for start, count in counts.items()],
    )
    assert set(
        to_tuples(TableStore(spark, output_dir).read("recent_bids").select("call_id"))
    ) == {(2,), (3,)}
    assert (
        "1 rows came behind the watermark" in caplog.text
        and not Path(output_dir, "_stream/state").exists()
    )


def test_backfill_splits_archive_without_sorting(
    spark, awkward, output_dir, monkeypatch
):
    def spy_parquet(*args, **kwargs):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(*args, **kwargs)

    writer_limits = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    archive_df = Tables(spark, awkward).auction_calls
    backfill = Backfill(Location(spark, output_dir), archive_df, "logged_at")
    num_batches = len(list(backfill.deliver(3, 10**9)))
    assert num_batches == 3 and min(writer_limits) >= num_batches
    assert_same_rows(
        spark.read.parquet(backfill.inbox.path, recursiveFileLookup=True), archive_df
    )
