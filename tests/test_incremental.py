from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from bidyard.plans import incremental
from bidyard.plans.site_selection_sql import CITY_DEMAND_SQL
from bidyard.sources.schemas import AUCTIONS, BIDS
from bidyard.sources.store import TableStore
from tests.support import expected
from tests.support.model import read_sorted_calls
from tests.support.tables import assert_same_rows, run_query, write_tables


def write_batch_file(data_dir: str, sql: str, path: Path) -> str:
    pq.write_table(run_query(data_dir, sql), path)
    return str(path)


def merge_and_check(
    spark, data_dir: str, cutoffs: list[datetime], tmp_dir: Path
) -> None:
    """Merge calls in batches split at the `logged_at` cutoffs, each twice, and compare with a full replay each time."""
    output_dir = str(tmp_dir / "output")
    for batch_id, (start, end) in enumerate(pairwise([datetime.min, *cutoffs]), 1):
        sql = f"FROM auction_calls WHERE logged_at >= '{start}' AND logged_at < '{end}'"
        batch_path = write_batch_file(
            data_dir, sql, tmp_dir / f"batch{batch_id}.parquet"
        )
        incremental.merge_call_batch(spark, data_dir, output_dir, batch_path, batch_id)
        merged_df = incremental.merge_call_batch(
            spark, data_dir, output_dir, batch_path, batch_id
        )
        model = expected.replay_calls(
            data_dir,
            [call for call in read_sorted_calls(data_dir) if call.logged_at < end],
        )
        store = TableStore(spark, output_dir)
        assert_same_rows(
            store.read("auctions").select(AUCTIONS.names), model.auction_rows()
        )
        assert_same_rows(store.read("bids").select(BIDS.names), model.bid_rows())
        assert_same_rows(
            merged_df, expected.merged_auctions(data_dir, cutoffs[:batch_id])
        )


def test_tables_match_full_replay_after_each_batch(spark, awkward, tmp_path):
    merge_and_check(
        spark,
        awkward,
        [datetime(2024, 11, 22, 8), datetime(2024, 11, 25), datetime.max],
        tmp_path,
    )


def test_late_calls_retract_rows_and_late_sweep_updates_products_outside_batch(
    spark, tmp_path
):
    def day(day_of_month: int) -> datetime:
        return datetime(2024, 1, day_of_month)

    initial_price = Decimal(1)
    bid_price = Decimal(2)
    cap = Decimal(9)
    data_dir = write_tables(
        tmp_path,
        products=[(product_id, None, cap) for product_id in (1, 2, 3)],
        customer_accounts=[(7,)],
        auctions=[
            (1, 1, initial_price, None, day(1), day(2), "Active", cap),
            (2, 2, initial_price, bid_price, day(1), day(9), "FINISHED by TIME", cap),
        ],
        bids=[(1, 2, 7, bid_price, "Active", day(1))],
        auction_calls=[
            (10, day(5), day(5), "cancel", 1),
            (11, day(5), day(5), "list", 3),
            (12, day(6), day(6), "bid", 3, 7),
            (13, day(4), day(11), "list", 3, None, cap),
            (14, day(3), day(11), "sweep"),
        ],
    )
    merge_and_check(spark, data_dir, [day(10), day(20)], tmp_path)


def test_incremental_order_loads_match_full_city_demand(
    spark, awkward, tmp_path, output_dir
):
    for load_id, condition in [
        (2, "order_id > 400"),
        (1, "order_id <= 400"),
        (2, "order_id > 400"),
        (3, "false"),
    ]:
        batch_path = write_batch_file(
            awkward,
            f"FROM order_headers WHERE {condition}",
            tmp_path / f"load{load_id}.parquet",
        )
        demand_df = incremental.add_order_load(
            spark, awkward, output_dir, batch_path, load_id
        )
    columns = ["city", "state_name", "total_revenue", "order_count", "customer_count"]
    assert_same_rows(
        demand_df.select(columns), run_query(awkward, CITY_DEMAND_SQL).select(columns)
    )
    assert_same_rows(demand_df.select("last_load").distinct(), [(1,), (2,)])
