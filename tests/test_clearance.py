"""Test product selection by launch date and clearance campaign runs against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from bidyard.plans.auction_reports import select_clearance_products
from bidyard.plans.call_log import run_clearance_campaign
from bidyard.sources.store import TableStore
from tests.support.tables import assert_same_rows, to_tuples, write_tables

TICK = timedelta.resolution
FIVE = Decimal(5)
SIX = Decimal(6)
TEN = Decimal(10)


def day(offset: float) -> datetime:
    return datetime(2024, 10, 31) + timedelta(days=offset)


def test_selects_launches_within_inclusive_two_week_window(spark, tmp_path):
    launches = {
        1: [day(1)],
        2: [day(0), day(15), day(15)],
        3: [day(9), day(5)],
        9: [day(5)],
    }
    launches[4] = [day(1) - TICK, day(15) + TICK, None]
    folder = write_tables(
        tmp_path,
        product_launches=[
            (product_id, launch_date)
            for product_id, launch_dates in launches.items()
            for launch_date in launch_dates
        ],
        products=[
            (
                product_id,
                None,
                TEN,
                True,
                day(99) if product_id in (2, 3) else None,
                None,
                product_id,
            )
            for product_id in (1, 2, 3, 4)
        ],
        subcategories=[(1, None, 1, "Bikes")],
        auctions=[
            (
                auction_id,
                auction_id,
                FIVE,
                None,
                day(-9),
                day(-2),
                ["active", "Active"][auction_id - 1],
                TEN,
            )
            for auction_id in (1, 2)
        ],
    )
    assert_same_rows(
        select_clearance_products(spark, folder, day(1)),
        [
            (1, day(1), "Bikes", TEN, None, True),
            (2, day(15), "Uncategorized", TEN, 50002, False),
            (3, day(5), "Uncategorized", TEN, 50003, False),
        ],
    )


def test_campaign_relists_at_next_midnight_and_is_idempotent(
    spark, tmp_path, output_dir
):
    calls = [
        (-5, day(1), "bid", TEN),
        (2, day(1.5), "bid", SIX),
        (3, day(2), "cancel", None),
        (4, day(10), "bid", SIX),
    ]
    folder = write_tables(
        tmp_path,
        product_launches=[(1, day(2)), (1, day(16))],
        products=[(1, None, TEN, True)],
        customer_accounts=[(7,)],
        auction_calls=[
            (call_id, called_at, called_at, op, 1, 7, amount)
            for call_id, called_at, op, amount in calls
        ],
        bids=[(1, 10**9, 7, SIX, "Active", day(0))],
    )
    snapshots = []
    for _ in range(2):
        assert_same_rows(
            run_clearance_campaign(
                spark, folder, output_dir, date(2024, 11, 1), date(2024, 11, 11)
            ),
            [
                (1, day(1), day(2), FIVE, TEN, "FINISHED by PRICE", TEN, 1, 7),
                (1, day(2), day(2), FIVE, TEN, "Cancelled", None, 0, None),
                (1, day(3), day(16), FIVE, TEN, "FINISHED by TIME", SIX, 1, 7),
                (1, day(11), day(16), FIVE, TEN, "Active", None, 0, None),
            ],
        )
        store = TableStore(spark, output_dir)
        snapshots.append(
            [
                sorted(to_tuples(store.read(name)))
                for name in ("auctions", "bids", "campaign_refusals")
            ]
        )
    auctions, bids, rejected_calls = snapshots[0]
    assert (
        snapshots[1] == snapshots[0]
        and len({row[0] for row in auctions if row[0] > 10**9}) == 4
    )
    assert [(row[0], row[4]) for row in bids] == [
        (-5, "Winner"),
        (1, "Active"),
        (4, "Winner"),
    ]
    assert [row[:3] for row in rejected_calls] == [(2, "bid", 50012)]
