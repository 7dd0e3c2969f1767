"""Test boundary cases of auction dry runs, audits and reports against hand-computed results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from bidyard.errors import TableIntegrityError
from bidyard.plans import auction_reports, call_log, procedures
from tests.support.tables import to_tuples, write_tables

TICK = timedelta.resolution
TIMED_OUT = "FINISHED by TIME"
SOLD_AT_CAP = "FINISHED by PRICE"


def day(day_of_month: int) -> datetime:
    return datetime(2024, 11, day_of_month)


def money(amount: float | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_auction(
    auction_id: int,
    status: str = "Active",
    last: float | None = None,
    product: int = 1,
    ends: int = 20,
) -> tuple:
    """Build an auction row that starts on day `auction_id`, with an opening price of 5 and a cap of 10."""
    return (
        auction_id,
        product,
        money(5),
        money(last),
        day(auction_id),
        day(ends),
        status,
        money(10),
    )


def make_bids(*bids: tuple) -> list[tuple]:
    """Build bid rows from (auction, value, status, day, customer) tuples, with IDs starting at 1."""
    return [
        (bid_id, auction_id, customer_id, money(value), status, day(bid_day))
        for bid_id, (auction_id, value, status, bid_day, customer_id) in enumerate(
            bids, 1
        )
    ]


def make_calls(op: str, *calls: tuple) -> list[tuple]:
    """Build call rows from (time, product, customer, amount) tuples, with IDs starting at 101."""
    return [
        (call_id, called_at, called_at, op, *ids, money(amount))
        for call_id, (called_at, *ids, amount) in enumerate(calls, 101)
    ]


def make_config_version(valid_from: datetime | None, *settings: float | None) -> tuple:
    return valid_from, *map(money, settings)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Provide a function that runs a job on the given tables and returns its rows sorted by the first column."""
    return lambda job, **tables: sorted(
        to_tuples(job(spark, write_tables(tmp_path, **tables))), key=lambda row: row[0]
    )


def test_config_valid_from_is_inclusive_and_nulls_are_preserved(run):
    calls = make_calls("watch", (day(5) - TICK, 1, 7, None), (day(5), 1, 7, None))
    config_version = make_config_version(day(5), 1, 2, None, 0.4)
    rows = run(
        procedures.attach_rules,
        auction_calls=calls * 2,
        auction_config=[config_version],
    )
    assert rows == [
        (101, *make_config_version(None, 0.05, 1, 0.75, 0.5)),
        (102, *config_version),
    ]


def test_replay_fails_on_null_min_bid_increment(run):
    config = [make_config_version(day(1), None, 1, 0.75, 0.5)]
    calls = make_calls("bid", (day(5), 1, 7, None))
    with pytest.raises(SparkRuntimeException, match="lacks min_bid_increment"):
        run(
            call_log.replay_auctions,
            auction_calls=calls,
            auction_config=config,
            customer_accounts=[(7,)],
        )


def test_settings_audit_reports_first_violation_and_call_counts(run):
    config = [
        make_config_version(day(4), 0, 1, 1, None),
        make_config_version(day(5), 0, 1, 1, 0.5),
        make_config_version(day(6), 0.01, 1, 0.5, 1),
    ]
    calls = make_calls("bid", (day(4) - TICK, 1, 7, None), (day(5), 1, 7, None)) * 2 + [
        (9, day(8), day(8), "list")
    ]
    config.append(make_config_version(day(7), 0.0001, 1, 0.99, 0.99))
    assert run(
        auction_reports.audit_settings, auction_config=config, auction_calls=calls
    ) == [
        (0, None, day(4), None, 0, 1),
        (1, day(4), day(5), "missing_value", 0, 0),
        (2, day(5), day(6), "no_increment", 0, 1),
        (3, day(6), day(7), "opens_at_cap", 0, 0),
        (4, day(7), None, None, 1, 0),
    ]


@pytest.mark.parametrize("start", [None, day(1)])
def test_settings_audit_fails_on_null_or_duplicate_valid_from(run, start):
    with pytest.raises(TableIntegrityError, match="valid_from"):
        run(
            auction_reports.audit_settings,
            auction_config=[
                make_config_version(valid_from, 1, 1, 0.5, 0.5)
                for valid_from in (day(1), start)
            ],
        )


def test_listings_are_validated_independently(run):
    products = [
        (product_id, None, money(10), True, day(30) if product_id in (1, 2) else None)
        for product_id in (1, 2, 3)
    ]
    calls = make_calls(
        "list",
        *[(day(25), product_id, None, -1) for product_id in (None, 9, 1, 2, 3, 3)],
    )
    auctions = [make_auction(1), make_auction(2, "Active ", product=3)]
    rows = run(
        procedures.check_listings,
        auction_calls=calls,
        products=products,
        auctions=auctions,
    )
    assert [row[-1] for row in rows] == [50000, 50001, 50002, 50003, None, None]


def test_listing_prices_round_half_up_and_explicit_prices_are_preserved(run):
    products = [(1, None, money(0.0002), False), (2, None, money(0.0001), None)]
    calls = make_calls(
        "list",
        (day(1), 1, 7, None),
        (day(1), 2, 7, None),
        (day(2), 2, 7, -3),
        (day(1), 9, 7, 1),
    )
    assert run(procedures.price_listings, auction_calls=calls, products=products) == [
        (101, 1, money(0.0002), money(0.0002), day(8)),
        (102, 2, money(0.0001), money(0.0001), day(8)),
        (103, 2, -3, money(0.0001), day(9)),
    ]


def test_bids_are_validated_against_active_auction_with_highest_id(run):
    expected_by_bid = {
        (day(20), 1, None, 6): (None, None, 50010),
        (day(20), 1, 8, 6): (None, None, 50011),
        (day(20), 3, 7, 6): (None, None, 50012),
        (day(20) + TICK, 1, 7, 10): (2, None, 50013),
        (day(20), 1, 7, None): (2, money(10.03), 50014),
        (day(20), 1, 7, 9.98): (2, money(9.98), 50015),
        (day(20), 1, 7, 9.99): (2, money(9.99), 50016),
        (day(20), 1, 7, 10): (2, 10, None),
        (day(20), 2, 7, 5.05): (3, money(5.05), None),
    }
    auctions = [make_auction(1), make_auction(2, last=9.98), make_auction(3, product=2)]
    rows = run(
        procedures.check_bids,
        auction_calls=make_calls("bid", *expected_by_bid),
        auctions=auctions,
        customer_accounts=[(7,)],
    )
    assert [row[1:] for row in rows] == list(expected_by_bid.values())


def test_mark_outbid_keeps_highest_active_bids_including_ties(run):
    bids = [
        (1, 6, "Active"),
        (1, 7, "Active"),
        (1, 7, "Active"),
        (1, 9, "Lost"),
        (2, 9, "Lost"),
        (3, 6, "Active"),
    ]
    auctions = [
        make_auction(1, last=8),
        make_auction(2, last=8),
        make_auction(3, "Cancelled"),
    ]
    rows = run(
        procedures.mark_outbid,
        auctions=auctions,
        bids=make_bids(*[(*bid, 9, 7) for bid in bids]),
    )
    assert [row[3:] for row in rows] == [
        ("Inactive", 7),
        ("Active", 7),
        ("Active", 7),
        ("Lost", 7),
        ("Lost", 8),
    ]


def test_only_active_bid_equal_to_cap_closes_auction(run):
    bids = [
        (1, 10, "Active"),
        (1, 10, "Cancelled"),
        (1, 6, "Inactive"),
        (2, 11, "Active"),
        (2, 10, "Inactive"),
    ]
    auctions = [make_auction(1), make_auction(2)]
    rows = run(
        procedures.close_at_cap,
        auctions=auctions,
        bids=make_bids(*[(*bid, 9, 7) for bid in bids]),
    )
    closed_statuses = [
        ("Winner", SOLD_AT_CAP),
        ("Winner", SOLD_AT_CAP),
        ("Lost", SOLD_AT_CAP),
    ]
    assert [row[3:] for row in rows] == [
        *closed_statuses,
        ("Active", "Active"),
        ("Inactive", "Active"),
    ]


def test_bid_race_audit_includes_invalid_bids_in_previous_price(run):
    bid_specs = [
        (5, 9),
        (5.05, 9),
        (5.09, 9),
        (5.1, 9),
        (9.99, 20),
        (10, 20),
        (11, 20),
        (12, 21),
    ]
    bids = make_bids(*[(1, value, "Lost", bid_day, 7) for value, bid_day in bid_specs])
    rows = run(auction_reports.audit_bid_races, auctions=[make_auction(1)], bids=bids)
    assert [(row[0], *row[3:]) for row in rows] == [
        (1, 5, "not_higher"),
        (3, money(5.05), "small_step"),
        (4, money(5.09), "small_step"),
        (7, 10, "above_cap"),
        (8, 11, "after_expiry"),
    ]


def test_auction_results_are_reconciled_with_bids(run):
    auctions = [
        make_auction(1, TIMED_OUT),
        make_auction(2, last=6),
        make_auction(3, TIMED_OUT, 6),
        make_auction(4, SOLD_AT_CAP, 10),
    ]
    bids = make_bids(
        (3, 6, "Active", 9, 7), (4, 10, "Winner", 9, 7), (4, 6, "Lost", 8, 7)
    )
    assert run(auction_reports.audit_auction_results, auctions=auctions, bids=bids) == [
        (2, "Active", 6, None, 0, 0, True, False, False),
        (3, TIMED_OUT, 6, 6, 1, 0, False, True, True),
    ]


def test_dispatch_list_includes_existing_new_and_contested_winners(run):
    auctions = [
        make_auction(1, last=6),
        make_auction(2, SOLD_AT_CAP, 10),
        make_auction(3, last=6, ends=23),
    ]
    bids = make_bids(
        (1, 6, "Active", 9, 7),
        (1, 6, "Active", 9, 8),
        (2, 10, "Winner", 9, 7),
        (3, 6, "Active", 9, 7),
    )
    orders = [
        (order_id, 7, 30 + order_id, day(order_day), money(1), day(order_day))
        for order_id, order_day in [(1, 2), (2, 2), (3, 1)]
    ]
    assert run(
        auction_reports.dispatch_list,
        auctions=auctions,
        bids=bids,
        order_headers=orders,
    ) == [
        (1, 1, 1, 7, 6, True, True, 32),
        (2, 1, 1, 8, 6, True, True, None),
        (3, 2, 1, 7, 10, False, False, 32),
    ]


def test_lead_intervals_break_ties_by_latest_bid(run):
    bids = make_bids(
        (1, 7, "Lost", 3, 7),
        (1, 6, "Lost", 4, 8),
        (1, 7, "Lost", 5, 9),
        (1, 8, "Lost", 5, 9),
    )
    assert run(auction_reports.lead_intervals, bids=bids) == [
        (1, 1, 7, 7, day(3), day(5), 9),
        (3, 1, 9, 7, day(5), day(5), 9),
        (4, 1, 9, 8, day(5), None, None),
    ]


def test_bidder_amount_owed_and_exposure_count_one_bid_per_auction(run):
    winning_bids = [(1, 6, "Winner", 3, 7), (1, 7, "Winner", 4, 7)]
    active_bids = [(2, 8, "Active", 5, 7), (2, 9, "Active", 6, 7)]
    bids = make_bids(*winning_bids, *active_bids, (1, 9, "winner", 2, 8))
    assert run(
        auction_reports.bidder_summary, bids=bids, customer_accounts=[(7, 1)]
    ) == [
        (7, "reseller", 4, 2, day(3), day(6), 1, 7, 9),
        (8, "unknown", 1, 1, day(2), day(2), 0, 0, 0),
    ]


def test_sale_resets_consecutive_failed_auction_count(run):
    auctions = [
        make_auction(1, "Cancelled"),
        make_auction(2, TIMED_OUT, 6),
        make_auction(3, "Cancelled", 6),
        make_auction(4, TIMED_OUT),
    ]
    auctions += [
        make_auction(5, product=2),
        make_auction(6, "Cancelled", product=2),
        make_auction(7, "Cancelled", product=3),
    ]
    products = [
        (product_id, None, money(10), True, day(30) if product_id == 3 else None)
        for product_id in (1, 2, 3)
    ]
    assert run(
        auction_reports.relisting_candidates, auctions=auctions, products=products
    ) == [(1, 4, 2, day(3), 5)]
