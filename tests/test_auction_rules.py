"""Test every error code and the rule boundaries against a short campaign with hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from bidyard.errors import TableIntegrityError
from bidyard.operators.auctions.terms import ERROR_MESSAGES
from bidyard.plans import auction_reports, call_log, procedures
from tests.support import expected
from tests.support.tables import assert_same_rows, to_tuples, write_tables


def at_minute(minute: int | None) -> datetime | None:
    return (
        None if minute is None else datetime(2024, 11, 15) + timedelta(minutes=minute)
    )


def money(amount: str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


PRODUCTS = [
    (1, "bought in", money("100"), False),
    (2, "made in-house", money("200"), True),
    (3, "sale ends", money("10"), True, datetime(2030, 1, 1)),
    (4, "discontinued", money("10"), True, None, datetime(2020, 1, 1)),
    (5, "free", money("0"), False),
    (6, "unknown origin", money("10"), None),
]

# ID, minute, op, product, customer, amount, expiry minute, expected error code, expected price.
CAMPAIGN_CALLS = [
    (1, 1, "list", 1, None, None, None, None, "75"),
    (2, 2, "list", 1, None, None, None, 50002, None),
    (3, 3, "list", None, None, None, None, 50000, None),
    (4, 4, "list", 99, None, None, None, 50001, None),
    (5, 5, "list", 3, None, None, None, 50003, None),
    (6, 6, "list", 4, None, None, None, 50003, None),
    (
        7,
        7,
        "bid",
        1,
        10,
        "75",
        None,
        50015,
        None,
    ),  # the first bid must exceed the opening price
    (8, 8, "bid", 1, 10, None, None, None, "75.05"),
    (9, 9, "bid", 1, 11, "75.08", None, 50016, None),
    (
        10,
        10,
        "bid",
        1,
        11,
        "75.10",
        None,
        None,
        "75.10",
    ),  # the rejected 75.08 bid does not update the price
    (11, 11, "bid", 1, 10, "100.01", None, 50014, None),
    (
        12,
        12,
        "bid",
        1,
        11,
        "99.98",
        None,
        None,
        "99.98",
    ),  # the highest bidder may bid again
    (
        13,
        13,
        "bid",
        1,
        10,
        None,
        None,
        50014,
        None,
    ),  # a default bid is not clamped to the cap
    (
        14,
        14,
        "bid",
        1,
        10,
        "100",
        None,
        None,
        "100",
    ),  # a bid at the cap is exempt from the minimum increment
    (15, 15, "bid", 1, 11, None, None, 50012, None),
    (16, 16, "bid", 1, None, None, None, 50010, None),
    (17, 17, "bid", 1, 99, None, None, 50011, None),
    (18, 18, "list", 2, None, None, 20, None, "100"),
    (19, 19, "bid", 2, 10, "110", None, None, "110"),
    (
        20,
        20,
        "sweep",
        None,
        None,
        None,
        None,
        None,
        None,
    ),  # a sweep exactly at expiry does not close the auction
    (21, 20, "bid", 2, 11, "120", None, None, "120"),
    (22, 22, "bid", 2, 10, "130", None, 50013, None),
    (
        23,
        23,
        "list",
        2,
        None,
        None,
        None,
        50002,
        None,
    ),  # expired, but active until swept
    (24, 24, "sweep", None, None, None, None, None, None),
    (25, 25, "list", 2, None, "150", None, None, "150"),
    (26, 26, "bid", 2, 10, None, None, None, "150.05"),
    (27, 27, "cancel", 2, None, None, None, None, None),
    (28, 28, "cancel", 2, None, None, None, 50021, None),
    (29, 29, "cancel", None, None, None, None, 50020, None),
    (
        30,
        30,
        "list",
        5,
        None,
        None,
        5,
        None,
        "0",
    ),  # neither price nor expiry is validated
    (
        31,
        31,
        "bid",
        5,
        10,
        None,
        None,
        50013,
        None,
    ),  # sweeps before the listing do not close it
    (32, 32, "sweep", None, None, None, None, None, None),
    (33, 33, "list", 6, None, None, None, None, "5"),
    (34, 34, "bid", 6, 10, None, None, None, "5.05"),
    (
        35,
        35,
        "bid",
        6,
        11,
        "5.50",
        None,
        50016,
        None,
    ),  # the 1.00 increment takes effect at this minute
    (36, 36, "bid", 6, 11, "15", None, 50014, None),  # the cap is fixed at listing time
    (37, 37, "bid", 6, 11, None, None, None, "6.05"),
]

# ID, minute, customer, start minute, end minute, active only, expected bids (in order) or error code.
REQUESTS = [
    (
        101,
        40,
        10,
        8,
        34,
        False,
        [
            (34, "Inactive"),
            (26, "Cancelled"),
            (19, "Lost"),
            (14, "Winner"),
            (8, "Lost"),
        ],
    ),
    (102, 40, 10, 8, 34, True, [(34, "Inactive")]),
    (103, 40, 10, 8, 34, None, [(34, "Inactive")]),
    (104, 40, 10, 34, 8, False, []),
    (105, 40, None, 8, 34, True, 50030),
    (106, 40, 99, None, 34, True, 50031),
    (107, 40, 10, None, 34, True, 50032),
    (108, 8, 10, 0, 99, True, [(8, "Active")]),
    (109, 10, 10, 0, 99, True, [(8, "Inactive")]),
    (110, 22, 10, 0, 99, True, [(19, "Inactive")]),
]


@pytest.fixture(scope="module")
def campaign(tmp_path_factory):
    calls = [
        (
            call_id,
            at_minute(minute),
            at_minute(minute),
            op,
            product_id,
            customer_id,
            money(amount),
            at_minute(expiry),
        )
        for call_id, minute, op, product_id, customer_id, amount, expiry, *_ in CAMPAIGN_CALLS
    ]
    calls += [
        (
            call_id,
            at_minute(minute),
            at_minute(minute),
            "history",
            None,
            customer_id,
            None,
            None,
            at_minute(start),
            at_minute(end),
            active_only,
        )
        for call_id, minute, customer_id, start, end, active_only, _ in REQUESTS
    ]
    return write_tables(
        tmp_path_factory.mktemp("campaign"),
        auction_calls=[*reversed(calls), *calls[::3]],
        auction_config=[
            (at_minute(35), money("1"), money("2"), money("0.75"), money("0.5"))
        ],
        products=PRODUCTS,
        customer_accounts=[(10,), (11,)],
    )


def test_replay_returns_expected_outcome_for_each_call(spark, campaign):
    outcomes_df = call_log.replay_call_outcomes(spark, campaign).select(
        "call_id", "error_code", "price"
    )
    assert_same_rows(
        outcomes_df, [(row[0], row[-2], money(row[-1])) for row in CAMPAIGN_CALLS]
    )


def test_reference_model_matches_hand_computed_outcomes(campaign):
    model_outcomes = [
        (call_id, code, price)
        for call_id, _, code, _, price in expected.replay_call_outcomes(campaign)
    ]
    assert model_outcomes == [
        (row[0], row[-2], money(row[-1])) for row in CAMPAIGN_CALLS
    ]


def test_replay_produces_all_four_auction_statuses(spark, campaign):
    auctions_df = call_log.replay_auctions(spark, campaign).select(
        "auction_id", "auction_status", "last_bid_price"
    )
    assert_same_rows(
        auctions_df,
        [
            (1, "FINISHED by PRICE", money("100")),
            (18, "FINISHED by TIME", money("120")),
            (25, "Cancelled", money("150.05")),
            (30, "FINISHED by TIME", None),
            (33, "Active", money("6.05")),
        ],
    )


def test_history_returns_statuses_as_of_call_time(spark, campaign):
    expected_rows = []
    for call_id, *_, response in REQUESTS:
        if isinstance(response, int):
            expected_rows.append((call_id, 0, response, None, None))
        else:
            expected_rows += [
                (call_id, row_no, None, *bid) for row_no, bid in enumerate(response, 1)
            ]
    history_df = call_log.bid_history_at_call_time(spark, campaign)
    assert_same_rows(
        history_df.select("call_id", "row_no", "error_code", "bid_id", "bid_status"),
        expected_rows,
    )


def test_rejected_calls_cover_every_error_code_and_message(spark, campaign):
    rejected_df = call_log.rejected_calls(spark, campaign).select(
        "error_code", "error_message"
    )
    assert dict(to_tuples(rejected_df)) == ERROR_MESSAGES


def test_latest_top_bid_wins_and_timestamp_ties_produce_multiple_winners(
    spark, tmp_path
):
    auctions = [
        (
            auction_id,
            auction_id,
            money("1"),
            money("9"),
            at_minute(0),
            at_minute(5),
            "Active",
            money("20"),
        )
        for auction_id in (1, 2, 3)
    ]
    bid_specs = [
        (1, "Active", 1),
        (1, "Active", 2),
        (2, "Active", 1),
        (2, "Active", 1),
        (3, "Active", 1),
        (3, "Lost", 2),
    ]
    bids = [
        (bid_id, auction_id, 10, money("9"), status, at_minute(minute))
        for bid_id, (auction_id, status, minute) in enumerate(bid_specs)
    ]
    settled_df = procedures.settle_bids(
        spark, write_tables(tmp_path, auctions=auctions, bids=bids), as_of=at_minute(6)
    )
    expected_statuses = ["Lost", "Winner", "Winner", "Winner", "Lost", "Lost"]
    assert_same_rows(
        settled_df.select("bid_id", "bid_status"), enumerate(expected_statuses)
    )


def test_max_decimal_amounts_are_compared_without_precision_loss(spark, tmp_path):
    cap = money("999999999999999.9999")
    amounts = [cap - money("0.0001"), None, cap]
    folder = write_tables(
        tmp_path,
        auctions=[(1, 1, cap - 1, None, at_minute(0), at_minute(99), "Active", cap)],
        auction_calls=[
            (call_id, at_minute(call_id), at_minute(call_id), "bid", 1, 10, amount)
            for call_id, amount in enumerate(amounts, 2)
        ],
        customer_accounts=[(10,)],
    )
    assert_same_rows(
        procedures.place_bids(spark, folder),
        [
            (2, 1, amounts[0], None, "Lost"),
            (3, 1, None, 50014, None),
            (4, 1, cap, None, "Winner"),
        ],
    )


@pytest.mark.parametrize(
    ("bids", "complaint"),
    [
        ([(1, 1, 10, money("1"), "Active", at_minute(1))] * 2, "bids: 1 repeated ids"),
        (
            [(1, 1, None, money("1"), "Active", at_minute(1))],
            "1 rows with an empty required column",
        ),
    ],
)
def test_integrity_audit_fails_on_duplicate_or_null_keys(
    spark, tmp_path, bids, complaint
):
    with pytest.raises(TableIntegrityError, match=complaint):
        auction_reports.audit_integrity(spark, write_tables(tmp_path, bids=bids))
