"""Speculative slice evaluation matches a single sequential pass, regardless of how a product's calls are sliced."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import chain, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidyard.operators.auctions.fold import AuctionBook
from bidyard.operators.auctions.sequencing import find_entry_states, simulate_slice

MONEY = pa.decimal128(19, 4)
TIME = pa.timestamp("us")
QUEUE_SCHEMA = pa.schema(
    {
        "op": pa.string(),
        "error_code": pa.int32(),
        **dict.fromkeys(
            ["product_id", "call_id", "customer_id", "sweep_call_id"], pa.int64()
        ),
        **dict.fromkeys(["called_at", "expire_date", "swept_at"], TIME),
        **dict.fromkeys(["amount", "min_bid_increment", "max_bid_price"], MONEY),
    }
)

NO_EXPIRY = 10**9


def listing(price: int, cap: int, lasts: int = NO_EXPIRY) -> dict:
    return {
        "op": "list",
        "amount": Decimal(price),
        "max_bid_price": Decimal(cap),
        "lasts": lasts,
    }


def bid(amount: int | None, step: int = 2) -> dict:
    return {
        "op": "bid",
        "amount": None if amount is None else Decimal(amount),
        "min_bid_increment": Decimal(step),
    }


def make_queue_batch(*product_calls: list[dict]) -> pa.RecordBatch:
    """Build a batch of each product's calls, one per tick, with a sweep two ticks after each expiry."""
    rows = []
    for product_id, calls in enumerate(product_calls):
        for call in calls:
            tick = len(rows)
            expiry = tick + call.get("lasts", 0)
            times = {
                "called_at": tick,
                "expire_date": expiry,
                "swept_at": expiry + 2,
                "sweep_call_id": 0,
            }
            rows.append({"product_id": product_id, "call_id": tick, **times, **call})
    return pa.RecordBatch.from_pylist(rows, QUEUE_SCHEMA)


def evaluate_in_slices(
    queue: pa.RecordBatch, slice_size: int
) -> tuple[pa.Table, list[dict]]:
    """Return the call outcomes and the slices evaluated in each pass while resolving the entry states."""
    slices = dict(
        enumerate(
            queue.slice(start, slice_size) for start in range(0, len(queue), slice_size)
        )
    )
    passes = []

    def make_book(slice_id: int, entries: dict) -> AuctionBook:
        return AuctionBook(
            slices[slice_id]["product_id"][0].as_py(), entries.get(slice_id, ())
        )

    def run_pass(entries: dict) -> dict:
        passes.append(entries or slices)
        return {
            slice_id: simulate_slice(make_book(slice_id, entries), [slices[slice_id]])
            for slice_id in entries or slices
        }

    entry_states = find_entry_states(run_pass)
    return (
        pa.Table.from_batches(
            [
                make_book(slice_id, entry_states).judge(calls)
                for slice_id, calls in slices.items()
            ]
        ),
        passes,
    )


amount_strategy = st.integers(0, 12)
call_strategy = st.one_of(
    st.builds(bid, st.none() | amount_strategy, st.integers(-1, 3)),
    st.builds(bid, st.none() | amount_strategy),
    st.builds(
        listing,
        amount_strategy,
        st.sampled_from([8, 12]),
        st.sampled_from([0, 5, NO_EXPIRY]),
    ),
    st.just({"op": "cancel"}),
)
product_calls_strategy = st.lists(
    st.lists(call_strategy, min_size=1, max_size=30), min_size=1, max_size=3
)


@settings(deadline=None, database=None)
@given(product_calls_strategy, st.integers(1, 8))
def test_sliced_evaluation_matches_single_pass(product_calls, slice_size):
    queue = make_queue_batch(*product_calls)
    assert (
        evaluate_in_slices(queue, slice_size)[0].to_pylist()
        == AuctionBook().judge(queue).to_pylist()
    )


@settings(deadline=None, database=None)
@given(product_calls_strategy)
def test_accepted_bids_increase_and_stay_within_cap(product_calls):
    accepted = [
        row
        for row in AuctionBook().judge(make_queue_batch(*product_calls)).to_pylist()
        if row["error_code"] is None
    ]
    for list_call in (row for row in accepted if row["op"] == "list"):
        bids = [
            row["price"]
            for row in accepted
            if row["op"] == "bid" and row["auction_id"] == list_call["call_id"]
        ]
        assert all(
            low < high <= list_call["max_bid_price"]
            for low, high in pairwise([list_call["price"], *bids])
        )


def generate_rising_bids(length: int) -> list[dict]:
    """Generate noisy rising bids mixed with default bids and attempts to relist the product."""
    rng = Random(1)
    kinds = rng.choices(["amount", "default", "list"], [88, 10, 2], k=length)
    calls = {"default": bid(None), "list": listing(0, 10**6)}
    return [
        calls.get(kind) or bid(3 * tick + rng.randrange(-4, 5))
        for tick, kind in enumerate(kinds)
    ]


HOT_PRODUCTS = {
    "one long auction": [listing(0, 10**6), *generate_rising_bids(10_000)],
    "only default bids": [listing(0, 10**6), *[bid(None)] * 10_000],
    "default bids that stall below the cap": [listing(0, 9_001), *[bid(None)] * 10_000],
    "an early bid above all others": [
        listing(0, 10**6),
        bid(500_000),
        *generate_rising_bids(10_000),
    ],
    "sold at the cap again and again": [
        listing(0, 10**6),
        *generate_rising_bids(730),
        bid(10**6),
    ]
    * 14,
    "cancelled again and again": [
        listing(0, 10**6),
        *generate_rising_bids(730),
        {"op": "cancel"},
    ]
    * 14,
    "swept and listed again": [
        listing(0, 10**6, lasts=4_000),
        *generate_rising_bids(10_000),
    ],
}


@pytest.mark.parametrize("shape", HOT_PRODUCTS)
def test_hundred_slices_converge_in_few_passes(shape):
    queue = make_queue_batch(HOT_PRODUCTS[shape])
    outcomes, passes = evaluate_in_slices(queue, 100)
    assert outcomes.equals(pa.Table.from_batches([AuctionBook().judge(queue)]))
    assert len(passes) <= 6


@pytest.mark.parametrize("slices", [24, 100])
def test_slice_reruns_are_bounded_when_speculation_always_fails(slices):
    queue = make_queue_batch([listing(185, 370), bid(None, step=5)] * 50 * slices)
    outcomes, passes = evaluate_in_slices(queue, 100)
    assert outcomes.equals(pa.Table.from_batches([AuctionBook().judge(queue)]))
    run_counts = Counter(chain(*passes))
    assert (
        len(passes) > 10
        and run_counts.total() <= 5 * slices
        and max(run_counts.values()) <= 6
    )
