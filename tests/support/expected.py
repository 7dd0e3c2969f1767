"""Expected output rows for the replay jobs, computed with the sequential reference model.

Each expected-output function is named after its job and takes the folder of input tables.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import groupby

from bidyard.operators.auctions.terms import ERROR_MESSAGES, KNOWN_OPS, WRITE_OPS
from tests.support.model import (
    DEFAULT_CONFIG,
    AuctionHouse,
    Record,
    read_sorted_calls,
    is_late,
    get_current_price,
)
from tests.support.tables import read_rows


def replay_calls(folder: str, calls: Sequence[Record] | None = None) -> AuctionHouse:
    model = AuctionHouse(folder)
    model.run(read_sorted_calls(folder) if calls is None else calls)
    return model


def replay_call_outcomes(folder: str) -> list[tuple]:
    outcomes = AuctionHouse(folder).run(read_sorted_calls(folder))
    return [(call.call_id, call.op, *outcome.as_told()) for call, outcome in outcomes]


def replay_auctions(folder: str) -> list[tuple]:
    return replay_calls(folder).auction_rows()


def replay_bids(folder: str) -> list[tuple]:
    return replay_calls(folder).bid_rows()


def place_bids(folder: str) -> list[tuple]:
    model = AuctionHouse(folder)
    outcomes = model.run(read_sorted_calls(folder, ["bid"]))
    statuses = {
        bid.bid_id: bid.bid_status
        for auction in model.auctions.values()
        for bid in auction.placed
    }
    return [
        (call.call_id, auction_id, price, code, statuses.get(call.call_id))
        for call, (code, auction_id, price) in outcomes
    ]


def bid_history_at_call_time(folder: str) -> list[tuple]:
    model, rows = AuctionHouse(folder), []
    for call in read_sorted_calls(folder, KNOWN_OPS):
        if call.op == "history":
            rows += model.history(call)
        else:
            model.apply(call)
    return rows


def rejected_calls(folder: str) -> list[tuple]:
    outcomes = [row[:3] for row in replay_call_outcomes(folder)]
    outcomes += [
        (call_id, "history", code)
        for call_id, _, code, *_ in bid_history_at_call_time(folder)
    ]
    return [
        (call_id, op, code, ERROR_MESSAGES[code])
        for call_id, op, code in outcomes
        if code
    ]


def auction_daily_snapshots(folder: str) -> list[tuple]:
    model, rows = AuctionHouse(folder), []
    for day, calls in groupby(
        read_sorted_calls(folder, None), key=lambda call: call.called_at.date()
    ):
        model.run(call for call in calls if call.op in WRITE_OPS)
        for auction in model.active():
            bid_count = sum(bid.bid_date.date() == day for bid in auction.placed)
            is_overdue = auction.expire_date.date() <= day
            rows.append(
                (
                    day,
                    auction.auction_id,
                    auction.product_id,
                    get_current_price(auction),
                    bid_count,
                    is_overdue,
                )
            )
    return rows


def sweep_delay(folder: str) -> list[tuple]:
    model = AuctionHouse(folder)
    rejected_bids = Counter()
    blocked_listings = Counter()
    for call in read_sorted_calls(folder):
        outcome = model.apply(call)
        if outcome.error_code == 50013:
            rejected_bids[outcome.auction_id] += 1
        if outcome.error_code == 50002:
            blocked_listings.update(
                a.auction_id
                for a in model.active(call.product_id)
                if a.expire_date < call.called_at
            )
    rows = []
    for auction_id, auction in model.auctions.items():
        if sweep := auction.swept_by:
            delay_seconds = (sweep.called_at - auction.expire_date) // timedelta(
                seconds=1
            )
            sweep_fields = (sweep.call_id, sweep.called_at, delay_seconds)
            rows.append(
                (
                    auction_id,
                    auction.product_id,
                    auction.expire_date,
                    *sweep_fields,
                    rejected_bids[auction_id],
                    blocked_listings[auction_id],
                )
            )
    return rows


def rule_change_impact(folder: str) -> list[tuple]:
    configured_model = AuctionHouse(folder)
    default_model = AuctionHouse(folder)
    default_model.versions = [DEFAULT_CONFIG]
    call_counts = Counter()
    repriced_counts = Counter()
    for call in read_sorted_calls(folder):
        actual = configured_model.apply(call)
        default = default_model.apply(call)
        key = call.op, actual.error_code or 0, default.error_code or 0
        call_counts[key] += 1
        repriced_counts[key] += key[1:] == (0, 0) and actual.price != default.price
    return [(*key, count, repriced_counts[key]) for key, count in call_counts.items()]


def hourly_call_outcomes(folder: str) -> list[tuple]:
    hourly_outcomes = defaultdict(list)
    for call, outcome in AuctionHouse(folder).run(read_sorted_calls(folder)):
        hourly_outcomes[
            call.called_at.replace(minute=0, second=0, microsecond=0), call.op
        ].append((call, outcome.error_code))
    rows = []
    for key, outcomes in hourly_outcomes.items():
        error_counts = Counter(code for _, code in outcomes if code)
        customer_ids = {call.customer_id for call, _ in outcomes} - {None}
        top_code = min(
            error_counts, key=lambda code: (-error_counts[code], code), default=None
        )
        peak_per_second = max(
            Counter(
                call.called_at.replace(microsecond=0) for call, _ in outcomes
            ).values()
        )
        rows.append(
            (
                *key,
                len(outcomes) - error_counts.total(),
                error_counts.total(),
                len(customer_ids),
                top_code,
                peak_per_second,
            )
        )
    return rows


def merged_auctions(folder: str, batch_ends: Sequence[datetime]) -> list[tuple]:
    """Return the auction rows after batches of the calls logged before each cutoff in `batch_ends`."""
    states, last_changed_batch = {}, {}
    for batch_number, batch_end in enumerate([datetime.min, *batch_ends]):
        model = replay_calls(
            folder,
            [call for call in read_sorted_calls(folder) if call.logged_at < batch_end],
        )
        previous_states, states = states, {
            auction_id: (
                auction.product_id,
                auction.auction_status,
                auction.last_bid_price,
                len(model.bids_of_auction[auction_id]),
            )
            for auction_id, auction in model.auctions.items()
        }
        last_changed_batch |= {
            auction_id: batch_number
            for auction_id, state in states.items()
            if state != previous_states.get(auction_id)
        }
    return [
        (auction_id, *state, last_changed_batch[auction_id])
        for auction_id, state in states.items()
    ]


def stream_call_outcomes(folder: str) -> list[tuple]:
    rows = [
        (call.call_id, call.op, "late", None, None, None)
        for call in read_sorted_calls(folder)
        if is_late(call)
    ]
    for call, outcome in AuctionHouse(folder).run(read_on_time_calls(folder)):
        rows.append(
            (
                call.call_id,
                call.op,
                "refused" if outcome.error_code else "accepted",
                *outcome.as_told(),
            )
        )
    return rows


def stream_auction_board(folder: str) -> list[tuple]:
    rows = []
    for auction in replay_calls(folder, read_on_time_calls(folder)).active():
        terms = (get_current_price(auction), auction.max_bid_price, auction.expire_date)
        leader_id = auction.placed[-1].customer_id if auction.placed else None
        rows.append(
            (
                auction.auction_id,
                auction.product_id,
                *terms,
                len(auction.placed),
                leader_id,
            )
        )
    return rows


def stream_bid_ledger(folder: str) -> list[tuple]:
    model = replay_calls(folder, read_on_time_calls(folder))
    rows = []
    for bid_id, auction_id, *bid_fields in model.bid_rows():
        auction = model.auctions.get(
            auction_id, Record(product_id=None, auction_status=None)
        )
        rows.append(
            (
                bid_id,
                auction_id,
                auction.product_id,
                *bid_fields,
                auction.auction_status,
            )
        )
    return rows


def run_clearance_campaign(folder: str) -> list[tuple]:
    model = AuctionHouse(folder)
    launches = read_rows(folder, "product_launches")
    listed_auctions = []
    sweep_times = [
        datetime(2024, 11, 18) + timedelta(days=offset) for offset in range(15)
    ]
    sweeps = [Record(op="sweep", called_at=sweep_time) for sweep_time in sweep_times]
    for call in sorted(
        sweeps + read_sorted_calls(folder, ["bid", "cancel"]),
        key=lambda call: call.called_at,
    ):
        model.apply(call)
        if call.op == "sweep" and (now := call.called_at) < sweep_times[-1]:
            upcoming_launches = [
                row
                for row in launches
                if row.launch_date
                and now <= row.launch_date <= now + timedelta(days=14)
            ]
            for row in sorted(upcoming_launches, key=lambda row: row.launch_date):
                listing_args = {
                    "product_id": row.product_id,
                    "amount": None,
                    "expire_date": None,
                }
                outcome = model.apply(
                    Record(
                        op="list",
                        call_id=10**15 + len(listed_auctions),
                        called_at=now,
                        **listing_args,
                    )
                )
                if not outcome.error_code:
                    listed_auctions.append(
                        (model.auctions[outcome.auction_id], row.launch_date)
                    )
    rows = []
    for auction, launch_date in listed_auctions:
        winner_id = next(
            (bid.customer_id for bid in auction.placed if bid.bid_status == "Winner"),
            None,
        )
        listing_fields = (
            auction.product_id,
            auction.start_date,
            launch_date,
            auction.initial_bid_price,
        )
        result_fields = (
            auction.auction_status,
            auction.last_bid_price,
            len(auction.placed),
            winner_id,
        )
        rows.append((*listing_fields, auction.max_bid_price, *result_fields))
    return rows


def stream_scheduled_settlement(folder: str) -> list[tuple]:
    sweep_times = (
        datetime(2024, 11, 18) + timedelta(hours=offset)
        for offset in range(14 * 24 + 1)
    )
    calls = [Record(op="sweep", called_at=sweep_time) for sweep_time in sweep_times] + [
        c for c in read_on_time_calls(folder) if c.op != "sweep"
    ]
    rows = []
    for auction_id, auction in replay_calls(
        folder, sorted(calls, key=lambda call: call.called_at)
    ).auctions.items():
        if auction.swept_by:
            result_fields = (
                auction.last_bid_price,
                auction.placed[-1].bid_id if auction.placed else None,
            )
            rows.append(
                (
                    auction_id,
                    auction.product_id,
                    auction.expire_date,
                    auction.swept_by.called_at,
                    *result_fields,
                )
            )
    return rows


def read_on_time_calls(folder: str) -> list[Record]:
    return [call for call in read_sorted_calls(folder) if not is_late(call)]
