"""A simple, unoptimized reference model of the auction rules that applies calls sequentially and mutates rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from types import SimpleNamespace as Record
from typing import NamedTuple

from bidyard.sources.schemas import AUCTIONS, BIDS
from tests.support.tables import read_rows

DEFAULT_CONFIG = Record(
    valid_from=datetime.min,
    min_bid_increment=Decimal("0.05"),
    max_bid_multiplier=Decimal("1"),
    make_flag0_multiplier=Decimal("0.75"),
    make_flag1_multiplier=Decimal("0.5"),
)


class Outcome(NamedTuple):
    error_code: int | None = None
    auction_id: int | None = None
    price: Decimal | None = None

    def as_told(self) -> Outcome:
        """Return the caller-visible outcome. A rejected call exposes only its error code."""
        return Outcome(self.error_code) if self.error_code else self


def read_sorted_calls(
    folder: str, ops: Iterable[str] | None = ("list", "bid", "cancel", "sweep")
) -> list[Record]:
    return [
        call for call in _read_deduplicated_log(folder) if ops is None or call.op in ops
    ]


@cache
def _read_deduplicated_log(folder: str) -> list[Record]:
    calls_by_id = {call.call_id: call for call in read_rows(folder, "auction_calls")}
    return sorted(calls_by_id.values(), key=lambda call: (call.called_at, call.call_id))


def is_late(call: Record) -> bool:
    return call.logged_at - call.called_at > timedelta(hours=1)


class AuctionHouse:
    def __init__(self, folder: str):
        self.versions = [DEFAULT_CONFIG, *read_rows(folder, "auction_config")]
        self.products = {
            product.product_id: product for product in read_rows(folder, "products")
        }
        self.customers = {
            customer.customer_id for customer in read_rows(folder, "customer_accounts")
        }
        self.auctions: dict[int, Record] = {}
        self.auctions_of_product = defaultdict(list)
        self.bids_of_auction = defaultdict(list)
        self.bids_of_customer = defaultdict(list)
        self.live_bids = defaultdict(list)
        for auction in read_rows(folder, "auctions"):
            self._add_auction(auction)
        for bid in read_rows(folder, "bids"):
            self._add_bid(bid)

    def apply(self, call: Record) -> Outcome:
        return {
            "list": self._list,
            "bid": self._bid,
            "cancel": self._cancel,
            "sweep": self._sweep,
        }[call.op](call)

    def run(self, calls: Iterable[Record]) -> list[tuple[Record, Outcome]]:
        return [(call, self.apply(call)) for call in calls]

    def history(self, call: Record) -> list[tuple]:
        error_code = (
            (call.customer_id is None and 50030)
            or (call.customer_id not in self.customers and 50031)
            or (None in (call.start_time, call.end_time) and 50032)
        )
        if error_code:
            return [(call.call_id, 0, error_code, *[None] * 7)]
        rows = []
        for bid in sorted(
            self.bids_of_customer[call.customer_id],
            key=lambda b: (b.bid_date, b.bid_id),
            reverse=True,
        ):
            auction = self.auctions.get(bid.auction_id)
            if auction and call.start_time <= bid.bid_date <= call.end_time:
                if call.active_only is False or auction.auction_status == "Active":
                    bid_fields = (
                        bid.bid_id,
                        bid.auction_id,
                        auction.product_id,
                        bid.bid_value,
                        bid.bid_status,
                    )
                    rows.append(
                        (
                            call.call_id,
                            len(rows) + 1,
                            None,
                            *bid_fields,
                            bid.bid_date,
                            auction.auction_status,
                        )
                    )
        return rows

    def active(self, product_id: int | None = None) -> list[Record]:
        """Return active auctions in ascending ID order, optionally filtered by product."""
        auctions = (
            self.auctions.values()
            if product_id is None
            else self.auctions_of_product[product_id]
        )
        return sorted(
            (a for a in auctions if a.auction_status == "Active"),
            key=lambda a: a.auction_id,
        )

    def auction_rows(self) -> list[tuple]:
        return [
            tuple(getattr(auction, name) for name in AUCTIONS.names)
            for auction in self.auctions.values()
        ]

    def bid_rows(self) -> list[tuple]:
        bids = (
            bid
            for auction_bids in self.bids_of_auction.values()
            for bid in auction_bids
        )
        return [tuple(getattr(bid, name) for name in BIDS.names) for bid in bids]

    def _add_auction(self, auction: Record) -> None:
        auction.placed, auction.swept_by = [], None
        self.auctions[auction.auction_id] = auction
        self.auctions_of_product[auction.product_id].append(auction)

    def _add_bid(self, bid: Record) -> None:
        self.bids_of_auction[bid.auction_id].append(bid)
        self.bids_of_customer[bid.customer_id].append(bid)
        if bid.bid_status == "Active":
            self.live_bids[bid.auction_id].append(bid)

    def _settings(self, call: Record) -> Record:
        return max(
            (v for v in self.versions if v.valid_from <= call.called_at),
            key=lambda v: v.valid_from,
        )

    def _list(self, call: Record) -> Outcome:
        product = self.products.get(call.product_id)
        error_code = (
            (call.product_id is None and 50000)
            or (product is None and 50001)
            or (self.active(call.product_id) and 50002)
            or ((product.sell_end_date or product.discontinued_date) and 50003)
        )
        if error_code:
            return Outcome(error_code)
        config = self._settings(call)
        multiplier = (
            config.make_flag0_multiplier
            if product.make_flag is False
            else config.make_flag1_multiplier
        )
        opening_price = (
            _round_money(product.list_price * multiplier)
            if call.amount is None
            else call.amount
        )
        expiry = call.expire_date or call.called_at + timedelta(days=7)
        cap = _round_money(product.list_price * config.max_bid_multiplier)
        values = (
            call.call_id,
            call.product_id,
            opening_price,
            None,
            call.called_at,
            expiry,
            "Active",
            cap,
        )
        self._add_auction(Record(**dict(zip(AUCTIONS.names, values))))
        return Outcome(None, call.call_id, opening_price)

    def _bid(self, call: Record) -> Outcome:
        error_code = (
            (None in (call.product_id, call.customer_id) and 50010)
            or (call.customer_id not in self.customers and 50011)
            or (not self.active(call.product_id) and 50012)
        )
        if error_code:
            return Outcome(error_code)
        auction = self.active(call.product_id)[-1]
        if auction.expire_date < call.called_at:
            return Outcome(50013, auction.auction_id)
        price = get_current_price(auction)
        increment = self._settings(call).min_bid_increment
        cap = auction.max_bid_price
        bid_value = price + increment if call.amount is None else call.amount
        error_code = (
            (bid_value > cap and 50014)
            or (bid_value <= price and 50015)
            or (bid_value < min(price + increment, cap) and 50016)
        )
        if error_code:
            return Outcome(error_code, auction.auction_id, bid_value)

        values = (
            call.call_id,
            auction.auction_id,
            call.customer_id,
            bid_value,
            "Active",
            call.called_at,
        )
        auction.placed.append(Record(**dict(zip(BIDS.names, values))))
        self._add_bid(auction.placed[-1])
        auction.last_bid_price = bid_value
        bids = self.bids_of_auction[auction.auction_id]
        active_bids = self.live_bids[auction.auction_id]
        for bid in active_bids:
            if bid.bid_value < bid_value:
                bid.bid_status = "Inactive"
        active_bids[:] = [bid for bid in active_bids if bid.bid_status == "Active"]
        if bid_value == cap:
            auction.auction_status = "FINISHED by PRICE"
            _settle_bids(bids, winners=[bid for bid in bids if bid.bid_value == cap])
        return Outcome(None, auction.auction_id, bid_value)

    def _cancel(self, call: Record) -> Outcome:
        error_code = (call.product_id is None and 50020) or (
            not self.active(call.product_id) and 50021
        )
        if error_code:
            return Outcome(error_code)
        auction = self.active(call.product_id)[-1]
        auction.auction_status = "Cancelled"
        for bid in self.bids_of_auction[auction.auction_id]:
            bid.bid_status = "Cancelled"
        return Outcome(None, auction.auction_id)

    def _sweep(self, call: Record) -> Outcome:
        for auction in self.auctions.values():
            if (
                auction.auction_status == "Active"
                and auction.expire_date < call.called_at
            ):
                auction.auction_status, auction.swept_by = "FINISHED by TIME", call
            if auction.auction_status == "FINISHED by TIME":
                bids = self.bids_of_auction[auction.auction_id]
                top_bids = [
                    bid for bid in bids if bid.bid_value == auction.last_bid_price
                ]
                latest_top_bids = [
                    bid
                    for bid in top_bids
                    if not any(other.bid_date > bid.bid_date for other in top_bids)
                ]
                _settle_bids(
                    bids,
                    winners=[
                        bid for bid in latest_top_bids if bid.bid_status == "Active"
                    ],
                )
        return Outcome()


def get_current_price(auction: Record) -> Decimal:
    return (
        auction.initial_bid_price
        if auction.last_bid_price is None
        else auction.last_bid_price
    )


def _round_money(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def _settle_bids(bids: list[Record], winners: list[Record]) -> None:
    for bid in bids:
        if bid in winners:
            bid.bid_status = "Winner"
        elif bid.bid_status in ("Active", "Inactive"):
            bid.bid_status = "Lost"
