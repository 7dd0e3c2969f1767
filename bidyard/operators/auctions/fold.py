"""The only sequential step of a replay: each call's result depends on the preceding calls.

This cannot be expressed as a window function. At a price of 75.05 and an increment of 0.05, a bid of
75.08 is rejected and 75.10 is then accepted, so the price is not a running maximum of the bids.

Spark does all order-independent work first, then streams the sorted calls to each task as Arrow
batches. A task holds only the current product's open auctions: at most one, unless race conditions left
more in the stored table. Money is represented in ten-thousandths and timestamps in microseconds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from decimal import Decimal
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from bidyard.operators.auctions.terms import (
    BID_ABOVE_CAP,
    ALREADY_LISTED,
    BID,
    AUCTION_EXPIRED,
    LIST,
    BID_NOT_ABOVE_PRICE,
    NOT_ON_SALE,
    BID_WITHOUT_ACTIVE_AUCTION,
    CANCEL_WITHOUT_ACTIVE_AUCTION,
    BID_INCREMENT_TOO_SMALL,
)

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The `op` of a row that seeds the fold with an auction that was active before the first call.
STORED_OP = "stored"

# Columns passed through unchanged, and the schema of those the fold computes. A rejected default bid
# can need one more digit of precision than any input amount.
PASSTHROUGH_COLUMNS = (
    "call_id",
    "called_at",
    "op",
    "product_id",
    "customer_id",
    "max_bid_price",
    "expire_date",
    "swept_at",
    "sweep_call_id",
)
VERDICT_SCHEMA = "error_code int, auction_id bigint, price decimal(20,4)"

# Input columns, in `AuctionBook._apply` argument order. Only listings can have an `error_code` at this stage.
INPUT_COLUMNS = (
    "op",
    "product_id",
    "called_at",
    "call_id",
    "error_code",
    "amount",
    "min_bid_increment",
)

# Columns used to build an `OpenAuction` from a listing or a stored auction.
OFFER_COLUMNS = (
    "call_id",
    "amount",
    "max_bid_price",
    "expire_date",
    "swept_at",
    "sweep_call_id",
)

Verdict = tuple[int | None, int | None, int | None]


class OpenAuction(NamedTuple):
    """Open auction state. The last two fields identify the sweep, if any, that closes it unless a call does first."""

    auction_id: int
    price: int
    cap: int
    expiry: int
    swept_at: int | None
    sweep_call_id: int | None


class AuctionBook:
    """Tracks open auctions for one product at a time. Calls apply to the auction with the highest id."""

    __slots__ = ("product_id", "_older", "_auction", "_price", "_offers")

    def __init__(
        self, product_id: int | None = None, auctions: Iterable[OpenAuction] = ()
    ):
        self.product_id = product_id
        self._older = list(auctions)
        self._turn_to_next()

    @property
    def auctions(self) -> tuple[OpenAuction, ...]:
        """The open auctions, in ascending id order."""
        return (
            (*self._older, self._auction._replace(price=self._price))
            if self._auction
            else ()
        )

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Apply a batch of calls, sorted by product and call order, and return them with their results."""
        offers = batch.filter(pc.is_in(batch["op"], pa.array([STORED_OP, LIST])))
        self._offers = map(
            OpenAuction, *(to_python(offers[name]) for name in OFFER_COLUMNS)
        )
        results = list(
            chain.from_iterable(
                map(self._apply, *(to_python(batch[name]) for name in INPUT_COLUMNS))
            )
        )
        return (
            batch.select(PASSTHROUGH_COLUMNS)
            .append_column("error_code", pa.array(results[0::3], pa.int32()))
            .append_column("auction_id", pa.array(results[1::3], pa.int64()))
            .append_column("price", _to_money(results[2::3]))
        )

    def _apply(
        self,
        op: str,
        product_id: int,
        time: int,
        call_id: int,
        error: int | None,
        amount: int | None,
        increment: int,
    ) -> Verdict:
        if product_id != self.product_id:
            self.product_id, self._older, self._auction = product_id, [], None
        if op == STORED_OP:
            return self._open(next(self._offers))
        auction = self._auction
        while auction and time > auction.expiry and _is_swept(auction, time, call_id):
            auction = self._turn_to_next()

        if op == LIST:
            return self._list(next(self._offers), error)
        if not auction:
            return (
                (
                    BID_WITHOUT_ACTIVE_AUCTION
                    if op == BID
                    else CANCEL_WITHOUT_ACTIVE_AUCTION
                ),
                None,
                None,
            )
        if op == BID:
            return self._bid(auction, time, amount, increment)
        self._turn_to_next()
        return None, auction.auction_id, None

    def _list(self, offer: OpenAuction, error: int | None) -> Verdict:
        if self._auction and error in (None, NOT_ON_SALE):
            error = ALREADY_LISTED
        return (error, None, None) if error else self._open(offer)

    def _bid(
        self, auction: OpenAuction, time: int, amount: int | None, increment: int
    ) -> Verdict:
        if time > auction.expiry:
            return AUCTION_EXPIRED, auction.auction_id, None
        price, cap = self._price, auction.cap
        bid_value = price + increment if amount is None else amount
        if not price < bid_value <= cap:
            return (
                (BID_ABOVE_CAP if bid_value > cap else BID_NOT_ABOVE_PRICE),
                auction.auction_id,
                bid_value,
            )
        if bid_value == cap:
            self._turn_to_next()
        elif bid_value >= price + increment:
            self._price = bid_value
        else:
            return BID_INCREMENT_TOO_SMALL, auction.auction_id, bid_value
        return None, auction.auction_id, bid_value

    def _open(self, offer: OpenAuction) -> Verdict:
        # Only stored auctions can be open concurrently, and they are loaded before any bid changes a price.
        if self._auction:
            self._older.append(self._auction)
        self._auction, self._price = offer, offer.price
        return None, offer.auction_id, offer.price

    def _turn_to_next(self) -> OpenAuction | None:
        self._auction = self._older.pop() if self._older else None
        self._price = self._auction and self._auction.price
        return self._auction


def _is_swept(auction: OpenAuction, time: int, call_id: int) -> bool:
    return auction.swept_at is not None and (
        auction.swept_at,
        auction.sweep_call_id,
    ) <= (time, call_id)


def to_python(column: pa.Array) -> list:
    """Convert a column to a list, with timestamps and money as integers (much cheaper to create and compare)."""
    if pa.types.is_timestamp(column.type):
        column = column.view(pa.int64())
    elif pa.types.is_decimal(column.type):
        column = column.view(pa.decimal128(38, 0))
        try:
            column = column.cast(pa.int64())
        except pa.ArrowInvalid:
            return [
                None if units is None else int(units) for units in column.to_pylist()
            ]
    return column.to_pandas(integer_object_nulls=True).tolist()


def _to_money(units: Sequence[int | None]) -> pa.Array:
    try:
        unscaled = pa.array(units, pa.int64()).cast(pa.decimal128(20, 0))
    except OverflowError:
        unscaled = pa.array(
            [None if value is None else Decimal(value) for value in units],
            pa.decimal128(20, 0),
        )
    return unscaled.view(pa.decimal128(20, 4))
