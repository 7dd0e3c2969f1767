"""Apply a log of listings, bids, cancellations and sweeps to the stored auctions.

Only the call results are computed sequentially, producing a ledger. The auctions and bids tables, in
their final state or at any earlier point in time, are derived from the ledger by aggregations and joins.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import (
    join_aggregated,
    join_lookup,
    union_by_name,
    find_unmatched_keys,
)
from bidyard.functions.money import MONEY
from bidyard.functions.sieve import KeyBitmapFilter
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.bidding import check_bidders
from bidyard.operators.auctions.fold import STORED_OP
from bidyard.operators.auctions.listings import listing_error, listing_terms
from bidyard.operators.auctions.rules import (
    DEFAULT_SETTINGS,
    attach_rules,
    current_price,
    is_accepted,
    is_active,
)
from bidyard.operators.auctions.sequencing import evaluate_calls_in_order
from bidyard.operators.auctions.settlement import (
    has_timed_out,
    status_when_decided,
    status_when_outbid,
    wins_on_time,
    with_deciding_date,
)
from bidyard.operators.auctions.sweeps import (
    NO_SWEEPS,
    LoggedSweeps,
    Sweeps,
    expiry_position,
    call_position,
)
from bidyard.scratch import materialize
from bidyard.sources.schemas import AUCTIONS, BIDS
from bidyard.sources.tables import Tables

CALL_COLUMNS = ("call_id", "called_at", "op", "product_id", "customer_id")


def replay(tables: Tables, sweeps: Sweeps | None = None) -> Replay:
    """Evaluate the full call log in order. If given, `sweeps` (such as a schedule) overrides the logged sweeps."""
    calls = tables.auction_calls.where(F.col("op").isin(*terms.WRITE_OPS))
    sweeps = sweeps or LoggedSweeps(calls)
    requests = _with_required_settings(calls, tables.auction_config)
    auctions = tables.auctions
    checked_bids, known_customer_bids = _bid_rows(
        calls, requests, tables.customer_accounts
    )
    # The queue is read several times, so materialize the rows that require a join.
    joined = materialize(
        union_by_name(_listing_rows(requests, tables.products, sweeps), checked_bids)
    )
    queue = union_by_name(
        _stored_rows(auctions, sweeps),
        joined,
        known_customer_bids,
        _closing_rows(requests),
    )
    return Replay(_evaluate_calls(queue, calls), auctions, sweeps)


def place_bids(tables: Tables) -> Replay:
    """Evaluate only the bid calls, in order. Each accepted bid sets the price that the next must exceed."""
    calls = tables.auction_calls.where(F.col("op") == terms.BID)
    requests = _with_required_settings(calls, tables.auction_config)
    queue = union_by_name(
        _stored_rows(tables.auctions, NO_SWEEPS),
        *_bid_rows(calls, requests, tables.customer_accounts),
    )
    return Replay(_evaluate_calls(queue, calls), tables.auctions, NO_SWEEPS)


@dataclass(frozen=True)
class Replay:
    """The result of evaluating a call log.

    `ledger` has one row per call with its `error_code`. It also includes listing terms, and the
    `auction_id` and `price` of bids that were rejected after those values were resolved.
    """

    ledger: DataFrame
    stored_auctions: DataFrame
    sweeps: Sweeps

    def materialized(self) -> Replay:
        """Return a copy with the ledger materialized. Use it before reading anything other than `outcomes`."""
        return replace(self, ledger=materialize(self.ledger))

    def without_refusals(self) -> Replay:
        """Return a copy with only the accepted calls, which produces the same auctions and bids."""
        return replace(self, ledger=self.ledger.where(is_accepted()))

    def keep_histories(self) -> Replay:
        """Materialize and cache `auction_histories`. Use it when both the auctions and the bids will be read."""
        vars(self)["auction_histories"] = materialize(self.auction_histories)
        return self

    def accepted(self, *ops: str) -> DataFrame:
        return self.ledger.where(is_accepted() & F.col("op").isin(*ops))

    @property
    def outcomes(self) -> DataFrame:
        """The response to each call: an error code if rejected, otherwise the auction id and price."""
        result_columns = [
            F.when(is_accepted(), F.col(name)).alias(name)
            for name in ("auction_id", "price")
        ]
        return self.ledger.select(*CALL_COLUMNS, "error_code", *result_columns)

    @cached_property
    def lives(self) -> DataFrame:
        """The final state and lifecycle of every auction that was active at some point in the replay.

        Adds to the table's columns: `listing` and `closing`, the positions of the calls that opened
        and closed the auction; `price_at_start`; `new_bids`, the number of accepted bids; and
        `top_bid`, `leader_id`, `last_bid_call_id` and `last_bid_at` from the last accepted bid.
        """
        stored = self.sweeps.attach_next(
            self.stored_auctions.where(is_active()), expiry_position(F.lit(None))
        )
        listed = self.accepted(terms.LIST).select(
            "auction_id",
            "product_id",
            F.col("price").alias("initial_bid_price"),
            F.col("called_at").alias("start_date"),
            "expire_date",
            "max_bid_price",
            "swept_at",
            "sweep_call_id",
            call_position(*terms.CALL_ORDER).alias("listing"),
        )
        cancellation = call_position("cancelled_at", "cancel_call_id")
        purchase = F.when(
            F.col("top_bid") == F.col("max_bid_price"),
            call_position("last_bid_at", "last_bid_call_id"),
        )
        sweep = call_position("swept_at", "sweep_call_id")
        status = (
            F.when(cancellation.isNotNull(), terms.CANCELLED)
            .when(purchase.isNotNull(), terms.FINISHED_BY_PRICE)
            .when(sweep.isNotNull(), terms.FINISHED_BY_TIME)
            .otherwise(terms.ACTIVE)
        )
        final_state = {
            "auction_status": status,
            "closing": F.coalesce(cancellation, purchase, sweep),
            "price_at_start": current_price(),
            "last_bid_price": F.coalesce("top_bid", "last_bid_price"),
            "new_bids": F.coalesce(F.col("new_bids"), F.lit(0)),
        }
        lifecycles = (
            union_by_name(stored, listed)
            .join(self._activity(), "auction_id", "left")
            .withColumns(final_state)
        )
        return lifecycles.drop(
            "cancelled_at", "cancel_call_id", "swept_at", "sweep_call_id"
        )

    @cached_property
    def auction_histories(self) -> DataFrame:
        """The union of `lives` and the auctions that were already closed before the replay.

        `settling` is the position of the call that set the final status of an auction's bids. For
        an auction that timed out before the log began, this is the first sweep.
        """
        already_closed = self.stored_auctions.where(~is_active())
        return union_by_name(
            self.lives.withColumn("settling", F.col("closing")),
            already_closed.withColumn(
                "settling", F.when(has_timed_out(), self.sweeps.first())
            ),
        )

    @property
    def auctions(self) -> DataFrame:
        """The auctions table after the last call."""
        return self.auction_histories.select(AUCTIONS.names)

    @property
    def placed_bids(self) -> DataFrame:
        """The accepted bids in their initial state. `placed` is set to true to distinguish them from stored bids."""
        return self.accepted(terms.BID).select(
            F.col("call_id").alias("bid_id"),
            "auction_id",
            "customer_id",
            F.col("price").alias("bid_value"),
            F.lit(terms.ACTIVE).alias("bid_status"),
            F.col("called_at").alias("bid_date"),
            F.lit(True).alias("placed"),
        )

    def decided_auctions(self, stored_bids: DataFrame) -> DataFrame:
        """Add `deciding_date` to `auction_histories`. Among accepted bids, only the last matches the final price."""
        deciding_date = F.greatest(
            "deciding_date", F.when(has_timed_out(), F.col("last_bid_at"))
        )
        return with_deciding_date(self.auction_histories, stored_bids).withColumn(
            "deciding_date", deciding_date
        )

    def bid_histories(self, stored_bids: DataFrame) -> DataFrame:
        """Return stored and accepted bids with their final status and their auction's history.

        `first_status` is a bid's status when it was stored or placed, and `placing` is the
        position of the call that placed it.
        """
        bids = with_final_status(
            union_by_name(stored_bids, self.placed_bids),
            self.decided_auctions(stored_bids),
        )
        return bids.withColumn(
            "placing", F.when(F.col("placed"), call_position(*terms.BID_ORDER))
        ).drop("placed")

    def bids(self, stored_bids: DataFrame) -> DataFrame:
        """Return the bids table after the last call."""
        return self.bid_histories(stored_bids).select(BIDS.names)

    def _activity(self) -> DataFrame:
        """Aggregate accepted bids and cancellations per auction. Bids strictly increase, so the highest is the last."""
        is_cancel = F.col("op") == terms.CANCEL
        return (
            self.accepted(terms.BID, terms.CANCEL)
            .groupBy("auction_id")
            .agg(
                F.count("price").alias("new_bids"),
                F.max("price").alias("top_bid"),
                F.max_by("customer_id", "price").alias("leader_id"),
                F.max_by("call_id", "price").alias("last_bid_call_id"),
                F.max_by("called_at", "price").alias("last_bid_at"),
                F.max(F.when(is_cancel, F.col("called_at"))).alias("cancelled_at"),
                F.max(F.when(is_cancel, F.col("call_id"))).alias("cancel_call_id"),
            )
        )


def with_final_status(
    bids: DataFrame, auctions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join bids to `Replay.decided_auctions` and set their final status, keeping the original in `first_status`."""
    statuses = {
        "first_status": F.col("bid_status"),
        "bid_status": status_when_outbid(F.col("top_bid")),
    }
    return (
        join_aggregated(bids, auctions, "auction_id", how)
        .withColumns(statuses)
        .withColumn("bid_status", _final_bid_status())
    )


def _final_bid_status() -> Column:
    return (
        F.when(F.col("settling").isNull(), F.col("bid_status"))
        .when(F.col("auction_status") == terms.CANCELLED, terms.CANCELLED)
        .when(has_timed_out(), status_when_decided(wins_on_time()))
        .otherwise(status_when_decided(F.col("bid_value") == F.col("max_bid_price")))
    )


def _evaluate_calls(queue: DataFrame, calls: DataFrame) -> DataFrame:
    return evaluate_calls_in_order(queue, sized_by=calls).withColumn(
        "price", F.col("price").try_cast(MONEY)
    )


def _with_required_settings(calls: DataFrame, config: DataFrame) -> DataFrame:
    requests = attach_rules(
        calls.select(*CALL_COLUMNS, "amount", "expire_date"), config
    )
    return requests.withColumns(
        {
            name: F.coalesce(
                name, F.raise_error(f"A version of the settings lacks {name}.")
            )
            for name in DEFAULT_SETTINGS
        }
    )


def _stored_rows(auctions: DataFrame, sweeps: Sweeps) -> DataFrame:
    """Convert active auctions to seed rows for the fold. They have no `called_at`, so they sort before all calls."""
    seed_rows = auctions.where(is_active()).select(
        F.col("auction_id").alias("call_id"),
        F.lit(STORED_OP).alias("op"),
        "product_id",
        current_price().alias("amount"),
        "max_bid_price",
        "expire_date",
    )
    return sweeps.attach_next(seed_rows, expiry_position(F.lit(None)))


def _listing_rows(
    requests: DataFrame, products: DataFrame, sweeps: Sweeps
) -> DataFrame:
    listings = join_lookup(
        requests.where(F.col("op") == terms.LIST), products, "product_id"
    )
    priced = listings.withColumns(listing_terms()).select(
        *CALL_COLUMNS,
        listing_error(taken=F.lit(False)).alias("error_code"),
        F.col("initial_bid_price").alias("amount"),
        "max_bid_price",
        "expire_date",
    )
    return sweeps.attach_next(priced, expiry_position(call_position(*terms.CALL_ORDER)))


def _bid_rows(
    calls: DataFrame, requests: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the bids whose ids needed row-level validation, and the rest, whose customers are known to exist."""
    is_bid = F.col("op") == terms.BID
    columns = (*CALL_COLUMNS, "amount", "min_bid_increment")
    unmatched_filter = KeyBitmapFilter(
        find_unmatched_keys(calls.where(is_bid), customers, "customer_id"),
        "customer_id",
    )
    bids_to_check, known_customer_bids = unmatched_filter.split(
        requests.where(is_bid).select(*columns), also=F.col("product_id").isNull()
    )
    # A literal `op` lets Spark skip scanning `known_customer_bids` when filtering for sweeps and rejected calls.
    return check_bidders(bids_to_check, customers), known_customer_bids.withColumn(
        "op", F.lit(terms.BID)
    )


def _closing_rows(requests: DataFrame) -> DataFrame:
    missing_product = (F.col("op") == terms.CANCEL) & F.col("product_id").isNull()
    closing_calls = requests.where(F.col("op").isin(terms.CANCEL, terms.SWEEP))
    return closing_calls.select(
        *CALL_COLUMNS,
        F.when(missing_product, terms.CANCEL_WITHOUT_PRODUCT).alias("error_code"),
    )
