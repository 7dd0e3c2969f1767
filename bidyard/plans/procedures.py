"""Auction procedures, each applied to a batch of calls.

Jobs that write share one output directory, which serves as the auction database. A job starts
from the auctions and bids stored there, falling back to the exports if none are stored yet. It
skips calls that it has already processed, so reruns are idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.errors import JobError
from bidyard.functions.clock import moment
from bidyard.functions.joins import union_by_name, anti_join
from bidyard.operators.auctions import (
    bidding,
    cancellation,
    history,
    listings,
    replay,
    rules,
    settlement,
    terms,
)
from bidyard.plans.calendar import FIRST_DISPATCH
from bidyard.scratch import materialize
from bidyard.sources.schemas import BIDS
from bidyard.sources.store import TableStore
from bidyard.sources.tables import Folders, Tables


def add_products_to_auction(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Open auctions for the listing calls, at most one per product, and return each call's outcome."""
    store = TableStore(spark, output_dir)
    tables = _pending(store, data_dir, terms.LIST)
    outcomes = materialize(
        listings.open_auctions(
            tables.auction_calls,
            tables.products,
            tables.auctions,
            tables.auction_config,
        )
    )
    return _publish_outcomes(
        store,
        terms.LIST,
        outcomes,
        auctions=listings.append_auctions(tables.auctions, outcomes),
    )


def place_bids(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Apply the bid calls in order, and return each call's outcome with its current bid status."""
    store = TableStore(spark, output_dir)
    tables = _pending(store, data_dir, terms.BID)
    result = replay.place_bids(tables).materialized().keep_histories()
    new_outcomes = result.ledger.select(
        "call_id", "auction_id", F.col("price").alias("bid_value"), "error_code"
    )
    outcomes = _publish_outcomes(
        store,
        terms.BID,
        new_outcomes,
        auctions=result.auctions,
        bids=result.bids(tables.bids),
    )
    statuses = store.read("bids").select(F.col("bid_id").alias("call_id"), "bid_status")
    accepted = outcomes.where(rules.is_accepted()).join(statuses, "call_id", "left")
    return union_by_name(accepted, outcomes.where(~rules.is_accepted()))


def cancel_auctions(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Cancel auctions and all their bids for the cancel calls, and return each call's outcome."""
    store = TableStore(spark, output_dir)
    tables = _pending(store, data_dir, terms.CANCEL)
    outcomes = materialize(
        cancellation.cancel_auctions(tables.auction_calls, tables.auctions, tables.bids)
    )
    return _publish_outcomes(
        store,
        terms.CANCEL,
        outcomes,
        auctions=cancellation.mark_cancelled(
            tables.auctions, "auction_status", outcomes
        ),
        bids=cancellation.mark_cancelled(tables.bids, "bid_status", outcomes),
    )


def update_auction_status(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = FIRST_DISPATCH,
) -> DataFrame:
    """Close the auctions that expired before `as_of`, settle their bids, and return all auctions with their bids."""
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir, first=store)
    auctions = settlement.expire_auctions(tables.auctions, as_of)
    store.publish(
        replace={
            "auctions": auctions,
            "bids": settlement.settle_bids(auctions, tables.bids).select(BIDS.names),
        }
    )
    return settlement.join_auctions_to_bids(store.read("auctions"), store.read("bids"))


def bid_history(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the results of the history calls from the stored auctions and bids, newest bid first."""
    tables = Tables(spark, data_dir)
    return history.bid_history(
        tables.auction_calls, tables.bids, tables.auctions, tables.customer_accounts
    )


def customer_bid_history(
    spark: SparkSession,
    data_dir: Folders,
    customer_id: int,
    start_time: datetime,
    end_time: datetime,
    include_closed: bool = False,
) -> DataFrame:
    """Look up one customer's bids within a time range, newest first. Defaults to active auctions only."""
    tables = Tables(spark, data_dir)
    matches_customer = F.col("customer_id") == customer_id
    if tables.customer_accounts.where(matches_customer).isEmpty():
        raise JobError(
            f"{terms.UNKNOWN_CUSTOMER}: {terms.ERROR_MESSAGES[terms.UNKNOWN_CUSTOMER]}"
        )
    bids = tables.bids.where(
        matches_customer
        & F.col("bid_date").between(moment(start_time), moment(end_time))
    )
    auctions = (
        tables.auctions if include_closed else tables.auctions.where(rules.is_active())
    )
    return (
        bids.join(auctions, "auction_id")
        .select(*history.SHOWN_COLUMNS)
        .orderBy(*map(F.desc, terms.BID_ORDER))
    )


def repair_open_auctions(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Store the results of `mark_outbid` followed by `close_at_cap`, and return the changed auctions.

    Concurrent or interrupted bids can leave an active auction out of sync with its bids. Run this after
    an import, since new bids are validated against the stored last price.
    """
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir, first=store)
    auctions, bids = settlement.refresh_active_auctions(tables.auctions, tables.bids)
    store.publish(replace={"auctions": auctions, "bids": bids})
    return settlement.find_changed_auctions(
        (tables.auctions, tables.bids), (store.read("auctions"), store.read("bids"))
    )


def attach_rules(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each call to the settings in effect when it was made."""
    tables = Tables(spark, data_dir)
    calls = tables.auction_calls.select("call_id", "called_at").distinct()
    return rules.attach_rules(calls, tables.auction_config).drop("called_at")


def check_listings(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Dry run: check each listing call independently for whether its product is eligible for auction."""
    tables = Tables(spark, data_dir)
    return listings.check_listings(
        tables.auction_calls, tables.products, tables.auctions
    )


def price_listings(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the opening price, cap and expiry of each listing call, filling in defaults."""
    tables = Tables(spark, data_dir)
    return listings.price_listings(
        tables.auction_calls, tables.products, tables.auction_config
    )


def current_prices(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each active auction's price, default next bid, cap and expiry."""
    tables = Tables(spark, data_dir)
    return bidding.current_prices(tables.auctions, tables.auction_config)


def check_bids(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Dry run: validate each bid call independently against the stored auctions."""
    tables = Tables(spark, data_dir)
    return bidding.check_bids(
        tables.auction_calls,
        tables.auctions,
        tables.customer_accounts,
        tables.auction_config,
    )


def mark_outbid(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the bids of active auctions, with superseded bids marked as outbid and the last price updated."""
    tables = Tables(spark, data_dir)
    updated = settlement.mark_outbid(tables.auctions, tables.bids)
    return updated.select(
        "bid_id", "auction_id", "bid_value", "bid_status", "last_bid_price"
    )


def close_at_cap(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the bids of active auctions after closing any auction with a bid at the price cap."""
    tables = Tables(spark, data_dir)
    updated = settlement.close_at_cap(tables.auctions, tables.bids)
    return updated.select(
        "bid_id", "auction_id", "bid_value", "bid_status", "auction_status"
    )


def expire_auctions(
    spark: SparkSession, data_dir: Folders, as_of: datetime = FIRST_DISPATCH
) -> DataFrame:
    """Dry run: return the auctions table after an expiry sweep at `as_of`."""
    return settlement.expire_auctions(Tables(spark, data_dir).auctions, as_of)


def settle_bids(
    spark: SparkSession, data_dir: Folders, as_of: datetime = FIRST_DISPATCH
) -> DataFrame:
    """Dry run: return the bids table after an expiry sweep at `as_of`, with each bid's previous status."""
    tables = Tables(spark, data_dir)
    return settlement.settle_bids(
        settlement.expire_auctions(tables.auctions, as_of), tables.bids
    )


def _pending(store: TableStore, data_dir: Folders, op: str) -> Tables:
    """Return the current tables, excluding `op` calls that already have an outcome."""
    tables = Tables(store.spark, data_dir, first=store)
    return tables.replace(
        auction_calls=anti_join(
            tables.auction_calls, store.get(f"{op}_outcomes"), "call_id"
        )
    )


def _publish_outcomes(
    store: TableStore, op: str, outcomes: DataFrame, **tables: DataFrame
) -> DataFrame:
    """Commit the changed tables atomically with the new outcomes and rejected calls. Return all outcomes of `op`."""
    rejected_calls = rules.get_rejected_calls(outcomes.withColumn("op", F.lit(op)))
    store.publish(
        replace=tables,
        append={f"{op}_outcomes": outcomes, "refused_calls": rejected_calls},
    )
    return store.read(f"{op}_outcomes")
