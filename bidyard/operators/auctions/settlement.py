"""Determine leading and winning bids from a snapshot of the auctions and bids tables.

Each step aggregates the bids to one row per auction and joins the result back, so a heavily
skewed auction is never processed in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.clock import moment
from bidyard.functions.joins import (
    flag_key_exists,
    join_aggregated,
    union_by_name,
    upsert,
    anti_join,
)
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.rules import is_active
from bidyard.scratch import materialize

# The only mutable columns of an auction.
AUCTION_STATE_COLUMNS = ("auction_status", "last_bid_price")


def mark_outbid(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return bids on active auctions, deactivating outbid ones and setting `last_bid_price` to the leading bid."""
    leading_bids = (
        bids.where(_is_active_bid())
        .groupBy("auction_id")
        .agg(F.max("bid_value").alias("leading_value"))
    )
    current_prices = (
        auctions.where(is_active())
        .join(leading_bids, "auction_id", "left")
        .select(
            "auction_id",
            F.coalesce("leading_value", "last_bid_price").alias("last_bid_price"),
        )
    )
    joined = join_aggregated(bids, current_prices, "auction_id", "inner")
    return joined.withColumn("bid_status", status_when_outbid(F.col("last_bid_price")))


def close_at_cap(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return bids on active auctions, finalizing auction and bid statuses where an active bid equals the price cap."""
    active_auctions = auctions.where(is_active()).select(
        "auction_id", "auction_status", "max_bid_price"
    )
    at_cap = F.col("bid_value") == F.col("max_bid_price")
    capped_ids = (
        bids.where(_is_active_bid())
        .join(active_auctions, "auction_id")
        .where(at_cap)
        .select("auction_id")
        .distinct()
    )
    joined = join_aggregated(
        bids,
        flag_key_exists(active_auctions, capped_ids, "auction_id", "closes"),
        "auction_id",
        "inner",
    )
    should_close = F.col("closes")
    return joined.withColumns(
        {
            "auction_status": F.when(should_close, terms.FINISHED_BY_PRICE).otherwise(
                F.col("auction_status")
            ),
            "bid_status": F.when(should_close, status_when_decided(at_cap)).otherwise(
                F.col("bid_status")
            ),
        }
    ).select(*bids.columns, "auction_status")


def refresh_active_auctions(
    auctions: DataFrame, bids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply `mark_outbid` then `close_at_cap`, and return both full tables with the results upserted."""
    marked_bids = materialize(mark_outbid(auctions, bids))
    updated_bids = materialize(close_at_cap(auctions, marked_bids))
    auction_states = updated_bids.select(
        "auction_id", *AUCTION_STATE_COLUMNS
    ).distinct()
    updated_auctions = (
        auctions.drop(*AUCTION_STATE_COLUMNS)
        .join(auction_states, "auction_id")
        .select(auctions.columns)
    )
    return upsert(auctions, updated_auctions, "auction_id"), upsert(
        bids, updated_bids.select(bids.columns), "bid_id"
    )


def find_changed_auctions(
    before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Return auctions whose state or bid statuses differ between two (auctions, bids) snapshots."""
    (old_auctions, old_bids), (auctions, bids) = before, after
    previous_states = old_auctions.select(
        "auction_id",
        *[F.col(name).alias(f"previous_{name}") for name in AUCTION_STATE_COLUMNS],
    )
    changed_bids = anti_join(bids, old_bids, ["bid_id", "bid_status"])
    change_counts = changed_bids.groupBy("auction_id").agg(
        F.count("*").alias("bids_changed")
    )
    same_state = F.least(
        *[
            F.col(name).eqNullSafe(F.col(f"previous_{name}"))
            for name in AUCTION_STATE_COLUMNS
        ]
    )
    return (
        auctions.select("auction_id", "product_id", *AUCTION_STATE_COLUMNS)
        .join(previous_states, "auction_id")
        .join(change_counts, "auction_id", "left")
        .fillna({"bids_changed": 0})
        .where(~same_state | (F.col("bids_changed") > 0))
    )


def expire_auctions(auctions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the auctions table with expired auctions closed. One expiring exactly at `as_of` stays active."""
    is_expired = is_active() & (F.col("expire_date") < moment(as_of))
    return auctions.withColumn(
        "auction_status",
        F.when(is_expired, terms.FINISHED_BY_TIME).otherwise(F.col("auction_status")),
    )


def settle_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the bids table with winning and losing bids marked for all timed-out auctions.

    The added `previous_status` column holds each bid's status before settlement.
    """
    timed_out = auctions.where(has_timed_out()).select(
        "auction_id", "auction_status", "last_bid_price"
    )
    joined = join_aggregated(bids, with_deciding_date(timed_out, bids), "auction_id")
    new_status = F.when(has_timed_out(), status_when_decided(wins_on_time())).otherwise(
        F.col("bid_status")
    )
    settled = joined.withColumns(
        {"previous_status": F.col("bid_status"), "bid_status": new_status}
    )
    return settled.select(*bids.columns, "previous_status")


def join_auctions_to_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Left join auctions to bids, keeping one row with null bid columns for each auction without bids.

    Spark cannot split skewed partitions on the right side of a left join, where a hot auction's
    bids would be, so this unions an inner join with an anti join instead.
    """
    left = auctions.select("auction_id", "auction_status", "last_bid_price")
    right = bids.select("auction_id", "bid_id", "bid_value", "bid_status")
    joined = union_by_name(
        left.join(right, "auction_id"),
        anti_join(left, bids.select("auction_id").distinct(), "auction_id"),
    )
    return joined.select(
        "auction_id",
        "bid_id",
        "auction_status",
        "last_bid_price",
        "bid_value",
        "bid_status",
    )


def with_deciding_date(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Add `deciding_date` to timed-out auctions: the timestamp of the latest bid at `last_bid_price`."""
    closing_prices = auctions.where(has_timed_out()).select(
        "auction_id", F.col("last_bid_price").alias("bid_value")
    )
    top_bids = bids.join(closing_prices, ["auction_id", "bid_value"], "left_semi")
    deciding_dates = top_bids.groupBy("auction_id").agg(
        F.max("bid_date").alias("deciding_date")
    )
    return auctions.join(deciding_dates, "auction_id", "left")


def has_timed_out() -> Column:
    return F.col("auction_status") == terms.FINISHED_BY_TIME


def wins_on_time() -> Column:
    """Check whether a bid is the latest top bid and still active. Tied timestamps produce multiple winners."""
    is_top_bid = F.col("bid_value") == F.col("last_bid_price")
    return _is_active_bid() & is_top_bid & (F.col("bid_date") == F.col("deciding_date"))


def status_when_outbid(leading_value: Column) -> Column:
    """Return the updated bid status, marking active bids below `leading_value` as inactive."""
    is_outbid = _is_active_bid() & (F.col("bid_value") < leading_value)
    return F.when(is_outbid, terms.INACTIVE).otherwise(F.col("bid_status"))


def status_when_decided(is_winner: Column) -> Column:
    """Return the bid status for a finished auction. Only active or inactive bids can be marked as lost."""
    is_unsettled = F.col("bid_status").isin(terms.ACTIVE, terms.INACTIVE)
    return (
        F.when(is_winner, terms.WINNER)
        .when(is_unsettled, terms.LOST)
        .otherwise(F.col("bid_status"))
    )


def _is_active_bid() -> Column:
    return F.col("bid_status") == terms.ACTIVE
