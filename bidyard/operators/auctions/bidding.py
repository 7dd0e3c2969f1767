"""Bid validation against a snapshot of the auctions. `replay.place_bids` applies bids sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import flag_key_exists, join_aggregated
from bidyard.functions.money import MONEY
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.rules import (
    attach_rules,
    bid_error,
    current_price,
    deduplicate_calls,
    is_accepted,
    is_active,
    latest_settings,
)


def current_prices(auctions: DataFrame, config: DataFrame) -> DataFrame:
    """Return every active auction with its current price and default next bid."""
    next_bid = (
        current_price() + latest_settings(config).select("min_bid_increment").scalar()
    )
    return auctions.where(is_active()).select(
        "auction_id",
        "product_id",
        current_price().alias("current_price"),
        next_bid.try_cast(MONEY).alias("next_bid"),
        (next_bid <= F.col("max_bid_price")).alias("next_bid_fits"),
        "max_bid_price",
        "expire_date",
    )


def check_bidders(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Add an `error_code` for the auction-independent checks: both ids are non-null and the customer exists."""
    has_null_id = F.col("product_id").isNull() | F.col("customer_id").isNull()
    error = F.when(has_null_id, terms.BID_WITHOUT_IDS).when(
        ~F.col("known"), terms.UNKNOWN_BIDDER
    )
    return (
        flag_key_exists(requests, customers, "customer_id", "known")
        .withColumn("error_code", error)
        .drop("known")
    )


def check_bids(
    calls: DataFrame, auctions: DataFrame, customers: DataFrame, config: DataFrame
) -> DataFrame:
    """Validate each bid call independently. A null amount defaults to the current price plus one increment.

    If a product has multiple active auctions, its bids go to the one with the highest id.
    """
    state = F.struct(
        "auction_id", current_price().alias("price"), "max_bid_price", "expire_date"
    )
    targets = (
        auctions.where(is_active())
        .groupBy("product_id")
        .agg(F.max(state).alias("auction"))
    )
    requests = attach_rules(
        deduplicate_calls(calls, terms.BID, "product_id", "customer_id", "amount"),
        config,
    )
    joined = join_aggregated(
        check_bidders(requests, customers),
        targets.select("product_id", "auction.*"),
        "product_id",
    )

    bid_value = F.coalesce(F.col("amount"), F.col("price") + F.col("min_bid_increment"))
    is_on_time = F.col("called_at") <= F.col("expire_date")
    error = F.coalesce(
        F.col("error_code"),
        F.when(F.col("auction_id").isNull(), terms.BID_WITHOUT_ACTIVE_AUCTION),
        bid_error(bid_value, F.col("called_at"), F.col("price")),
    )
    return joined.select(
        "call_id",
        F.when(is_accepted(), F.col("auction_id")).alias("auction_id"),
        F.when(is_accepted() & is_on_time, bid_value.try_cast(MONEY)).alias(
            "bid_value"
        ),
        error.alias("error_code"),
    )
