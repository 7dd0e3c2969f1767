"""Bidder reports built from the stored bids."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidyard.functions.graph import connected_components
from bidyard.functions.joins import flag_key_exists, join_aggregated
from bidyard.functions.money import total
from bidyard.functions.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    ordered_groups,
)
from bidyard.functions.sketches import distinct_sketch
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.rules import is_finished
from bidyard.operators.auctions.settlement import expire_auctions, settle_bids
from bidyard.operators.sales import (
    CITY_KEY,
    classify_customers,
    get_individual_customers,
    get_latest_ship_addresses,
    get_addresses_with_state,
)
from bidyard.scratch import materialize
from bidyard.sources.tables import Tables


def bidder_summary(bids: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize bids per bidder. An auction sells one unit, so amounts use only a bidder's highest bid in each."""

    def max_bid_with_status(status: str) -> Column:
        return F.max(F.when(F.col("bid_status") == status, F.col("bid_value")))

    per_auction = bids.groupBy("customer_id", "auction_id").agg(
        F.count("*").alias("bids"),
        F.min("bid_date").alias("first"),
        F.max("bid_date").alias("last"),
        max_bid_with_status(terms.WINNER).alias("won"),
        max_bid_with_status(terms.ACTIVE).alias("at_stake"),
    )
    summary = per_auction.groupBy("customer_id").agg(
        F.sum("bids").alias("bid_count"),
        F.count("*").alias("auctions_entered"),
        F.min("first").alias("first_bid_date"),
        F.max("last").alias("last_bid_date"),
        F.count("won").alias("auctions_won"),
        total("won").alias("amount_won"),
        total("at_stake").alias("amount_at_stake"),
    )
    enriched = summary.join(
        classify_customers(customers), "customer_id", "left"
    ).fillna({"customer_kind": "unknown"})
    return enriched.select(
        "customer_id", "customer_kind", *summary.drop("customer_id").columns
    )


def lead_intervals(bids: DataFrame) -> DataFrame:
    """Return each bid that took the lead and the interval during which it led. Ties go to the later bid."""
    takes_lead = F.col("best_before").isNull() | (
        F.col("bid_value") >= F.col("best_before")
    )
    leading_bids = (
        _order_bids_by_auction(bids.drop("bid_status"))
        .running(best_before=max_before(F.col("bid_value")))
        .where(takes_lead)
        .running(successor=min_after(F.struct("bid_date", "bid_id", "customer_id")))
    )
    return leading_bids.rows.select(
        "bid_id",
        "auction_id",
        "customer_id",
        "bid_value",
        F.col("bid_date").alias("led_from"),
        F.col("successor.bid_date").alias("led_until"),
        F.col("successor.customer_id").alias("outbid_by"),
    )


def rival_groups(bids: DataFrame, min_auctions: int = 2) -> DataFrame:
    """Group customers into the connected components of the rivalry graph.

    Two customers are rivals if they placed consecutive bids in at least `min_auctions` auctions. Only
    consecutive bids are paired, so there are fewer pairs than bids.
    """
    bid_struct = F.struct("bid_date", "bid_id", "customer_id")
    paired = (
        _order_bids_by_auction(bids.drop("bid_status", "bid_value"))
        .running(previous=max_before(bid_struct))
        .rows
    )
    pair = F.col("customer_id"), F.col("previous.customer_id")
    edges = materialize(
        paired.where(pair[0] != pair[1])
        .groupBy(F.greatest(*pair).alias("high"), F.least(*pair).alias("low"))
        .agg(F.count_distinct("auction_id").alias("auctions"))
        .where(F.col("auctions") >= min_auctions)
    )
    rival_counts = (
        edges.select(F.explode(F.array("high", "low")).alias("node"))
        .groupBy("node")
        .count()
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return join_aggregated(
        components.join(rival_counts, "node"), component_sizes, "component"
    ).select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("group_id"),
        "group_size",
        F.col("count").alias("rival_count"),
    )


def dispatch_list(
    auctions: DataFrame, bids: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the winning bids after a sweep at `as_of`, with the shipping address of each winner's latest order."""
    swept_auctions = expire_auctions(auctions, as_of)
    winners = materialize(
        settle_bids(swept_auctions, bids)
        .where(F.col("bid_status") == terms.WINNER)
        .join(
            swept_auctions.where(is_finished()).select("auction_id", "product_id"),
            "auction_id",
        )
    )
    multi_winner_auctions = (
        winners.groupBy("auction_id")
        .count()
        .where(F.col("count") > 1)
        .hint("rebalance")
    )
    flagged = flag_key_exists(winners, multi_winner_auctions, "auction_id", "contested")
    return join_aggregated(
        flagged, get_latest_ship_addresses(orders), "customer_id"
    ).select(
        "bid_id",
        "auction_id",
        "product_id",
        "customer_id",
        F.col("bid_value").alias("price"),
        (F.col("previous_status") != terms.WINNER).alias("newly_won"),
        "contested",
        F.col("address_id").alias("ship_address_id"),
    )


def demand_by_city(tables: Tables, country: str) -> DataFrame:
    """Aggregate the bids and wins of individual customers by the shipping city of their latest order."""
    is_winner = F.col("bid_status") == terms.WINNER
    per_bidder = tables.bids.groupBy("customer_id").agg(
        F.count("*").alias("bids"),
        F.count_if(is_winner).alias("wins"),
        total("bid_value", where=is_winner).alias("won"),
    )
    return (
        per_bidder.join(
            get_individual_customers(tables.customer_accounts), "customer_id"
        )
        .join(get_latest_ship_addresses(tables.order_headers), "customer_id")
        .join(get_addresses_with_state(tables, country), "address_id")
        .groupBy(*CITY_KEY)
        .agg(
            F.count("*").alias("bidder_count"),
            F.sum("bids").alias("bid_count"),
            F.sum("wins").alias("winning_bids"),
            total("won").alias("amount_won"),
        )
    )


def approx_daily_bidders(
    calls: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Estimate daily, rolling and cumulative distinct bidder counts from one HyperLogLog sketch per day."""
    daily_sketches = (
        calls.where((F.col("op") == terms.BID) & F.col("customer_id").isNotNull())
        .groupBy(F.col("called_at").cast("date").alias("call_date"))
        .agg(distinct_sketch("customer_id").alias("sketch"))
    )
    # Unpartitioned windows are safe here because there is only one row per day.
    cumulative_window = Window.orderBy(F.unix_date("call_date"))
    rolling_window = cumulative_window.rangeBetween(
        1 - lookback.days, Window.currentRow
    )
    return daily_sketches.select(
        "call_date",
        F.hll_sketch_estimate("sketch").alias("bidders_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "bidders_week"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "bidders_to_date"
        ),
    )


def _order_bids_by_auction(bids: DataFrame) -> OrderedGroups:
    return ordered_groups(bids, ["auction_id"], terms.BID_ORDER)
