"""Campaign performance reports built from the replayed call log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidyard.functions.clock import floor_time, seconds_between
from bidyard.functions.joins import union_by_name
from bidyard.functions.ordered import ordered_groups, sum_before
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.replay import Replay
from bidyard.operators.auctions.rules import is_accepted
from bidyard.operators.auctions.settlement import has_timed_out
from bidyard.operators.auctions.sweeps import expiry_position, call_position


def daily_snapshots(replayed: Replay, calls: DataFrame) -> DataFrame:
    """Return an end-of-day snapshot of the active auctions and their prices for each date that has calls."""
    # There is one entry per day, so this array and the window partitions below stay small.
    dates = calls.agg(F.collect_set(F.col("called_at").cast("date"))).scalar()
    opened_on, closed_on = (
        F.col(f"{event}.called_at").cast("date") for event in ("listing", "closing")
    )
    open_dates = F.filter(
        "dates",
        lambda date: (opened_on.isNull() | (opened_on <= date))
        & (closed_on.isNull() | (date < closed_on)),
    )
    auction_days = replayed.lives.withColumn("dates", dates).withColumn(
        "snapshot_date", F.explode(open_dates)
    )
    daily_bids = (
        replayed.accepted(terms.BID)
        .groupBy("auction_id", F.col("called_at").cast("date").alias("snapshot_date"))
        .agg(F.count("*").alias("bid_count"), F.max("price").alias("best_of_day"))
    )
    running_max_bid = F.max("best_of_day").over(
        Window.partitionBy("auction_id").orderBy("snapshot_date")
    )
    return auction_days.join(
        daily_bids, ["auction_id", "snapshot_date"], "left"
    ).select(
        "snapshot_date",
        "auction_id",
        "product_id",
        F.coalesce(running_max_bid, F.col("price_at_start")).alias("current_price"),
        F.coalesce(F.col("bid_count"), F.lit(0)).alias("bids_that_day"),
        (F.col("expire_date").cast("date") <= F.col("snapshot_date")).alias("overdue"),
    )


def sweep_delay(replayed: Replay) -> DataFrame:
    """Return how long each auction closed by a sweep was overdue, and how many calls were rejected meanwhile."""
    swept_auctions = replayed.lives.where(has_timed_out())
    rejected_bid_counts = (
        replayed.ledger.where(F.col("error_code") == terms.AUCTION_EXPIRED)
        .groupBy("auction_id")
        .agg(F.count("*").alias("refused_bids"))
    )
    return (
        swept_auctions.join(rejected_bid_counts, "auction_id", "left")
        .join(_count_blocked_listings(replayed, swept_auctions), "auction_id")
        .select(
            "auction_id",
            "product_id",
            "expire_date",
            F.col("closing.call_id").alias("sweep_call_id"),
            F.col("closing.called_at").alias("swept_at"),
            seconds_between(F.col("expire_date"), F.col("closing.called_at")).alias(
                "delay_seconds"
            ),
            F.coalesce(F.col("refused_bids"), F.lit(0)).alias("refused_bids"),
            "blocked_listings",
        )
    )


def rule_change_impact(actual: Replay, baseline: Replay) -> DataFrame:
    """Compare two replays of one log, counting all calls and repriced calls per pair of error codes (0 if accepted)."""

    def select_outcomes(replayed: Replay, label: str) -> DataFrame:
        code = F.coalesce(F.col("error_code"), F.lit(0))
        return replayed.outcomes.select(
            "call_id", "op", code.alias(f"{label}_code"), F.col("price").alias(label)
        )

    return (
        select_outcomes(actual, "actual")
        .join(select_outcomes(baseline, "default").drop("op"), "call_id")
        .groupBy("op", "actual_code", "default_code")
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(F.col("actual") != F.col("default")).alias("repriced_count"),
        )
    )


def hourly_outcomes(replayed: Replay) -> DataFrame:
    """Aggregate call volume and rejections by clock hour and operation."""
    group_keys = ["hour_start", "op"]
    calls = replayed.ledger.withColumns(
        {
            "hour_start": floor_time(F.col("called_at"), timedelta(hours=1)),
            "second": floor_time(F.col("called_at"), timedelta(seconds=1)),
        }
    )
    # Count by three dimensions in one pass. In each row, the dimensions outside its grouping set are null.
    dimensions = ["second", "error_code", "customer_id"]
    counts = calls.groupingSets(
        [[*group_keys, dim] for dim in dimensions], *group_keys, *dimensions
    ).count()
    calls_per_second = F.when(F.col("second").isNotNull(), F.col("count"))
    calls_per_error = F.when(~is_accepted(), F.col("count"))
    rejected_count = F.coalesce(F.sum(calls_per_error), F.lit(0))
    return counts.groupBy(group_keys).agg(
        (F.sum(calls_per_second) - rejected_count).alias("accepted"),
        rejected_count.alias("refused"),
        F.count("customer_id").alias("customer_count"),
        F.max_by("error_code", F.struct(calls_per_error, -F.col("error_code"))).alias(
            "top_error_code"
        ),
        F.max(calls_per_second).alias("peak_per_second"),
    )


def _count_blocked_listings(replayed: Replay, swept_auctions: DataFrame) -> DataFrame:
    """Count the listing calls for each auction's product that were rejected as already listed while it was overdue.

    Multiple overdue auctions can block the same call, so a join would fan out. Instead, take the
    difference between the product's running count of blocked calls at the end and start of the interval.
    """
    blocked_calls = replayed.ledger.where(
        F.col("error_code") == terms.ALREADY_LISTED
    ).select(
        "product_id",
        call_position(*terms.CALL_ORDER).alias("at"),
        F.lit(1).alias("calls"),
    )
    boundaries = F.array(
        F.struct(
            expiry_position(F.col("listing")).alias("at"), F.lit(-1).alias("sign")
        ),
        F.struct(F.col("closing").alias("at"), F.lit(1).alias("sign")),
    )
    events = union_by_name(
        blocked_calls,
        swept_auctions.select("product_id", "auction_id", F.inline(boundaries)),
    )
    listings = replayed.ledger.where(F.col("op") == terms.LIST).select("product_id")
    sizing_keys = union_by_name(listings, replayed.stored_auctions.select("product_id"))
    counts = ordered_groups(events, ["product_id"], ["at"], sizing_keys).running(
        so_far=sum_before(F.col("calls"))
    )
    boundary_counts = counts.rows.where(F.col("auction_id").isNotNull())
    return boundary_counts.groupBy("auction_id").agg(
        F.sum(F.col("sign") * F.col("so_far")).alias("blocked_listings")
    )
