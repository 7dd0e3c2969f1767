"""A clearance campaign driven by the launch plan instead of an operator's listing calls.

Each midnight the campaign runs a sweep, then lists the eligible products whose successor is due.
Eligibility depends on the previous days, so a listing call is generated for every due product at every
midnight, and a single replay rejects the calls whose product still has an active auction.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidyard.functions.joins import union_by_name
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.clearance import due_launches
from bidyard.operators.auctions.replay import Replay, replay
from bidyard.operators.auctions.rules import is_finished, get_rejected_calls
from bidyard.operators.auctions.sweeps import SweepSchedule
from bidyard.scratch import materialize
from bidyard.sources.tables import Tables

DAY = timedelta(days=1)

# Exclusive upper bound for generated listing call ids, which keeps them below any real id. These calls
# therefore sort after the midnight sweep and before any other call with the same timestamp.
LISTING_IDS_END = terms.MIN_CALL_ID // 2

# Number of hash buckets for generating listing ids. Each is numbered independently, and their ids interleave.
NUMBER_SERIES = 4096


@dataclass(frozen=True)
class CampaignResult:
    """The replayed calls and the campaign's generated `listings`, each with the launch that triggered it."""

    judged: Replay
    listings: DataFrame

    @property
    def results(self) -> DataFrame:
        """The outcome and winner of each auction that the campaign opened."""
        launches = self.listings.select(
            "product_id", F.col("called_at").alias("start_date"), "launch_date"
        )
        campaign_auctions = self.judged.auction_histories.where(
            F.col("listing").isNotNull()
        )
        return campaign_auctions.join(launches, ["product_id", "start_date"]).select(
            "auction_id",
            *launches.columns,
            "initial_bid_price",
            "max_bid_price",
            "auction_status",
            "last_bid_price",
            F.col("new_bids").alias("bid_count"),
            F.when(is_finished(), F.col("leader_id")).alias("winner_id"),
        )

    @property
    def refusals(self) -> DataFrame:
        return get_rejected_calls(self.judged.ledger.where(F.col("op") != terms.LIST))


def run_campaign(tables: Tables, first_day: date, last_day: date) -> CampaignResult:
    """List due products daily, apply the logged bids and cancellations, and run a final sweep after `last_day`."""
    if last_day < first_day:
        raise ValueError("A campaign cannot end before it begins.")
    midnights = [
        datetime.combine(first_day, time.min) + day * DAY
        for day in range((last_day - first_day).days + 1)
    ]
    listings = materialize(
        _build_listing_calls(due_launches(tables.product_launches, midnights))
    )
    calls = union_by_name(
        tables.auction_calls.where(F.col("op").isin(terms.BID, terms.CANCEL)), listings
    )
    replayed = replay(
        tables.replace(auction_calls=calls),
        SweepSchedule(midnights[0], midnights[-1] + DAY, DAY),
    )
    replayed = replace(
        replayed,
        ledger=replayed.ledger.withColumn("auction_id", _permanent_auction_id(tables)),
    )
    return CampaignResult(replayed.materialized().keep_histories(), listings)


def _build_listing_calls(launches: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("product_id", "as_of"), F.lit(NUMBER_SERIES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("as_of", "product_id"))
        .cast("long")
    )
    return launches.select(
        (row_number * NUMBER_SERIES + bucket + terms.MIN_CALL_ID).alias("call_id"),
        F.col("as_of").alias("called_at"),
        F.lit(terms.LIST).alias("op"),
        "product_id",
        "launch_date",
    )


def _permanent_auction_id(tables: Tables) -> Column:
    """Return `auction_id` with the campaign's generated ids shifted above every existing id."""
    used_ids = union_by_name(
        tables.auction_calls.select(F.col("call_id").alias("id")),
        tables.auctions.select(F.col("auction_id").alias("id")),
        tables.bids.select(F.greatest("bid_id", "auction_id").alias("id")),
    )
    max_id = used_ids.agg(F.max("id")).first()[0] or 0
    auction_id = F.col("auction_id")
    return F.when(
        auction_id < LISTING_IDS_END, auction_id - terms.MIN_CALL_ID + max_id
    ).otherwise(auction_id)
