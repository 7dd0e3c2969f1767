"""Jobs that run a stream and return the table it maintains.

Given an `inbox`, a job processes the Parquet files that have arrived there since its last run with
the same output directory. With a trigger interval in `every`, such as '1 minute', it runs until stopped.
Without an inbox, it backfills from the archived table in the input directory.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.operators.auctions.rules import current_price
from bidyard.operators.auctions.settlement import has_timed_out
from bidyard.operators.auctions.sweeps import SweepSchedule
from bidyard.operators.sites.criteria import DEFAULT_CRITERIA, SiteCriteria
from bidyard.plans.calendar import CAMPAIGN_END, CAMPAIGN_START
from bidyard.session import COMPRESSION_SETTINGS, preferring
from bidyard.sources.store import TableStore
from bidyard.sources.tables import Folders, Tables
from bidyard.streaming.bid_ledger import BidLedger
from bidyard.streaming.changing_lookups import ChangingLookupAuctions
from bidyard.streaming.city_ranking import CityRanking
from bidyard.streaming.job import StreamJob
from bidyard.streaming.live_auctions import LiveAuctions
from bidyard.streaming.monitors import CallLoad, HotProducts
from bidyard.streaming.sessions import BidderSessions

OUTCOME_COLUMNS = ["call_id", "op", "outcome", "error_code", "auction_id", "price"]
LEDGER_COLUMNS = "bid_id auction_id product_id customer_id bid_value bid_status bid_date auction_status".split()


@dataclass(frozen=True)
class Feed:
    """Source configuration for a streaming job.

    `last` marks the end of input, so no rows stay buffered waiting for late data. An archive is
    streamed in at least `deliveries` batches, each limited to roughly `delivery_rows` rows.
    """

    inbox: str | None = None
    every: str | None = None
    last: bool = False
    deliveries: int = 3
    delivery_rows: int = 200_000_000


ARCHIVE = Feed(last=True)


def stream_call_outcomes(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
) -> DataFrame:
    """Process a stream of listings, bids, cancellations and sweeps in call order, separating out late calls."""
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    _run_stream_job(LiveAuctions(store, tables), tables, feed)
    return store.read("outcomes").select(OUTCOME_COLUMNS)


def stream_auction_board(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
) -> DataFrame:
    """Maintain a table of active auctions with their price and leading bidder, removing auctions as they close."""
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    _run_stream_job(LiveAuctions(store, tables), tables, feed)
    price = current_price().alias("current_price")
    return store.read("board").select(
        "auction_id",
        "product_id",
        price,
        "max_bid_price",
        "expire_date",
        "new_bids",
        "leader_id",
    )


def stream_bid_ledger(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
) -> DataFrame:
    """Maintain the full auctions and bids tables from the call stream, including losing bids.

    Pass the output directory as the first input of `customer_bid_history` to query these tables.
    """
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    with preferring(spark, COMPRESSION_SETTINGS):
        _run_stream_job(BidLedger(store, tables), tables, feed)
    return (
        store.sift("bids")
        .join(store.sift("auctions"), "auction_id", "left")
        .select(LEDGER_COLUMNS)
    )


def stream_with_changing_lookups(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
) -> DataFrame:
    """Process a stream of calls while customers sign up, products go off sale and settings change.

    The stream uses the `calls_and_changes` schema, and the input tables provide the initial state.
    """
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    _run_stream_job(ChangingLookupAuctions(store, tables), tables, feed)
    return store.read("outcomes").select(OUTCOME_COLUMNS)


def stream_scheduled_settlement(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
    first_sweep: datetime = CAMPAIGN_START,
    last_sweep: datetime = CAMPAIGN_END,
) -> DataFrame:
    """Close expired auctions on an hourly schedule, even if their product receives no further calls."""
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    _run_stream_job(
        LiveAuctions(store, tables, SweepSchedule(first_sweep, last_sweep)),
        tables,
        feed,
    )
    final_price = F.col("last_bid_price").alias("final_price")
    expired = store.read("closings").where(has_timed_out())
    return expired.select(
        "auction_id",
        "product_id",
        "expire_date",
        "closed_at",
        final_price,
        "last_bid_call_id",
    )


def stream_call_load(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
) -> DataFrame:
    """Count calls, late arrivals and duplicate deliveries per operation in five-minute windows."""
    store = TableStore(spark, output_dir)
    _run_stream_job(CallLoad(store), Tables(spark, data_dir), feed)
    return store.read("call_load")


def stream_hot_products(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
) -> DataFrame:
    """Find the products with the most bid calls in each one-hour sliding window."""
    store = TableStore(spark, output_dir)
    _run_stream_job(HotProducts(store), Tables(spark, data_dir), feed)
    return store.read("hot_products")


def stream_bidder_sessions(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
) -> DataFrame:
    """Sessionize the stream of bids and history requests by customer."""
    job = BidderSessions(TableStore(spark, output_dir))
    _run_stream_job(job, Tables(spark, data_dir), feed)
    return job.all_sessions()


def stream_city_ranking(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    feed: Feed = ARCHIVE,
    criteria: SiteCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Update the top candidate cities as orders arrive, accounting for changes in reseller ranks and exclusions."""
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    _run_stream_job(CityRanking(store, tables, criteria), tables, feed)
    return store.read("city_ranking")


def _run_stream_job(job: StreamJob, tables: Tables, feed: Feed) -> None:
    if feed.inbox:
        job.run(feed.inbox, feed.every)
    else:
        job.backfill(
            getattr(tables, job.source), feed.deliveries, feed.delivery_rows, feed.last
        )
    if feed.last:
        job.finish()
