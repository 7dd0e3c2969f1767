"""Sessionize each customer's bids and history requests.

Spark's session windows would have to collect a session's products into a single value to count them,
and a bidding bot's session never ends. Instead, an open session is stored as one row per product.

A session is appended to the `sessions` table once the watermark (`horizon`) shows that it has closed.
Until then, its per-product rows are kept in `open_sessions`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidyard.functions.clock import floor_time, moment
from bidyard.functions.joins import union_by_name
from bidyard.operators.auctions import terms
from bidyard.scratch import materialize
from bidyard.sources.store import Release
from bidyard.streaming.arrival import (
    advance_horizon,
    is_late,
    get_on_time_calls,
    read_horizon,
)
from bidyard.streaming.job import StreamJob

# An inactivity gap longer than this starts a new session.
SESSION_GAP = timedelta(minutes=30)

SESSION_KEY = ("customer_id", "session_start", "session_end")
CALL_COUNT_COLUMNS = ("bid_calls", "history_calls")


class BidderSessions(StreamJob):
    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_session_call = (
            F.col("op").isin(terms.BID, terms.HISTORY)
            & F.col("customer_id").isNotNull()
        )
        is_bid = F.col("op") == terms.BID
        fragments = get_on_time_calls(stream_df.where(is_session_call)).select(
            "customer_id",
            F.col("called_at").alias("session_start"),
            F.col("called_at").alias("session_end"),
            F.when(is_bid, F.col("product_id")).alias("product_id"),
            is_bid.cast("long").alias("bid_calls"),
            (~is_bid).cast("long").alias("history_calls"),
            "logged_at",
        )
        # Keep `logged_at` from all other rows so that they still advance the watermark.
        return union_by_name(
            fragments, stream_df.where(~is_session_call | is_late()).select("logged_at")
        )

    def release(self, batch_df: DataFrame) -> Release:
        horizon = advance_horizon(
            read_horizon(self.store), batch_df.agg(F.max("logged_at")).first()[0]
        )
        new_fragments = batch_df.dropna(subset="customer_id").drop("logged_at")
        fragments = materialize(
            merge_session_fragments(
                union_by_name(self.store.get("open_sessions"), new_fragments)
            )
        )
        is_closed = F.col("session_end") + SESSION_GAP < moment(horizon)
        return Release(
            replace={"open_sessions": fragments.where(~is_closed)},
            append={"sessions": summarize_sessions(fragments.where(is_closed))},
            marks={"horizon": str(horizon)},
        )

    def finish(self) -> None:
        """Close all remaining open sessions."""
        fragments = self.store.get("open_sessions")
        if fragments is not None and not fragments.isEmpty():
            self.store.publish(
                {"open_sessions": fragments.limit(0)},
                {"sessions": summarize_sessions(fragments)},
            )

    def all_sessions(self) -> DataFrame:
        """Return the closed sessions and the current state of the open ones."""
        return union_by_name(
            self.store.read("sessions"),
            summarize_sessions(self.store.read("open_sessions")),
        )


def merge_session_fragments(fragments: DataFrame) -> DataFrame:
    """Merge session fragments, each a time interval for one product, into one row per session and product.

    Fragments that start in the same `SESSION_GAP`-wide time bucket belong to the same session, so the window
    functions run over buckets: at most a few dozen per day, however active the customer is.
    """
    bucketed_fragments = fragments.withColumn(
        "cell", floor_time(F.col("session_start"), SESSION_GAP)
    )
    buckets = bucketed_fragments.groupBy("customer_id", "cell").agg(
        F.min("session_start").alias("start"), F.max("session_end").alias("end")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("cell")
    previous_end = F.max("end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        previous_end.isNull() | (F.col("start") > previous_end + SESSION_GAP),
        F.col("start"),
    )
    session_bounds = (
        buckets.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(customer_window))
        .withColumn(
            "session_end",
            F.max("end").over(Window.partitionBy("customer_id", "session_start")),
        )
    )
    return (
        bucketed_fragments.drop("session_start", "session_end")
        .join(session_bounds, ["customer_id", "cell"])
        .groupBy(*SESSION_KEY, "product_id")
        .agg(*[F.sum(name).alias(name) for name in CALL_COUNT_COLUMNS])
    )


def summarize_sessions(fragments: DataFrame) -> DataFrame:
    """Aggregate the output of `merge_session_fragments` to one row per session."""
    counts = [F.sum(name).alias(name) for name in CALL_COUNT_COLUMNS]
    return fragments.groupBy(*SESSION_KEY).agg(
        *counts, F.count("product_id").alias("product_count")
    )
