"""Windowed counts over the call stream."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidyard.errors import JobError
from bidyard.functions.clock import EPOCH, from_event_time, moment, seconds_between
from bidyard.functions.joins import union_by_name, upsert
from bidyard.operators.auctions import terms
from bidyard.sources.store import Release, TableStore
from bidyard.streaming.arrival import advance_horizon, is_late
from bidyard.streaming.job import StreamJob

LOAD_WINDOW = "5 minutes"

HOT_WINDOW = timedelta(hours=1)
HOT_WINDOW_STEP = timedelta(minutes=15)
HOT_PRODUCT_COUNT = 10

log = logging.getLogger(__name__)


class CallLoad(StreamJob):
    """Maintain `call_load`: counts of distinct, late and duplicate calls per five-minute window and operation.

    Calls are counted and duplicates detected no matter how late they arrive, so there is no
    watermark and Spark's state store retains one id for every call in the campaign.
    """

    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        calls = stream_df.select("call_id", "called_at", "op", is_late().alias("late"))
        is_first = F.col("is_first")
        flagged_calls = union_by_name(
            calls.withColumn("is_first", F.lit(False)),
            calls.dropDuplicates(["call_id"]).withColumn("is_first", F.lit(True)),
        )
        return flagged_calls.groupBy(
            F.window("called_at", LOAD_WINDOW)["start"].alias("window_start"), "op"
        ).agg(
            F.count_if(is_first).alias("call_count"),
            F.count_if(is_first & F.col("late")).alias("late_count"),
            (F.count_if(~is_first) - F.count_if(is_first)).alias("repeat_count"),
        )

    def release(self, batch_df: DataFrame) -> Release:
        return Release(
            {
                "call_load": upsert(
                    self.store.get("call_load"), batch_df, ["window_start", "op"]
                )
            }
        )


class HotProducts(StreamJob):
    """Maintain `hot_products`: the top ten products by on-time bid calls in each one-hour sliding window.

    Spark's keyed state would need one entry per call and up to four more for its windows. Instead, the
    `recent_bids` table stores the calls in open windows, which are re-aggregated in each micro-batch.
    As in Spark, a call is dropped if it was already older than the watermark before the previous batch.
    """

    def __init__(self, store: TableStore):
        super().__init__(store)
        if "hot_products" in store and "recent_bids" not in store:
            raise JobError(
                f"{store.root} lacks the calls of its open windows. Start again with a new output folder."
            )

    def release(self, batch_df: DataFrame) -> Release:
        horizon, next_horizon = map(
            datetime.fromisoformat, self.store.mark("horizons", [str(datetime.min)] * 2)
        )
        on_time_bids = batch_df.where(
            (F.col("op") == terms.BID) & F.col("product_id").isNotNull() & ~is_late()
        )
        called_at = F.col("called_at")
        is_expired = called_at < moment(horizon)
        # Clock skew can put `called_at` after `logged_at`. Such calls count, but must not advance the watermark.
        batch_stats = on_time_bids.agg(
            F.min(called_at),
            F.max(F.when(called_at <= F.col("logged_at"), called_at)),
            F.count_if(is_expired),
        )
        min_called_at, max_called_at, dropped_count = batch_stats.first()
        if dropped_count:
            log.warning(
                "%d rows came behind the watermark and were dropped", dropped_count
            )

        new_bids = on_time_bids.where(~is_expired).select(
            "call_id", "called_at", "product_id", "amount"
        )
        bids = union_by_name(self.store.get("recent_bids"), new_bids)
        top_products = _get_top_products_per_window(
            _count_calls_per_window(
                bids.where(called_at > moment(min_called_at) - HOT_WINDOW)
            )
        )
        top_products = top_products.withColumn(
            "window_start", from_event_time(F.timestamp_seconds("window_start"))
        )
        # Counts never decrease, so a window's new top N is a subset of its stored top N and this batch's top N.
        candidates = (
            union_by_name(self.store.get("hot_products"), top_products)
            .groupBy("window_start", "product_id")
            .agg(
                F.max("bid_calls").alias("bid_calls"),
                F.max("top_amount").alias("top_amount"),
            )
        )
        recent_bids = bids.where(called_at > moment(next_horizon) - HOT_WINDOW)
        return Release(
            replace={
                "hot_products": _get_top_products_per_window(candidates),
                "recent_bids": recent_bids,
            },
            marks={
                "horizons": [
                    str(next_horizon),
                    str(advance_horizon(next_horizon, max_called_at)),
                ]
            },
        )


def _count_calls_per_window(bids: DataFrame) -> DataFrame:
    """Count distinct calls per product and sliding window, with `window_start` in epoch seconds.

    Calls are pre-aggregated per slide interval and exploded into windows only after the last shuffle.
    """
    slide_seconds = int(HOT_WINDOW_STEP.total_seconds())
    window_seconds = int(HOT_WINDOW.total_seconds())
    epoch_seconds = seconds_between(moment(EPOCH), F.col("called_at"))
    keys = ("product_id", "step_start")
    calls = (
        bids.withColumn(
            "step_start", epoch_seconds - F.pmod(epoch_seconds, slide_seconds)
        )
        .drop("called_at")
        .repartition(*keys)
    )
    slide_counts = (
        calls.distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("calls"), F.max("amount").alias("amount"))
    )
    window_starts = F.explode(
        F.array(
            [
                F.col("step_start") - offset
                for offset in range(0, window_seconds, slide_seconds)
            ]
        )
    )
    windows = (
        slide_counts.repartition("product_id")
        .withColumn("window_start", window_starts)
        .groupBy("window_start", "product_id")
    )
    return windows.agg(
        F.sum("calls").alias("bid_calls"), F.max("amount").alias("top_amount")
    )


def _get_top_products_per_window(counts: DataFrame) -> DataFrame:
    # Spark applies the rank filter within each task first, so a hot window is not shuffled to one task in full.
    rank = F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.desc("bid_calls"), "product_id")
    )
    ranked = counts.select(
        "window_start",
        "product_id",
        rank.alias("product_rank"),
        "bid_calls",
        "top_amount",
    )
    return ranked.where(F.col("product_rank") <= HOT_PRODUCT_COUNT)
