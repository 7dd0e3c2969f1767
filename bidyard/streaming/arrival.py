"""Late-data handling and watermarking for the call stream.

The stream is ordered by `logged_at`, and a call is late if it takes more than `MAX_DELAY` to reach
the log. The horizon is the latest `logged_at` seen minus `MAX_DELAY`. Every on-time call made before
the horizon has already arrived, so everything before it is final.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.clock import to_event_time
from bidyard.sources.store import TableStore

MAX_DELAY = timedelta(hours=1)

# Spark drops rows that are exactly at the watermark, so keep the watermark slightly behind the horizon.
WATERMARK_DELAY = f"{int(MAX_DELAY.total_seconds()) + 60} seconds"


def is_late() -> Column:
    return F.col("logged_at") > F.col("called_at") + MAX_DELAY


def read_horizon(store: TableStore) -> datetime:
    return datetime.fromisoformat(store.mark("horizon", str(datetime.min)))


def advance_horizon(horizon: datetime, max_logged_at: datetime | None) -> datetime:
    """Return the horizon after a batch whose latest call was logged at `max_logged_at`."""
    return horizon if max_logged_at is None else max(horizon, max_logged_at - MAX_DELAY)


def get_on_time_calls(stream: DataFrame) -> DataFrame:
    """Drop late calls and deduplicate the rest, using `called_at` as the watermarked `event_time`.

    Clock skew can put `called_at` after `logged_at`. Such calls are kept but must not advance the
    watermark, or Spark would drop the on-time calls that follow them.
    """
    calls = stream.where(~is_late()).withColumn(
        "event_time", to_event_time(F.col("called_at"))
    )
    is_future_dated = F.col("called_at") > F.col("logged_at")
    watermarked = calls.where(~is_future_dated).withWatermark(
        "event_time", WATERMARK_DELAY
    )
    return watermarked.unionByName(calls.where(is_future_dated)).dropDuplicates(
        ["call_id", "event_time"]
    )
