"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Several built-in functions cast these timestamps through the session time zone, which shifts them around
daylight saving transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def moment(time: datetime | str | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(None if time is None else str(time)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("long")


def floor_time(time: Column, interval: timedelta, origin: datetime = EPOCH) -> Column:
    """Round `time` down to a multiple of `interval`, measured from `origin`."""
    seconds = seconds_between(moment(origin), time)
    return moment(origin) + (
        seconds - F.pmod(seconds, int(interval.total_seconds()))
    ).cast("interval second")


def to_event_time(time: Column) -> Column:
    """Convert `time` to the timezone-aware type that watermarks require, at second precision."""
    return F.timestamp_seconds(seconds_between(moment(EPOCH), time))


def from_event_time(event_time: Column) -> Column:
    """Convert the result of `to_event_time` back to `timestamp_ntz`."""
    return moment(EPOCH) + F.unix_seconds(event_time).cast("interval second")
