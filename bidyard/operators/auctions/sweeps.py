"""Expiry sweeps, which close every active auction that has expired.

A sweep applies to all products but is never replicated per product. Instead, each auction looks
up in advance the sweep that would close it: the first one after both its listing and its expiry.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.clock import floor_time, moment
from bidyard.functions.timeline import Timeline
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.rules import deduplicate_calls


def call_position(timestamp: Column | str, call_id: Column | str) -> Column:
    """Return a call's position as a sortable (called_at, call_id) struct, or null if `timestamp` is null."""
    timestamp, call_id = (
        F.col(column) if isinstance(column, str) else column
        for column in (timestamp, call_id)
    )
    return F.when(
        timestamp.isNotNull(),
        F.struct(timestamp.alias("called_at"), call_id.alias("call_id")),
    )


def expiry_position(listing_position: Column) -> Column:
    """Return the later of the listing and expiry positions. `listing_position` is null for stored auctions."""
    return F.greatest(
        call_position("expire_date", F.lit(terms.MAX_CALL_ID)), listing_position
    )


class Sweeps(Protocol):
    def attach_next(self, df: DataFrame, after: Column) -> DataFrame:
        """Add `swept_at` and `sweep_call_id` from the first sweep after the given position, or nulls if none."""

    def first(self) -> Column:
        """Return the position of the first sweep, or null if there is none."""


class LoggedSweeps:
    """Manually triggered sweeps, read from the call log."""

    def __init__(self, calls: DataFrame):
        sweeps = deduplicate_calls(calls, terms.SWEEP).select(
            F.col("called_at").alias("swept_at"),
            F.col("call_id").alias("sweep_call_id"),
        )
        self._timeline = Timeline(sweeps, sweeps.columns)

    def attach_next(self, df: DataFrame, after: Column) -> DataFrame:
        with_position = df.withColumn("_after", after)
        return self._timeline.attach_next(
            with_position, F.col("_after.called_at"), F.col("_after.call_id")
        ).drop("_after")

    def first(self) -> Column:
        return call_position(
            self._timeline.first("swept_at"), self._timeline.first("sweep_call_id")
        )


@dataclass(frozen=True)
class SweepSchedule:
    """Fixed-interval sweeps from `start` through `end`. Each sorts before calls with the same timestamp."""

    start: datetime
    end: datetime = datetime.max
    every: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if self.every <= timedelta(0) or self.every.microseconds:
            raise ValueError("Sweeps must be a positive whole number of seconds apart.")

    def between(self, after: datetime, until: datetime) -> SweepSchedule:
        """Return the schedule restricted to the range from `after` (exclusive) to `until` (inclusive)."""
        if after >= self.end:
            return NO_SWEEPS
        elapsed_sweeps = max(0, (after - self.start) // self.every + 1)
        return replace(
            self,
            start=self.start + elapsed_sweeps * self.every,
            end=min(self.end, until),
        )

    def attach_next(self, df: DataFrame, after: Column) -> DataFrame:
        next_sweep_time = (
            floor_time(after["called_at"], self.every, origin=self.start) + self.every
        )
        sweep = self._sweep_at(F.greatest(moment(self.start), next_sweep_time))
        return df.withColumns(
            {"swept_at": sweep["called_at"], "sweep_call_id": sweep["call_id"]}
        )

    def first(self) -> Column:
        return self._sweep_at(moment(self.start))

    def _sweep_at(self, timestamp: Column) -> Column:
        return call_position(
            F.when(timestamp <= moment(self.end), timestamp), F.lit(terms.MIN_CALL_ID)
        )


NO_SWEEPS = SweepSchedule(start=datetime.max, end=datetime.min)
