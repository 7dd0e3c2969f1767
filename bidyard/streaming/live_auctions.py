"""Streaming job that maintains auction state from the call stream.

Calls are buffered in a stored table until the watermark (`horizon`) passes them, then processed in
call order by the same replay logic as the batch jobs. Spark's keyed state is not used: a sweep has
no key but applies to every product, and all calls for a hot product would end up in a single task.

Each micro-batch replays only the products that it has calls for or whose auctions it sweeps, and writes
only their auctions. Customers, products and settings are reloaded for every micro-batch.

Stored tables:

board          Active auctions, with the count of streamed bids and the latest such bid.
outcomes       One row per call, appended once.
late_calls     Full records of the calls that arrived too late to be applied.
closings       One row per auction removed from the board.
waiting_calls  Buffered calls that the watermark has not passed yet.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.clock import moment
from bidyard.functions.joins import flag_key_exists, union_by_name, anti_join
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.replay import CALL_COLUMNS, Replay, replay
from bidyard.operators.auctions.rules import is_accepted, is_active
from bidyard.operators.auctions.sweeps import (
    LoggedSweeps,
    Sweeps,
    SweepSchedule,
    expiry_position,
)
from bidyard.scratch import materialize, scratch_scope
from bidyard.sources.schemas import AUCTIONS
from bidyard.sources.store import TOMBSTONE_COLUMN, Release, TableStore
from bidyard.sources.tables import Tables
from bidyard.streaming.arrival import MAX_DELAY, advance_horizon, is_late, read_horizon
from bidyard.streaming.job import StreamJob

BIDDING_COLUMNS = ("new_bids", "leader_id", "last_bid_call_id")


class LiveAuctions(StreamJob):
    """Maintain auction state, starting from the exported auctions. A `schedule` overrides the stream's sweeps."""

    def __init__(
        self, store: TableStore, tables: Tables, schedule: SweepSchedule | None = None
    ):
        super().__init__(store)
        self.tables = tables
        self.schedule = schedule

    def release(self, batch_df: DataFrame) -> Release:
        horizon = read_horizon(self.store)
        # An on-time call older than the watermark is either a duplicate or out of order. Out-of-order
        # calls are reported as late rather than dropped.
        missed_cutoff = is_late() | (F.col("called_at") < moment(horizon))
        # Duplicates share the same `logged_at`, so a call logged after all previous batches cannot be one.
        is_possible_duplicate = missed_cutoff & (
            F.col("logged_at") <= moment(horizon) + MAX_DELAY
        )
        ops = [
            op for op in terms.WRITE_OPS if op != terms.SWEEP or self.schedule is None
        ]
        max_logged_at, earliest_duplicate_at, latest_on_time_at = batch_df.agg(
            F.max("logged_at"),
            F.min(F.when(is_possible_duplicate, F.col("called_at"))),
            F.max(F.when(F.col("op").isin(*ops) & ~missed_cutoff, F.col("called_at"))),
        ).first()

        calls = batch_df.where(F.col("op").isin(*ops))
        buffered_calls = self.store.get("waiting_calls", calls.limit(0))
        horizon = advance_horizon(horizon, max_logged_at)
        if max_logged_at is not None and max_logged_at == self.last_arrival:
            horizon = self._past_all(buffered_calls, horizon, latest_on_time_at)

        # A large batch is mostly bids that are due immediately, so materialize the other calls in one scan.
        # A literal `op` lets Spark prune those bids when filtering for listings, cancellations and sweeps.
        is_due = F.col("called_at") < moment(horizon)
        is_due_bid = (F.col("op") == terms.BID) & ~missed_cutoff & is_due
        due_bids = calls.where(is_due_bid).withColumn("op", F.lit(terms.BID))
        other_calls = materialize(
            union_by_name(buffered_calls.where(is_due), calls.where(~is_due_bid))
        )

        late_calls = other_calls.where(missed_cutoff).distinct()
        on_time_calls = other_calls.where(~missed_cutoff)
        if earliest_duplicate_at:
            prior_outcomes = self.store.read("outcomes").where(
                F.col("called_at") >= moment(earliest_duplicate_at)
            )
            late_calls = materialize(anti_join(late_calls, prior_outcomes, "call_id"))
        return self._judge(
            union_by_name(on_time_calls.where(is_due), due_bids),
            union_by_name(buffered_calls, on_time_calls).where(~is_due),
            late_calls,
            horizon,
        )

    def finish(self) -> None:
        """Flush the buffered calls and run the remaining scheduled sweeps.

        If more calls arrive afterwards, only those that predate an already processed event are late.
        """
        if "waiting_calls" not in self.store:
            return
        buffered_calls = self.store.read("waiting_calls")
        previous_horizon = read_horizon(self.store)
        if (
            horizon := self._past_all(buffered_calls, previous_horizon)
        ) > previous_horizon:
            with scratch_scope():
                self.store.publish(
                    *self._judge(
                        buffered_calls,
                        buffered_calls.limit(0),
                        buffered_calls.limit(0),
                        horizon,
                    )
                )

    def lookups(self) -> Tables:
        """Reload the lookup tables (customers, products and settings) for the next calls."""
        return self.tables.reopened()

    def extend(self, release: Release, replay_result: Replay) -> Release:
        """Hook for subclasses to add their own tables to a release."""
        return release

    def _past_all(
        self,
        buffered_calls: DataFrame,
        horizon: datetime,
        latest_new_call_at: datetime | None = None,
    ) -> datetime:
        """Return the earliest watermark >= `horizon` that covers all buffered calls, new calls and scheduled sweeps."""
        latest_call_at = max(
            filter(
                None,
                [buffered_calls.agg(F.max("called_at")).first()[0], latest_new_call_at],
            ),
            default=None,
        )
        candidates = [
            horizon,
            latest_call_at and latest_call_at + timedelta.resolution,
            self.schedule and self.schedule.end,
        ]
        return max(filter(None, candidates))

    def _judge(
        self,
        due_calls: DataFrame,
        buffered_calls: DataFrame,
        late_calls: DataFrame,
        horizon: datetime,
    ) -> Release:
        sweeps = (
            self.schedule.between(read_horizon(self.store), horizon)
            if self.schedule
            else LoggedSweeps(due_calls)
        )
        board = (
            self.store.read("board")
            if "board" in self.store
            else _build_initial_state(self.tables.auctions)
        )
        affected_auctions = materialize(
            _get_affected_auctions(board, due_calls, sweeps)
        )
        auctions = affected_auctions.select(
            *AUCTIONS.names, F.struct(*BIDDING_COLUMNS).alias("earlier")
        )
        tables = self.lookups().replace(auction_calls=due_calls, auctions=auctions)
        replay_result = replay(tables, sweeps).materialized().keep_histories()

        updated_auctions = _with_cumulative_bid_stats(replay_result)
        board_updates = updated_auctions.drop("closed_at").withColumn(
            TOMBSTONE_COLUMN, ~is_active()
        )
        if "board" not in self.store:
            board_updates = union_by_name(
                board_updates, anti_join(board, affected_auctions, "auction_id")
            )
        outcomes = union_by_name(
            replay_result.outcomes.withColumn(
                "outcome", F.when(is_accepted(), "accepted").otherwise("refused")
            ),
            late_calls.select(*CALL_COLUMNS, F.lit("late").alias("outcome")),
        )
        release = Release(
            replace={"waiting_calls": buffered_calls},
            append={
                "outcomes": outcomes,
                "late_calls": late_calls,
                "closings": updated_auctions.where(~is_active()),
            },
            marks={"horizon": str(horizon)},
            update={"board": board_updates},
        )
        return self.extend(release, replay_result)


def _build_initial_state(exported_auctions: DataFrame) -> DataFrame:
    null_id = F.lit(None).cast("long")
    initial_bid_stats = {
        "new_bids": F.lit(0).cast("long"),
        "leader_id": null_id,
        "last_bid_call_id": null_id,
    }
    return exported_auctions.where(is_active()).withColumns(initial_bid_stats)


def _get_affected_auctions(
    board: DataFrame, calls: DataFrame, sweeps: Sweeps
) -> DataFrame:
    """Return the auctions whose product appears in `calls` or that are closed by one of the `sweeps`."""
    flagged = flag_key_exists(
        board, calls.select("product_id").distinct(), "product_id", "named"
    )
    with_next_sweep = sweeps.attach_next(flagged, expiry_position(F.lit(None)))
    return with_next_sweep.where(F.col("named") | F.col("swept_at").isNotNull()).select(
        board.columns
    )


def _with_cumulative_bid_stats(replay_result: Replay) -> DataFrame:
    """Return this batch's auctions with bid statistics accumulated since the start of the stream."""
    cumulative_stats = {
        "new_bids": F.col("new_bids") + F.coalesce(F.col("earlier.new_bids"), F.lit(0)),
        "leader_id": F.coalesce("leader_id", "earlier.leader_id"),
        "last_bid_call_id": F.coalesce("last_bid_call_id", "earlier.last_bid_call_id"),
    }
    histories = replay_result.auction_histories.withColumns(cumulative_stats)
    return histories.select(
        *AUCTIONS.names, *BIDDING_COLUMNS, F.col("closing.called_at").alias("closed_at")
    )
