"""Incremental corrections to replayed auctions and bids for new calls, which may arrive arbitrarily late.

Products are independent, and a call never affects earlier state. So only the affected products are
rolled back to the timestamp of the earliest new call, and only the calls from then on are replayed.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bidyard.functions.clock import moment
from bidyard.functions.joins import flag_key_exists, union_by_name, find_unmatched_keys
from bidyard.functions.sieve import KeyBitmapFilter
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.replay import Replay, replay, with_final_status
from bidyard.operators.auctions.rules import is_active
from bidyard.operators.auctions.settlement import has_timed_out
from bidyard.operators.auctions.sweeps import LoggedSweeps
from bidyard.scratch import materialize
from bidyard.sources.schemas import AUCTIONS
from bidyard.sources.store import TOMBSTONE_COLUMN, TableStore
from bidyard.sources.tables import Tables

# An auction counts as changed if any of these columns differs.
TRACKED_COLUMNS = ("auction_status", "last_bid_price", "bid_count")

# Bid columns that depend on calls other than the one that placed the bid.
BID_STATE = ("auction_id", "bid_value", "bid_status")


class MergedTables(NamedTuple):
    """The auctions and bids tables stored between batches, with the metadata needed for rollback.

    Each auction also has its `bid_count`, the batch that last changed it, its `exported_price` (the last
    price before any call was applied) and the timestamps of the calls, if any, that listed, closed and
    settled it. Each bid also has the timestamp of the call that placed it and its `original_status`.
    """

    auctions: DataFrame
    bids: DataFrame

    @classmethod
    def of_exports(cls, exports: Tables) -> MergedTables:
        bid_counts = exports.bids.groupBy("auction_id").agg(
            F.count("*").alias("bid_count")
        )
        auctions = exports.auctions.join(bid_counts, "auction_id", "left").fillna(
            {"bid_count": 0}
        )
        null_times = dict.fromkeys(
            ("listed_at", "closed_at", "settled_at"), moment(None)
        )
        return cls(
            auctions.withColumns(
                {
                    "changed_in_batch": F.lit(0),
                    "exported_price": F.col("last_bid_price"),
                    **null_times,
                }
            ),
            exports.bids.withColumns(
                {"placed_at": moment(None), "original_status": F.col("bid_status")}
            ),
        )


class Batch(NamedTuple):
    """New calls and the timestamps that bound their effects. A timestamp is None if the batch has no such call."""

    calls: DataFrame
    first_call: datetime | None
    first_sweep: datetime | None
    last_sweep: datetime | None

    @staticmethod
    def times() -> list[Column]:
        """Return the aggregate expressions that compute the batch's timestamps from its calls."""
        swept_at = F.when(F.col("op") == terms.SWEEP, F.col("called_at"))
        return [
            F.min("called_at").alias("first_call"),
            F.min(swept_at).alias("first_sweep"),
            F.max(swept_at).alias("last_sweep"),
        ]


def compute_corrections(
    store: TableStore,
    exports: Tables,
    prior_calls: DataFrame | None,
    batch: Batch,
    batch_id: int,
) -> MergedTables:
    """Return the upserts and deletes (`TOMBSTONE_COLUMN`) that apply `batch` to the state after `prior_calls`."""
    since = moment(batch.first_call)
    stored_auctions = store.sift("auctions")
    affected_products = materialize(_find_affected_products(stored_auctions, batch))
    unsettled = stored_auctions.where(_is_unsettled(since)).join(
        affected_products, "product_id", "left_semi"
    )
    auctions = materialize(unsettled.select(stored_auctions.columns))
    # The bitmap filter also passes some bids of other auctions (false positives). The joins below leave them unchanged.
    bids = store.sift("bids", KeyBitmapFilter(auctions, "auction_id").catch)
    observation = Observation()
    stale = MergedTables(
        auctions,
        materialize(bids.observe(observation, F.max("placed_at").alias("last"))),
    )

    # A filter on a TIMESTAMP_NTZ column does not skip Parquet files, so scan the prior calls only once.
    recent = (
        None
        if prior_calls is None
        else materialize(
            prior_calls.where(F.col("called_at") >= since), partition_by="op"
        )
    )
    calls = union_by_name(
        batch.calls.dropna(subset="product_id"),
        None if recent is None else _filter_calls_by_product(affected_products, recent),
    )
    tables = exports.replace(
        auction_calls=calls, auctions=_roll_back_auctions(stale, since)
    )
    sweeps = LoggedSweeps(union_by_name(recent, batch.calls))
    replayed = replay(tables, sweeps).without_refusals().materialized().keep_histories()
    changed_bids = _changed_bids(
        stale, replayed, since, moment(observation.get["last"])
    )
    return MergedTables(_changed_auctions(auctions, replayed, batch_id), changed_bids)


def _find_affected_products(auctions: DataFrame, batch: Batch) -> DataFrame:
    """Return the products that the batch references or whose auctions its sweeps may close or settle."""
    first_sweep = batch.first_sweep
    last_sweep = batch.last_sweep
    is_due = has_timed_out() | (F.col("expire_date") < moment(last_sweep))
    sweep_candidates = (
        auctions.where(_is_unsettled(moment(first_sweep)) & is_due).select("product_id")
        if first_sweep
        else None
    )
    return union_by_name(
        batch.calls.select("product_id").dropna(), sweep_candidates
    ).distinct()


def _is_unsettled(since: Column) -> Column:
    """Return whether a call at or after `since` could still change an auction or its bids."""
    return F.coalesce(F.col("settled_at") >= since, is_active() | has_timed_out())


def _filter_calls_by_product(products: DataFrame, calls: DataFrame) -> DataFrame:
    """Filter `calls` to the given products, joining only the calls that the bitmap filter cannot confirm as matches."""
    maybe_unmatched, matched = KeyBitmapFilter(
        find_unmatched_keys(calls, products, "product_id"), "product_id"
    ).split(calls)
    return union_by_name(
        matched, materialize(maybe_unmatched.join(products, "product_id", "left_semi"))
    )


def _existed_before(created_at_col: str, since: Column) -> Column:
    return F.col(created_at_col).isNull() | (F.col(created_at_col) < since)


def _roll_back_auctions(stale: MergedTables, since: Column) -> DataFrame:
    """Restore the auctions to their state before `since`, adding `earlier_top`, the highest bid placed until then."""
    max_bid = F.max(F.when(F.col("placed_at").isNotNull(), F.col("bid_value"))).alias(
        "earlier_top"
    )
    prior_bids = stale.bids.where(_existed_before("placed_at", since))
    bid_stats = prior_bids.groupBy("auction_id").agg(
        max_bid, F.count("*").alias("bid_count")
    )
    restored_columns = {
        "auction_status": F.when(
            F.col("closed_at").isNotNull(), terms.ACTIVE
        ).otherwise(F.col("auction_status")),
        "last_bid_price": F.coalesce("earlier_top", "exported_price"),
    }
    prior_auctions = stale.auctions.where(_existed_before("listed_at", since)).drop(
        "bid_count"
    )
    prior_auctions = prior_auctions.join(bid_stats, "auction_id", "left").withColumns(
        restored_columns
    )
    return materialize(
        prior_auctions.select(
            *AUCTIONS.names, "bid_count", "exported_price", "listed_at", "earlier_top"
        )
    )


def _changed_auctions(
    stale_auctions: DataFrame, replayed: Replay, batch_id: int
) -> DataFrame:
    history_columns = {
        "bid_count": F.coalesce("bid_count", F.lit(0))
        + F.coalesce("new_bids", F.lit(0)),
        "listed_at": F.coalesce("listed_at", "listing.called_at"),
        "closed_at": F.col("closing.called_at"),
        "settled_at": F.col("settling.called_at"),
    }
    state = F.struct(stale_auctions.drop("auction_id").columns)
    previous = stale_auctions.select("auction_id", state.alias("previous"))
    joined = replayed.auction_histories.withColumns(history_columns).join(
        previous, "auction_id", "full"
    )
    is_same = F.struct(
        [F.col("previous")[name].alias(name) for name in TRACKED_COLUMNS]
    ) == F.struct(*TRACKED_COLUMNS)
    changed_in_batch = F.when(is_same, F.col("previous.changed_in_batch")).otherwise(
        batch_id
    )
    changed = joined.withColumn("changed_in_batch", changed_in_batch).where(
        ~state.eqNullSafe(F.col("previous"))
    )
    return changed.select(
        *stale_auctions.columns, F.col("bid_count").isNull().alias(TOMBSTONE_COLUMN)
    )


def _changed_bids(
    stale: MergedTables, replayed: Replay, since: Column, last_placed_at: Column
) -> DataFrame:
    """Return the bid upserts and deletes, joining only the bids in the reprocessed time range to their stored rows.

    Earlier bids can change only in status, so they carry their stored status. Bids after `last_placed_at` are new.
    """
    columns = stale.bids.columns
    state = F.struct(*BID_STATE)
    prior_bids = stale.bids.where(_existed_before("placed_at", since))
    prior_bids = prior_bids.withColumns(
        {"stored_status": F.col("bid_status"), "bid_status": F.col("original_status")}
    )
    placed_bids = replayed.placed_bids
    auctions = replayed.decided_auctions(prior_bids).withColumn(
        "top_bid", F.greatest("top_bid", "earlier_top")
    )
    is_after_range = F.coalesce(F.col("bid_date") > last_placed_at, F.lit(True))

    def finalize_bids(bids: DataFrame) -> DataFrame:
        metadata = {
            "placed_at": F.when(F.col("placed"), F.col("bid_date")),
            "original_status": F.col("first_status"),
        }
        return with_final_status(bids, auctions, "inner").withColumns(metadata)

    outside_range = finalize_bids(
        union_by_name(
            prior_bids.withColumn("placed", F.col("placed_at").isNotNull()),
            placed_bids.where(is_after_range),
        )
    )
    rolled_back = stale.bids.where(F.col("placed_at") >= since).select(
        "bid_id", state.alias("previous")
    )
    reprocessed = (
        finalize_bids(placed_bids.where(~is_after_range))
        .join(rolled_back, "bid_id", "full")
        .where(~state.eqNullSafe(F.col("previous")))
        .withColumns(
            {
                TOMBSTONE_COLUMN: F.col("placed").isNull(),
                "auction_id": F.coalesce("auction_id", "previous.auction_id"),
            }
        )
    )
    reprocessed = flag_key_exists(
        reprocessed, stale.auctions, "auction_id", "outdated"
    ).where(~F.col(TOMBSTONE_COLUMN) | F.col("outdated"))
    return union_by_name(
        outside_range.where(
            ~F.col("bid_status").eqNullSafe(F.col("stored_status"))
        ).select(columns),
        reprocessed.select(*columns, TOMBSTONE_COLUMN),
    )
