"""A live auction stream that also maintains the full `auctions` and `bids` tables.

Both tables have the same columns as their exports, so the output directory can be used as input to
any job that reads them, such as a customer's bid history request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import union_by_name, upsert
from bidyard.functions.sieve import KeyBitmapFilter
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.replay import Replay
from bidyard.operators.auctions.settlement import settle_bids
from bidyard.scratch import materialize
from bidyard.sources.schemas import AUCTIONS, BIDS
from bidyard.sources.store import Release
from bidyard.streaming.live_auctions import LiveAuctions


class BidLedger(LiveAuctions):
    """Upserts the auctions and bids added or changed by each micro-batch."""

    def extend(self, release: Release, replay: Replay) -> Release:
        is_changed = F.coalesce("listing", "closing").isNotNull() | (
            F.col("new_bids") > 0
        )
        auctions = replay.auction_histories.where(is_changed)
        bids = self._changed_bids(replay, auctions)
        marks = release.marks
        if not self.store.mark("swept") and not replay.accepted(terms.SWEEP).isEmpty():
            # The first sweep also settles auctions that expired before the stream started.
            # Only active and inactive bids can change, and filtering on them lets the scan skip the rest.
            is_unsettled = F.col("previous_status").isin(terms.ACTIVE, terms.INACTIVE)
            settled_bids = settle_bids(self.tables.auctions, self.tables.bids).where(
                is_unsettled
            )
            bids = union_by_name(
                bids,
                settled_bids.where(F.col("bid_status") != F.col("previous_status")),
            )
            marks = {**marks, "swept": True}

        auctions = auctions.select(AUCTIONS.names)
        bids = bids.select(BIDS.names)
        if "bids" not in self.store:
            auctions = upsert(self.tables.auctions, auctions, "auction_id")
            bids = upsert(self.tables.bids, materialize(bids), "bid_id")
        return release._replace(
            marks=marks, update={**release.update, "auctions": auctions, "bids": bids}
        )

    def _changed_bids(self, replay: Replay, auctions: DataFrame) -> DataFrame:
        """Return new bids and bids whose status changed. While an auction is open, only its active bids can change."""
        changed_filter = KeyBitmapFilter(auctions, "auction_id")
        closed_filter = KeyBitmapFilter(auctions.dropna(subset="closing"), "auction_id")

        def filter_candidate_bids(bids: DataFrame) -> DataFrame:
            return changed_filter.catch(
                closed_filter.catch(
                    bids, also=F.col("bid_status").eqNullSafe(terms.ACTIVE)
                )
            )

        candidate_bids = (
            self.store.sift("bids", filter_candidate_bids)
            if "bids" in self.store
            else filter_candidate_bids(self.tables.bids)
        )
        histories = replay.bid_histories(materialize(candidate_bids.select(BIDS.names)))
        changed_bids = histories.where(
            F.col("placing").isNotNull()
            | (F.col("bid_status") != F.col("first_status"))
        )
        return changed_bids.select(BIDS.names)
