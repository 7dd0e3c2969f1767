"""A live auction stream whose call log also carries change events for customers, products and settings.

A change event is a `calls_and_changes` row in which the `customer`, `product` or `settings` struct
holds the full updated record. It takes effect at its `logged_at`. Calls and changes share one ordered
log, so all changes up to a call's timestamp have arrived by the time the call is validated.
Each call is validated against the state as of its `called_at`, so results do not depend on batch boundaries.

In addition to the `LiveAuctions` tables, the store holds the full change history in `lookup_changes`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.clock import moment
from bidyard.functions.joins import union_by_name, upsert
from bidyard.sources.schemas import AUCTION_CALLS
from bidyard.sources.store import Release, TableStore
from bidyard.sources.tables import Tables
from bidyard.streaming.live_auctions import LiveAuctions

CHANGE_COLUMNS = ("logged_at", "customer", "product", "settings")


class ChangingLookupAuctions(LiveAuctions):
    """Applies change events on top of the initial snapshot of customers, products and settings in `tables`."""

    source = "calls_and_changes"

    def __init__(self, store: TableStore, tables: Tables):
        super().__init__(store, tables)
        self._arriving: DataFrame | None = None

    def release(self, batch: DataFrame) -> Release:
        changes = self._arriving = batch.where(F.col("op").isNull()).select(
            *CHANGE_COLUMNS
        )
        try:
            # Change events are not calls, but they stay in the batch because they advance the horizon.
            release = super().release(batch.select(AUCTION_CALLS.names))
        finally:
            self._arriving = None
        return release._replace(append={**release.append, "lookup_changes": changes})

    def lookups(self) -> Tables:
        snapshot = self.tables
        changes = union_by_name(self.store.get("lookup_changes"), self._arriving)
        settings = changes.dropna(subset="settings").groupBy("settings.valid_from")
        settings = settings.agg(
            F.max_by("settings", "logged_at").alias("newest")
        ).select("newest.*")
        return snapshot.replace(
            customer_accounts=_build_version_history(
                snapshot.customer_accounts, changes, "customer"
            ),
            products=_build_version_history(snapshot.products, changes, "product"),
            auction_config=upsert(snapshot.auction_config, settings, "valid_from"),
        )


def _build_version_history(
    snapshot_df: DataFrame, changes: DataFrame, struct_column: str
) -> DataFrame:
    """Return every version of each record with its effective timestamp, as expected by `join_lookup`."""
    updates_df = changes.dropna(subset=struct_column).select(
        f"{struct_column}.*", F.col("logged_at").alias("known_from")
    )
    return union_by_name(
        snapshot_df.withColumn("known_from", moment(datetime.min)), updates_df
    )
