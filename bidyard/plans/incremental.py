"""Jobs that update stored tables incrementally.

A batch's changes and its id are committed atomically, so a redelivered batch is skipped and a job
that stops between batches resumes from the first uncommitted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bidyard.operators.auctions import corrections, terms
from bidyard.operators.sales import DEFAULT_COUNTRY, get_consumer_orders
from bidyard.operators.sites import running_demand
from bidyard.scratch import materialize, scratch_scope
from bidyard.session import COMPRESSION_SETTINGS, preferring
from bidyard.sources.schemas import AUCTION_CALLS, ORDER_HEADERS
from bidyard.sources.store import TableStore
from bidyard.sources.tables import Folders, Tables
from bidyard.streaming.backfill import CONCURRENT_WRITER_SETTINGS


def merge_call_batch(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str,
    batch_path: str,
    batch_id: int,
) -> DataFrame:
    """Merge a Parquet batch of calls into the stored auctions and bids, and return the auctions.

    Both tables are derived only from the exports and the batches, so no other job may write
    them in this output directory.
    """
    store = TableStore(spark, output_dir)
    apply_call_batch(
        store,
        Tables(spark, data_dir),
        spark.read.schema(AUCTION_CALLS).parquet(batch_path),
        batch_id,
    )
    return read_merged_auctions(store)


def apply_call_batch(
    store: TableStore, exports: Tables, batch: DataFrame, batch_id: int
) -> None:
    """Update the stored auctions and bids to match a replay of all calls received, including this batch.

    Late-arriving calls are ordered by `called_at` and may revert changes from earlier batches. Only products
    the batch can affect are replayed, starting from its earliest call, and only changed rows are written.
    """
    applied_batch_ids = store.mark("call_batches", [])
    if batch_id in applied_batch_ids:
        return
    previous_calls = store.get("received_calls")
    time_observation = Observation()
    batch = batch.where(F.col("op").isin(*terms.WRITE_OPS)).observe(
        time_observation, *corrections.Batch.times()
    )
    with scratch_scope(), preferring(
        store.spark, COMPRESSION_SETTINGS | CONCURRENT_WRITER_SETTINGS
    ):
        if not applied_batch_ids:
            store.publish(
                replace=corrections.MergedTables.of_exports(exports)._asdict()
            )
        # The batch source is read only here. Later steps read just the stored `op` partitions they need.
        with store.appending("received_calls", batch, partition_by="op") as calls:
            changes = corrections.compute_corrections(
                store,
                exports,
                previous_calls,
                corrections.Batch(calls, **time_observation.get),
                batch_id,
            )
            store.publish(
                update=changes._asdict(),
                marks={"call_batches": [*applied_batch_ids, batch_id]},
            )


def read_merged_auctions(store: TableStore) -> DataFrame:
    """Return each merged auction's state and the id of the last batch that changed it (0 if none did)."""
    return store.read("auctions").select(
        "auction_id", "product_id", *corrections.TRACKED_COLUMNS, "changed_in_batch"
    )


def add_order_load(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str,
    batch_path: str,
    load_id: int,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Merge a Parquet batch of new orders into the stored city demand table, and return the table."""
    store = TableStore(spark, output_dir)
    orders = spark.read.schema(ORDER_HEADERS).parquet(batch_path)
    apply_order_load(store, Tables(spark, data_dir), orders, load_id, country)
    return store.read("running_city_demand")


def apply_order_load(
    store: TableStore,
    tables: Tables,
    orders: DataFrame,
    load_id: int,
    country: str = DEFAULT_COUNTRY,
) -> None:
    """Upsert demand for the cities affected by a load of new orders, regardless of order date."""
    applied_load_ids = store.mark("order_loads", [])
    if load_id in applied_load_ids:
        return
    with scratch_scope():
        consumer_orders = get_consumer_orders(
            tables.replace(order_headers=orders), country
        )
        flagged_orders = materialize(
            running_demand.flag_new_customers(
                consumer_orders, store.get("city_customers")
            )
        )
        demand = running_demand.merge_city_demand(
            store.get("running_city_demand"), flagged_orders, load_id
        )
        store.publish(
            replace={"running_city_demand": demand},
            append={"city_customers": running_demand.get_new_customers(flagged_orders)},
            marks={"order_loads": [*applied_load_ids, load_id]},
        )
