"""Jobs that ingest raw files into validated, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.errors import JobError
from bidyard.functions.joins import union_by_name, anti_join
from bidyard.functions.sieve import KeyBitmapFilter
from bidyard.operators.auctions.terms import KNOWN_OPS
from bidyard.operators.order_checks import validate_orders
from bidyard.scratch import materialize
from bidyard.session import (
    COMPRESSION_SETTINGS,
    preferring,
    configure_session,
    run_concurrently,
)
from bidyard.sources import call_files
from bidyard.sources.extracts import read_extract
from bidyard.sources.schemas import AUCTION_CALLS, SCHEMAS
from bidyard.sources.store import TableStore

LOOKUP_EXTRACTS = ("customer_accounts", "addresses", "state_provinces")


def ingest_call_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new JSON call files from a directory, and return all calls received.

    Calls are deduplicated and stored in `auction_calls`, partitioned by date. Lines that are malformed, lack
    a required field or have an unknown operation go to `quarantine` with their raw text and the reason.
    The job fails if a file has changed since it was loaded, as its new lines would otherwise be lost.
    """
    store = TableStore(configure_session(spark), output_dir)
    new_files = materialize(_find_new_files(store, data_dir))
    paths = [row.source_file for row in new_files.collect()]
    if paths or "auction_calls" not in store:
        with preferring(spark, COMPRESSION_SETTINGS):
            _ingest_lines(store, call_files.read_lines(spark, paths), new_files)
    return _read_received_calls(store)


def load_sales_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV extracts (`<table>.csv`) for orders and their three lookup tables.

    Orders with a known customer, address and state are stored partitioned by year; the rest go to
    `rejected_orders`. Each load overwrites the previous one. Returns all orders with their reject reason, if any.
    """
    store = TableStore(configure_session(spark), output_dir)
    table_names = ("order_headers", *LOOKUP_EXTRACTS)
    orders, *lookups = run_concurrently(
        spark,
        lambda name: materialize(
            read_extract(spark, f"{data_dir}/{name}.csv", SCHEMAS[name])
        ),
        table_names,
    )
    validated_orders = materialize(validate_orders(orders, *lookups))
    is_valid = F.col("reject_reason").isNull()
    store.publish(
        replace={
            "order_headers": validated_orders.where(is_valid).drop("reject_reason"),
            "rejected_orders": validated_orders.where(~is_valid),
            **dict(zip(LOOKUP_EXTRACTS, lookups, strict=True)),
        },
        partition_by={"order_headers": "order_year"},
    )
    all_orders = union_by_name(
        store.read("order_headers"), store.read("rejected_orders")
    )
    return all_orders.select(
        "order_id",
        "order_date",
        "order_year",
        "total_due",
        "city",
        "postal_code",
        "reject_reason",
    )


def _find_new_files(store: TableStore, input_dir: str) -> DataFrame:
    source_files = call_files.list_files(store.spark, input_dir)
    if "loaded_files" not in store:
        return source_files
    new_files = anti_join(
        source_files, store.read("loaded_files"), source_files.columns
    )
    if modified_file := new_files.join(
        store.read("loaded_files"), "source_file", "left_semi"
    ).first():
        raise JobError(
            f"{modified_file.source_file} has changed since it was loaded."
            " Take it out of the folder and deliver its new lines in a new file."
        )
    return new_files


def _ingest_lines(store: TableStore, raw_lines: DataFrame, files: DataFrame) -> None:
    lines = materialize(call_files.parse_and_deduplicate_lines(raw_lines, KNOWN_OPS))
    valid_lines = lines.where(F.col("reason").isNull())
    store.publish(
        append={
            "auction_calls": _exclude_stored_calls(store, valid_lines),
            "deliveries": valid_lines.select("call_id", "copies"),
            "quarantine": lines.select(
                "source_file", "raw_text", "reason", "copies"
            ).dropna(subset="reason"),
            "loaded_files": files,
        },
        partition_by={"auction_calls": "call_date"},
    )


def _exclude_stored_calls(store: TableStore, lines: DataFrame) -> DataFrame:
    """Drop calls that are already stored. Duplicates share a date, so only matching date partitions are scanned."""
    calls = lines.select(
        *AUCTION_CALLS.names, F.col("called_at").cast("date").alias("call_date")
    )
    if "auction_calls" not in store:
        return calls
    dates = [row.call_date for row in calls.select("call_date").distinct().collect()]
    return anti_join(
        calls,
        store.read("auction_calls").where(F.col("call_date").isin(dates)),
        "call_id",
    )


def _read_received_calls(store: TableStore) -> DataFrame:
    """Return one row per parseable call, with its number of `copies` and whether it was stored or quarantined."""
    total_copies = F.sum("copies").alias("copies")
    duplicate_counts = materialize(
        store.read("deliveries")
        .groupBy("call_id")
        .agg(total_copies)
        .where(F.col("copies") > 1)
    )
    # Only potential duplicates are shuffled for the join with their counts.
    potential_duplicates, unique_calls = KeyBitmapFilter(
        duplicate_counts, "call_id"
    ).split(store.read("auction_calls"))
    stored = union_by_name(
        potential_duplicates.join(duplicate_counts, "call_id", "left"), unique_calls
    ).fillna({"copies": 1})
    quarantined = (
        store.read("quarantine")
        .where(F.col("reason") == call_files.UNKNOWN_OP)
        .groupBy(call_files.parse_call(F.col("raw_text")).alias("call"))
        .agg(total_copies)
        .select("call.*", "copies")
    )
    return union_by_name(
        stored.withColumn("disposition", F.lit("stored")),
        quarantined.withColumn("disposition", F.lit("quarantined")),
    ).select(*AUCTION_CALLS.names, "copies", "disposition")
