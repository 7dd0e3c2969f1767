"""Helpers for normalizing documents and joining operator results back to the input rows.

`doc_id` may be null or duplicated, so rows are identified by a composite key of id and text hash.
Operators only read `select_texts(documents)`, so other input columns cannot cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.scratch import checkpoint, materialize
from bidyard.session import configure_session

ROW_KEY = ["doc_id", "text_hash"]
ROW_KEY_SCHEMA = "doc_id long, text_hash long"

# Spark retains shuffle files until a later garbage collection. For a write that shuffles the
# whole corpus, this setting frees executor disk space immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{base_path}/{name}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"),
        _text_hash(documents).alias("text_hash"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def row_join_condition(documents: DataFrame, results: DataFrame) -> Column:
    """Build the condition for joining `documents` to materialized results derived from `select_texts`."""
    return documents["doc_id"].eqNullSafe(results["doc_id"]) & (
        _text_hash(documents) == results["text_hash"]
    )


def drop_rows(documents: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the documents whose row key is in `keys_to_drop`, preserving all columns.

    The keys are materialized first, so Spark knows their size and avoids shuffling text if there are few.
    """
    keys_to_drop = materialize(keys_to_drop.select(ROW_KEY))
    return documents.join(
        keys_to_drop, row_join_condition(documents, keys_to_drop), "left_anti"
    )


def keep_distinct_rows(documents: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of `documents` per row key in `keys_to_keep`, preserving all columns."""
    key_col = "_" * max(map(len, documents.columns)) + "key"
    # A string key lets the deduplication and the join share one shuffle, which a null-safe join would not.
    keyed_df = documents.withColumn(
        key_col, F.concat_ws(":", "doc_id", _text_hash(documents))
    )
    join_keys = materialize(
        keys_to_keep.select(F.concat_ws(":", *ROW_KEY).alias(key_col))
    )
    return (
        keyed_df.dropDuplicates([key_col])
        .join(join_keys, key_col, "left_semi")
        .drop(key_col)
    )


def range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and sort `df`, adding the partition id, which follows the sort order, as `slice`.

    There are at most `spark.sql.shuffle.partitions` slices, which bounds any table with one row per slice.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Spark resamples the range boundaries for every job, so checkpoint to keep the slices stable.
    return checkpoint(sorted_df.withColumn("slice", F.spark_partition_id()))


def _text_hash(documents: DataFrame) -> Column:
    return F.xxhash64(documents["text"].cast("string"))
