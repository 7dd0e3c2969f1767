"""Inspection and maintenance jobs for an output directory. None of them delete files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.sources.extracts import write_extract
from bidyard.sources.store import TableStore


def read_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the latest published version of a stored table."""
    return TableStore(spark, output_dir).read(table)


def export_table(
    spark: SparkSession, output_dir: str, table: str, csv_dir: str
) -> DataFrame:
    """Export a stored table to a new directory of CSV files."""
    df = read_table(spark, output_dir, table)
    write_extract(df, csv_dir)
    return df


def compact_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Compact a table's appended batches into a single directory of well-sized files."""
    store = TableStore(spark, output_dir)
    store.publish(replace={table: store.read(table).hint("rebalance")})
    return store.read(table)


def list_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List each table's directories. Those not `in_use` are safe to delete once no job or reader is running."""
    store = TableStore(spark, output_dir)
    rows = [
        (table, folder, in_use)
        for table in store.table_names()
        for in_use, folders in (
            (True, store.folders(table)),
            (False, store.unused_folders(table)),
        )
        for folder in folders
    ]
    return spark.createDataFrame(rows, "table string, folder string, in_use boolean")
