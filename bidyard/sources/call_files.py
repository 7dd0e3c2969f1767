"""Read and parse raw call files: JSON Lines with the call log schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bidyard.filesystem import literal_path
from bidyard.sources.schemas import AUCTION_CALLS, required_columns

UNREADABLE = "unreadable"
MISSING_FIELD = "missing_field"
UNKNOWN_OP = "unknown_op"

CORRUPT_RECORD_COLUMN = "_corrupt"


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list non-empty files with their URI (`source_file`), `size` and modification time (`changed_at`)."""
    return spark.read.load(
        input_dir, format="binaryFile", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("changed_at"),
    )


def read_lines(spark: SparkSession, file_uris: Sequence[str]) -> DataFrame:
    """Read the files into one row per line, with columns `raw_text` and `source_file`."""
    return spark.read.text(list(map(literal_path, file_uris))).select(
        F.col("value").alias("raw_text"),
        F.col("_metadata.file_path").alias("source_file"),
    )


def parse_call(raw_text: Column) -> Column:
    """Parse a JSON line into a call struct, with `CORRUPT_RECORD_COLUMN` set if any part is malformed."""
    schema = StructType(
        [*AUCTION_CALLS, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    return F.from_json(
        raw_text, schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )


def parse_and_deduplicate_lines(
    lines_df: DataFrame, known_ops: Sequence[str]
) -> DataFrame:
    """Parse and deduplicate the lines, counting each record's occurrences in `copies`.

    Invalid records get a rejection `reason`, and only they retain `raw_text` and `source_file`.
    """
    parsed_df = lines_df.withColumn("call", parse_call(F.col("raw_text"))).select(
        "raw_text", "source_file", "call.*"
    )
    has_missing_field = F.greatest(
        *[F.col(name).isNull() for name in required_columns(AUCTION_CALLS)]
    )
    reason = (
        F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), UNREADABLE)
        .when(has_missing_field, MISSING_FIELD)
        .when(~F.col("op").isin(*known_ops), UNKNOWN_OP)
    )
    audit_cols = [
        F.when(reason.isNotNull(), F.col(name)).alias(name)
        for name in ("raw_text", "source_file")
    ]
    return parsed_df.groupBy(
        *AUCTION_CALLS.names, reason.alias("reason"), *audit_cols
    ).agg(F.count("*").alias("copies"))
