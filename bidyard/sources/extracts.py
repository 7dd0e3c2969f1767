"""Read and write lossless CSV extracts.

The format is RFC 4180 with a header and LF or CRLF line endings. An empty field is null and `""` is
an empty string. Whitespace is never trimmed, and timestamps have microsecond precision. Files with
string columns are not splittable, so a large extract should be a directory of part files.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_extract(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files."""
    df.write.options(**CSV_OPTIONS, lineSep="\n", timestampNTZFormat=TIME_FORMAT).csv(
        path
    )


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or value that does not match it."""
    header = spark.read.text(path, lineSep="\n").first()
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        # An explicit line separator stops the parser from normalizing carriage returns inside values.
        lineSep="\r\n" if header and header.value.endswith("\r") else "\n",
        schema=schema,
        mode="FAILFAST",
        enforceSchema=False,
        # Multiline mode makes files unsplittable, and only string columns can contain line breaks.
        multiLine=any(isinstance(field.dataType, StringType) for field in schema),
        # Spark reads both empty fields and `nullValue` as null. The default, "", would turn empty
        # strings into nulls, so use a random sentinel that will not match any real value.
        nullValue=uuid4().hex,
    )
