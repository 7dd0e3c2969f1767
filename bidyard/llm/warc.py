"""Content-addressed storage for WARC records (ISO 28500).

An archive is a directory with two Parquet tables. `payloads` stores deduplicated payloads keyed by
SHA-256. `headers` stores each record's content address and the exact bytes before and after its payload.
Reading joins the tables to reconstruct the records byte for byte and verifies every payload's checksum.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.llm.corpus import SHUFFLE_CLEANUP_CONF
from bidyard.scratch import materialize
from bidyard.session import preferring

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HEADER_SCHEMA = "head binary, tail binary, address binary, has_payload boolean"
PAYLOAD_SCHEMA = "address binary, payload binary"


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Build a binary WARC `record` for each (`page_id`, `url`, `html`) row, dated `fetched_at` in UTC.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` becomes a response record, and the others become revisit records that reference it.

    Null `html` becomes an empty payload, a null `url` becomes `about:blank`, and line breaks in URLs are
    percent-encoded. Pages are never truncated. A null `page_id` sorts lowest. Every row produces a
    record, so rows tied for the largest ID all become responses. Extra columns are ignored, and empty
    input produces empty output.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    digest_groups = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    canonical_pages = digest_groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where(F.col("copies") > 1)
    rows = rows.join(materialize(canonical_pages.drop("copies")), "digest", "left")

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    escaped_url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return rows.select(
        F.concat(
            _build_header("WARC/1.1", warc_fields),
            http_header,
            body,
            F.lit(BLANK_LINE.encode()),
        ).alias("record")
    )


def write_archive(records: DataFrame, archive_dir: str) -> None:
    """Write the binary `record` column to a new archive. Records may come from any WARC writer.

    HTTP headers are stored with the WARC header, so payloads are deduplicated across repeated fetches.
    All input round-trips unchanged, including malformed records, nulls and duplicate rows.
    The `headers` table is written last, so its presence marks the archive as complete.
    """
    parts = _split_records(records.select("record"))
    payloads = (
        parts.where("has_payload")
        .select("address", "payload")
        .dropDuplicates(["address"])
    )
    with preferring(records.sparkSession, SHUFFLE_CLEANUP_CONF):
        payloads.write.parquet(f"{archive_dir}/payloads", compression="zstd")
    parts.drop("payload").write.parquet(f"{archive_dir}/headers", compression="zstd")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each original `record` with its `head` (WARC and HTTP headers) and full `payload`.

    Revisit payloads are resolved by their declared SHA-256 digest and are null if not in the archive.
    The read fails on a payload checksum mismatch or if a record's own payload is missing.
    """
    headers = spark.read.schema(HEADER_SCHEMA).parquet(f"{archive_dir}/headers")
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{archive_dir}/payloads")
    checksum_matches = _content_address(F.col("payload")) == F.col("address")
    verified = payloads.withColumn(
        "payload",
        F.when(checksum_matches, F.col("payload")).otherwise(
            _raise_payload_error("is damaged")
        ),
    )
    body = F.when(
        F.col("has_payload"), F.coalesce("payload", _raise_payload_error("is missing"))
    ).otherwise(F.lit(b""))
    joined = headers.join(verified, "address", "left")
    return joined.select(
        F.concat("head", body, "tail").alias("record"), "head", "payload"
    )


def get_header_field(record: Column, name: str) -> Column:
    """Extract a WARC header field from a record or its `head`, returning null if the field is absent."""
    header = F.make_valid_utf8(F.substring_index(record.cast("string"), BLANK_LINE, 1))
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by `build_page_records`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def _build_record_id(page_id_col: str) -> Column:
    return F.format_string(
        "<urn:page:%s:%s>",
        F.col(page_id_col).cast("string"),
        F.substring("digest", 1, 16),
    )


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header block to bytes, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(LINE_END, F.lit(start_line), *lines, F.lit(LINE_END)).cast(
        "binary"
    )


def _split_records(records: DataFrame) -> DataFrame:
    record = F.col("record")
    start = F.col("start")
    end = F.col("end")
    text = record.cast("string")

    def get_offset_after_headers(n_blocks: int) -> Column:
        return F.octet_length(F.substring_index(text, BLANK_LINE, n_blocks)) + len(
            BLANK_LINE
        )

    is_http = F.lower(get_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    payload_end = F.length(record) - F.when(
        text.endswith(BLANK_LINE), len(BLANK_LINE)
    ).otherwise(0)
    payload_start = F.least(
        F.when(is_http, get_offset_after_headers(2)).otherwise(
            get_offset_after_headers(1)
        ),
        payload_end,
    )
    parts = records.withColumns({"start": payload_start, "end": payload_end}).select(
        F.substr(record, F.lit(1), start).alias("head"),
        F.substr(record, end + 1).alias("tail"),
        F.substr(record, start + 1, end - start).alias("payload"),
    )
    head = F.col("head")
    declared_digest = F.unhex(
        F.regexp_extract(
            get_header_field(head, "WARC-Payload-Digest"),
            "^sha256:([0-9a-fA-F]{64})$",
            1,
        )
    )
    is_empty_revisit = get_header_field(head, "WARC-Type").eqNullSafe("revisit") & (
        F.length("payload") == 0
    )
    parts = parts.withColumn("has_payload", head.isNotNull() & ~is_empty_revisit)
    return parts.withColumn(
        "address",
        F.when(F.col("has_payload"), _content_address(F.col("payload"))).otherwise(
            declared_digest
        ),
    )


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _raise_payload_error(reason: str) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("The payload sha256:"),
            F.lower(F.hex("address")),
            F.lit(f" {reason}."),
        )
    )
