"""Jobs that run each corpus operator on a directory of tables, returning one row per document, page or piece.

Large outputs are reduced to checksums so that runs can be compared without transferring the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    pii,
    quality,
    secret_scan,
    token_files,
    toxicity,
    warc,
)
from bidyard.llm.corpus import ROW_KEY, read_table, row_join_condition, select_texts
from bidyard.llm.packing import pack_documents
from bidyard.llm.tokens import Encoding
from bidyard.scratch import new_scratch_path

# Tokenizer file name in `$TOKENIZER_DIR`, and the end-of-document token id.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

# Labels are split into this many folds by document; one fold is held out to evaluate the tagger.
FOLDS = 5


def load_training_encoding() -> Encoding:
    return Encoding.load(TOKENIZER_FILE, END_ID)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, quality probability and filter decision."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `pages` as WARC records, read them back and return each record's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(
        warc.build_page_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    record = F.col("record")
    return warc.read_archive(spark, archive_dir).select(
        warc.parse_page_id(warc.get_header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        warc.get_header_field(record, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.get_header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), load_training_encoding()
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched `benchmark` item count and max similarity (0 if none)."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    join_key = F.struct(ROW_KEY).alias("row")
    leak_stats = leaks.groupBy(join_key).agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    doc_stats = (
        select_texts(documents)
        .select(join_key)
        .join(leak_stats, "row", "left")
        .fillna(0)
    )
    return doc_stats.select(
        "row.doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "similarity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, dropped boilerplate line count and SHA-256 of the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    bitmaps = line_dedup.build_keep_bitmaps(documents)
    text = F.coalesce(documents["text"], F.lit(""))
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return documents.join(
        bitmaps, row_join_condition(documents, bitmaps), "left"
    ).select(
        documents["doc_id"],
        (n_newlines + 1).cast("long").alias("n_lines"),
        F.coalesce(bitmaps["n_dropped"], F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(line_dedup.filter_text_lines(text, bitmaps["keep"]), 256).alias(
            "kept_sha256"
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""
    detections = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections,
        F.filter("spans", lambda span: span["certain"]),
        ("email", "ip", "card", "phone"),
    )


def exposed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the fixed-pattern matches."""
    detections = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = ("assign", "access", "hex")
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["kind"].isin(*kinds)), kinds
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a tagger trained without the `held_out` labels.

    Rows with a null `doc_id` cannot have a label and are never held out.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    tagger = toxicity.train_tagger(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(documents, tagger).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, token count and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, load_training_encoding()
    )
    tokens_df = token_files.read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def format_spans(column_name: str) -> Column:
        return F.array_join(
            F.transform(
                column_name,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
