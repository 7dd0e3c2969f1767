"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices.

Only 128-bit line hashes are sorted, never text. They are range-partitioned by hash, document and
position to avoid skew, even when a line appears in every document. Each task streams its partition,
keeps a line in its first document and flags the other occurrences. The result is a small
bitmap per document, which can be stored, inspected and applied to the text later.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.llm.batches import split_batches_by_size
from bidyard.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_join_condition,
    range_partition_and_sort,
    select_texts,
)
from bidyard.scratch import materialize

LINE_HASH = ["hash_high", "hash_low"]
LINE_LOCATION_COLUMNS = [*ROW_KEY, "n_lines", "position"]
LINE_LOCATION_SCHEMA = f"{ROW_KEY_SCHEMA}, n_lines int, position int"

# Raw deflate omits the header and checksum, which would be longer than most bitmaps.
RAW_DEFLATE = -zlib.MAX_WBITS


def dedup_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps` from `text`, preserving all rows and columns."""
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_length, min_documents)
    )


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_lines`, `n_dropped` and a `keep` bitmap for each text with lines to drop.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least `min_length` code points that appears in at least `min_documents` documents is kept
    only in the document with the largest `doc_id`, including any repeats within that document.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with the same
    `doc_id` count as one document, as do all rows with a null id, which is treated as the smallest.
    Duplicate rows share a bitmap. Other columns are ignored, and empty input returns an empty result.
    """
    line_hashes = select_texts(documents).mapInArrow(
        partial(_hash_lines, min_length),
        f"hash_high long, hash_low long, {LINE_LOCATION_SCHEMA}",
    )
    lines = range_partition_and_sort(
        materialize(line_hashes), *LINE_HASH, F.desc("doc_id"), "position"
    )

    # A hash that spans partitions must come first in one of them, so this has at most one row per partition.
    boundary_hashes = materialize(
        lines.groupBy("slice")
        .agg(F.min(F.struct(LINE_HASH)).alias("first"))
        .select("first.*")
    )
    interior_lines = lines.join(F.broadcast(boundary_hashes), LINE_HASH, "left_anti")
    boundary_lines = lines.join(F.broadcast(boundary_hashes), LINE_HASH, "left_semi")
    duplicates = interior_lines.mapInArrow(
        partial(_find_duplicate_lines, min_documents), LINE_LOCATION_SCHEMA
    ).unionByName(_find_duplicate_lines_across_slices(boundary_lines, min_documents))
    dropped_by_text = duplicates.groupBy(*ROW_KEY, "n_lines").agg(
        F.collect_set("position").alias("dropped")
    )
    bitmap = F.udf(pack_bitmap, "binary", useArrow=True)("n_lines", "dropped")
    return materialize(
        dropped_by_text.select(
            *ROW_KEY,
            "n_lines",
            F.size("dropped").alias("n_dropped"),
            bitmap.alias("keep"),
        )
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each `text` by its bitmap. Null texts and texts without a bitmap are unchanged."""
    joined = documents.join(bitmaps, row_join_condition(documents, bitmaps), "left")
    filtered = joined.withColumn(
        "text", filter_text_lines(documents["text"], bitmaps["keep"])
    )
    return filtered.drop(*(bitmaps[name] for name in bitmaps.columns))


def filter_text_lines(text: Column, bitmap: Column) -> Column:
    """Keep the lines of `text` whose bit is set in `bitmap`. Only texts with a bitmap are sent to Python."""
    return F.coalesce(
        F.udf(_filter_lines, "string", useArrow=True)(
            F.when(bitmap.isNotNull(), text), bitmap
        ),
        text,
    )


def pack_bitmap(line_count: int, dropped: list[int]) -> bytes:
    """Build a deflate-compressed bitmap with one bit per line (1 = keep), most significant bit first."""
    keep_mask = np.ones(line_count, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask), wbits=RAW_DEFLATE)


def unpack_bitmap(bitmap: bytes) -> np.ndarray:
    """Decode the output of `pack_bitmap` into a bit array, padded with up to seven trailing zeros."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, wbits=RAW_DEFLATE), np.uint8)
    )


def _filter_lines(text: str | None, bitmap: bytes | None) -> str | None:
    return (
        None
        if text is None
        else "\n".join(compress(text.split("\n"), unpack_bitmap(bitmap).tolist()))
    )


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        normalized_lines = pc.ascii_trim_whitespace(lines.flatten())
        line_indices = np.flatnonzero(
            pc.utf8_length(normalized_lines).to_numpy() >= min_length
        )
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                normalized_lines.take(line_indices).cast("binary").to_pylist(),
            )
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        row_indices = lines.value_parent_indices().to_numpy()[line_indices]
        yield pa.record_batch(
            {
                "hash_high": high,
                "hash_low": low,
                **{name: batch[name].take(row_indices) for name in ROW_KEY},
                "n_lines": lines.value_lengths().take(row_indices),
                "position": (
                    line_indices - lines.offsets.to_numpy()[row_indices]
                ).astype(np.int32),
            }
        )


def _find_duplicate_lines(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield locations of frequent lines in sorted batches, skipping each line's first document. Locations may repeat."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        is_new_line = _run_start_mask(rows["hash_high"]) | _run_start_mask(
            rows["hash_low"]
        )
        is_new_doc = (
            is_new_line
            | _run_start_mask(rows["doc_id"].fill_null(0))
            | _run_start_mask(rows["doc_id"].is_null())
        )
        line_group = np.cumsum(is_new_line) - 1
        doc_group = np.cumsum(is_new_doc)
        doc_rank = doc_group - doc_group[is_new_line][line_group]
        is_frequent = np.bincount(line_group, is_new_doc)[line_group] >= min_documents
        yield rows.select(LINE_LOCATION_COLUMNS).filter(is_frequent & (doc_rank > 0))
        # The last hash may continue in the next batch. Only its first few documents need to be carried over.
        carryover = [
            rows.filter(
                (line_group == line_group[-1]) & (doc_rank < max(min_documents, 1))
            )
        ]


def _run_start_mask(column: pa.Array) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    return np.concatenate([[True], values[1:] != values[:-1]])


def _find_duplicate_lines_across_slices(
    lines: DataFrame, min_documents: int
) -> DataFrame:
    """Find duplicate lines at partition boundaries, using partial aggregates for the first document and count."""
    line_docs = lines.select(*LINE_HASH, "doc_id").distinct()
    line_stats = line_docs.groupBy(LINE_HASH).agg(
        F.max("doc_id").alias("first"), F.count("*").alias("documents")
    )
    frequent_lines = F.broadcast(line_stats.where(F.col("documents") >= min_documents))
    return (
        lines.join(frequent_lines, LINE_HASH)
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .select(LINE_LOCATION_COLUMNS)
    )
