"""Group near-duplicate documents using SimHash (Charikar 2002) and a vantage-point tree.

Fingerprints are deduplicated before the search. The top levels of the tree partition the distinct
fingerprints into shards that overlap at their boundaries, each task builds the subtree for its
shard, and the resulting edges are merged into connected components. The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.graph import connected_components
from bidyard.functions.joins import join_aggregated
from bidyard.llm.batches import split_batches_by_size
from bidyard.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA, keep_distinct_rows, select_texts
from bidyard.llm.vantage import (
    MAX_LEAF_POINTS,
    Node,
    build_tree,
    find_edges_within_radius,
    route,
)
from bidyard.scratch import materialize

HASH_SEED = 42

# The top of the tree is built from a sample of this many fingerprints per shard, capped at `MAX_SAMPLE`
# in total. The sample only affects shard balance, not which fingerprints are connected.
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 2_000_000

# Number of shingle hashes per batch when counting bits.
SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint` (long), `component_id` and `is_first` for each row.

    Fingerprints (see `simhash`) are linked if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest `doc_id` in the row's connected component, and `is_first` marks that document. Each task
    searches up to roughly `shard_size` distinct fingerprints.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Texts are never
    truncated. Null ids sort last, so `component_id` is null only if every `doc_id` in the group is null.
    Sharing an id does not link rows; within a group, `text_hash` breaks ties between equal ids.
    Duplicate rows produce duplicate results. Other columns are ignored, and empty input returns an empty result.
    """
    hashed = select_texts(documents).mapInArrow(
        partial(_compute_fingerprints, shingle_words),
        f"{ROW_KEY_SCHEMA}, fingerprint long",
    )
    doc_fingerprints = materialize(hashed)
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        build_fingerprint_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, shard_size
        )
    )
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    groups = join_aggregated(labelled.drop("first"), representatives, "component")
    return join_aggregated(doc_fingerprints, groups, "fingerprint").select(
        *ROW_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row for the first document of each group from `near_duplicate_groups`, preserving all columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    return keep_distinct_rows(
        documents, groups.where("is_first").select(ROW_KEY).distinct()
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build edges (`high`, `low`) between distinct `fingerprint`s, giving the same components as all pairs within `max_distance`."""
    num_rows = fingerprints.count()
    rows_per_core = (
        num_rows // fingerprints.sparkSession.sparkContext.defaultParallelism
    )
    shard_size = min(shard_size, max(rows_per_core, MAX_LEAF_POINTS))
    sample_fraction = min(
        1.0, SAMPLE_PER_SHARD / shard_size, MAX_SAMPLE / max(num_rows, 1)
    )
    sample = fingerprints.sample(sample_fraction, seed=0).toArrow()
    tree = build_tree(_unsigned_fingerprints(sample), max_distance, SAMPLE_PER_SHARD)

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        endpoints = find_edges_within_radius(
            np.sort(_unsigned_fingerprints(shard)), max_distance
        ).view(np.int64)
        return pa.table({"high": endpoints.max(axis=0), "low": endpoints.min(axis=0)})

    shards = fingerprints.mapInArrow(
        partial(_assign_shards, tree), "shard long, fingerprint long"
    )
    return shards.groupBy("shard").applyInArrow(find_shard_edges, "high long, low long")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the XXH64 shingle hashes.

    A shingle is `shingle_words` consecutive words joined by spaces, with A-Z lowercased. Every occurrence
    of a shingle is counted, and a text with fewer words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        fingerprints = [
            simhash(text, shingle_words)
            for text in batch["text"].cast("binary").to_pylist()
        ]
        yield batch.select(ROW_KEY).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _assign_shards(
    tree: Node | int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shard_ids, shard_fingerprints = zip(*route(tree, _unsigned_fingerprints(batch)))
        row_shard_ids = np.repeat(
            shard_ids, [len(fingerprints) for fingerprints in shard_fingerprints]
        )
        yield pa.record_batch(
            {
                "shard": row_shard_ids,
                "fingerprint": np.concatenate(shard_fingerprints).view(np.int64),
            }
        )


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
