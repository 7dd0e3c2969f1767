"""Pack documents, in order, into training sequences that end at document or sentence boundaries.

Splitting the token stream every 2048 ids needs no padding but breaks a sentence each time; never
splitting a document needs a lot of padding. Dynamic programming finds the cuts that minimise total
padding plus cut penalties. Each shard of consecutive documents is solved in its own task, exactly
and in linear time, at the cost of one partially filled sequence per shard.
"""

from __future__ import annotations

from array import array
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.llm.batches import with_memory_release, prefix_sums
from bidyard.llm.tokens import (
    SHARD_BYTES,
    Document,
    Encoding,
    read_shards,
    build_token_shards,
)

# Matches a sentence-ending token, with or without an end-of-word marker.
SENTENCE_END = r"""[.!?]["')\]]*(</w>)?$"""

# Shards with more tokens than this are packed in chunks to bound task memory.
RUN_TOKENS = 4 << 20

# A sequence id is the shard id shifted left by this many bits, plus the sequence's index in the shard.
SEQUENCE_BITS = 32

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties expressed in padding tokens.

    Cuts at document boundaries have no penalty. A sentence is cut only if it exceeds the sequence length.
    """

    length: int = 2048
    between_sentences: int = 16
    within_sentence: int = 128


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token belongs to exactly one piece. A piece has `length` tokens, beginning at `start` in its
    document (of `doc_tokens` tokens) and at `offset` in its sequence. `ids` stores them as little-endian
    unsigned 32-bit integers. Sorting by `sequence_id` (not contiguous) and `offset` yields the documents
    in ascending `doc_id` order.

    Null or empty text yields only the end-of-document token; long text spans as many sequences as needed.
    Null ids sort first. All rows are packed, including duplicates, and rows with the same id are ordered
    by text hash. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    id_type = encoding.id_type()
    sentence_end_ids = encoding.ids_matching(SENTENCE_END)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_documents in read_shards(batches, id_type):
            next_sequence_id = shard_id << SEQUENCE_BITS
            for chunk in _chunk_documents(shard_documents):
                pieces = _pack_chunk(chunk, sentence_end_ids, config, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return build_token_shards(documents, encoding, id_type, shard_bytes).mapInArrow(
        with_memory_release(pack_partition), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with columns `sequence_id`, `n_tokens` and `ids`.

    Each sequence is padded to `length` unless its token count is a power of two.
    """
    piece_token_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            piece_token_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return sequences.withColumn("ids", F.concat("ids", padding))


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select minimum-cost cuts at most `length` apart from ascending `positions`, including both endpoints.

    Reaching position j from i costs `length - (positions[j] - positions[i]) + penalties[j]`. The best
    predecessor is therefore the reachable i that minimises `cost[i] + positions[i]`, which a monotonic
    queue keeps at its front. Ties are broken in favour of the later cut.
    """
    predecessors = array("q", [0]) * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + length + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _chunk_documents(documents: Iterable[Document]) -> Iterator[list[Document]]:
    chunk, n_tokens = [], 0
    for document in documents:
        chunk.append(document)
        n_tokens += len(document.ids)
        if n_tokens >= RUN_TOKENS:
            yield chunk
            chunk, n_tokens = [], 0
    if chunk:
        yield chunk


def _pack_chunk(
    chunk: list[Document],
    sentence_end_ids: list[int],
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids = np.concatenate([document.ids for document in chunk], dtype="<u4")
    doc_offsets = prefix_sums([len(document.ids) for document in chunk])
    positions, penalties = _find_candidate_cuts(
        np.isin(ids, sentence_end_ids), doc_offsets, config
    )
    cuts = np.array(find_optimal_cuts(positions.data, penalties.data, config.length))

    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer((piece_offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in chunk], pa.int64()
            ).take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _find_candidate_cuts(
    is_sentence_end: np.ndarray, doc_offsets: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed cut positions and their penalties."""
    forbidden = -1
    penalties = np.full(len(is_sentence_end) + 1, forbidden, np.int32)
    penalties[1:][is_sentence_end] = config.between_sentences
    penalties[doc_offsets] = 0
    positions = np.flatnonzero(penalties != forbidden)
    for gap_index in np.flatnonzero(np.diff(positions) > config.length):
        penalties[positions[gap_index] + 1 : positions[gap_index + 1]] = (
            config.within_sentence
        )
    positions = np.flatnonzero(penalties != forbidden)
    return positions, penalties[positions]
