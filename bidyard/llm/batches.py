"""Executor-side text processing on Arrow batches of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Per-word arrays use about twenty times as much memory.
BATCH_BYTES = 4 << 20

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`.

    The encoding allows per-word values to be computed once per distinct word.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one number per vocabulary entry."""
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.ids], self.offsets
        )

    def concatenate(self, vocab_values: pa.Array) -> pa.Array:
        """Concatenate the values of each text's words in order, given one byte string per vocabulary entry."""
        parts = pa.LargeListArray.from_arrays(self.offsets, vocab_values.take(self.ids))
        return pc.binary_join(parts, pa.scalar(b"", vocab_values.type))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize `texts` on ASCII whitespace. The array must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    flat_tokens = tokens.flatten()
    mask = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.filter(mask).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        prefix_sums(mask)[tokens.offsets.to_numpy()],
    )


def prefix_sums(values: np.ndarray | list[int]) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the total."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(prefix_sums(values)[offsets])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `text` size of each exceeds `max_bytes` by less than one row."""
    for batch in batches:
        chunk_ids = (
            prefix_sums(pc.binary_length(batch["text"]).to_numpy())[:-1] // max_bytes
        )
        chunk_starts = np.unique(chunk_ids, return_index=True)[1]
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def with_memory_release(map_fn: ArrowMapFunction) -> ArrowMapFunction:
    """Wrap `map_fn` to release unused memory when it finishes.

    Spark reuses Python workers, which would otherwise stay at peak memory usage while idle.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map_fn(batches)
        gc.collect(1)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper
