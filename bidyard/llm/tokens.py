"""Tokenize a corpus into shards of consecutive documents."""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidyard.llm.batches import split_batches_by_size, with_memory_release, split_words
from bidyard.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    range_partition_and_sort,
    select_texts,
)

SHARD_BYTES = 8 << 20

# The shard size is increased as needed to stay within this limit, which keeps shard metadata bounded.
MAX_SHARDS = 200_000

# A task clears its word-to-token-ID cache once it exceeds this many entries.
MAX_CACHED_WORDS = 500_000

# ASCII, Latin-1 and Latin Extended-A letters that remain alphabetic when lowercased. None are combining characters.
LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)

# Latin letters with optional trailing punctuation.
PLAIN_WORD = f"^[{LATIN_LETTERS}]+[.,;:!?#$%&*]*$"

# If per-word and full-text encoding agree on this text, the tokenizer is treated as case- and whitespace-insensitive.
PROBE_TEXT = " The QUICK fox, isn't it?!  Ünïcode é 3.14\n\nA.B.\tend; 日本語. (x)  "


class Encoding(NamedTuple):
    """A `tokenizers` JSON definition and the end-of-sequence (EOS) token ID appended to each document."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, tokenizer_dir: str | None = None
    ) -> Encoding:
        """Load a definition from `tokenizer_dir` (default `$TOKENIZER_DIR`). It ships to executors with their tasks."""
        return cls(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def id_type(self) -> np.dtype:
        """Return the little-endian token ID dtype: uint16 if all IDs fit, otherwise uint32."""
        return np.dtype(
            "<u2"
            if max(self.end_id, *self.tokenizer().get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def ids_matching(self, pattern: str) -> list[int]:
        return [
            token_id
            for token, token_id in self.tokenizer().get_vocab().items()
            if re.search(pattern, token)
        ]


class Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


class Encoder:
    """Encode texts as packed token ID bytes, without the EOS token.

    Tokenization time is dominated by normalizing, splitting and encoding repeated words. For case- and
    whitespace-insensitive tokenizers, each distinct word is encoded once and cached, and words with only
    Latin letters are passed directly to the tokenizer model. Other tokenizers use full-text encoding.
    """

    def __init__(self, encoding: Encoding, id_dtype: np.dtype):
        self._id_type = id_dtype
        self._cache: dict[str, bytes] = {}
        self._tokenizer = encoding.tokenizer()
        self._model = self._tokenizer.model
        self._spellings = dict(self._spell(LATIN_LETTERS))
        self._letters = frozenset(map(chr, self._spellings))
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [
                f"{PROBE_TEXT} {''.join(sorted(self._letters))} {added_tokens} {added_tokens.swapcase()}"
            ]
        )
        self.by_word = self._encode_by_word(probe) == self._encode_whole(probe)

    def encode(self, batch: pa.Array) -> pa.Array:
        return (
            self._encode_by_word(batch) if self.by_word else self._encode_whole(batch)
        )

    def _encode_whole(self, batch: pa.Array) -> pa.Array:
        return pa.array(map(self._encode_text, batch.to_pylist()), pa.binary())

    def _encode_by_word(self, batch: pa.Array) -> pa.Array:
        if len(self._cache) > MAX_CACHED_WORDS:
            self._cache.clear()
        words = split_words(batch)
        # Lowercase and split off trailing punctuation so "Word", "word" and "word," share a cache entry.
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words.vocabulary), "[.,;:!?#$%&*]+$", r" \0"
        )
        is_plain = pc.match_substring_regex(words.vocabulary, PLAIN_WORD)
        parts = split_words(pc.if_else(is_plain, normalized, words.vocabulary))
        unique_parts = parts.vocabulary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            [self._cache.get(part) or self._learn(part) for part in unique_parts],
            pa.binary(),
        )
        return words.concatenate(parts.concatenate(ids))

    def _learn(self, word: str) -> bytes:
        if self._letters.issuperset(word):
            ids = self._pack(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spellings))
                ]
            )
        else:
            ids = self._encode_text(word)
        self._cache[word] = ids
        return ids

    def _encode_text(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self._id_type).tobytes()

    def _spell(self, letters: str) -> Iterator[tuple[int, str]]:
        """Yield (code point, piece) for each letter that normalizes and pre-tokenizes to a single piece."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for letter in letters if pre_tokenizer is not None else "":
            pieces = pre_tokenizer.pre_tokenize_str(
                letter if normalizer is None else normalizer.normalize_str(letter)
            )
            if len(pieces) == 1:
                yield ord(letter), pieces[0][0]


def build_token_shards(
    documents: DataFrame, encoding: Encoding, id_dtype: np.dtype, shard_bytes: int
) -> DataFrame:
    """Tokenize rows and partition them into shards of about `shard_bytes` of text, for use with `read_shards`.

    Shards and their rows are ordered by `doc_id` (nulls first), then `text_hash`. Sharding is deterministic
    and independent of input partitioning, so reruns and task retries produce identical shards.
    """
    texts = select_texts(documents)
    boundaries = _compute_shard_boundaries(texts, shard_bytes)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        eos_bytes = np.array(encoding.end_id, id_dtype).tobytes()
        for batch in split_batches_by_size(batches):
            encoder = encoder or Encoder(encoding, id_dtype)
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"]), eos_bytes, b""
            )
            shard_ids = pa.array(
                [bisect_right(boundaries, key) - 1 for key in _sort_keys(batch)],
                pa.int32(),
            )
            yield batch.select(ROW_KEY).append_column("shard", shard_ids).append_column(
                "ids", ids
            )

    encoded = texts.mapInArrow(
        with_memory_release(encode_partition),
        f"{ROW_KEY_SCHEMA}, shard int, ids binary",
    )
    return encoded.repartitionById(
        max(len(boundaries), 1), "shard"
    ).sortWithinPartitions("shard", *ROW_KEY)


def read_shards(
    batches: Iterable[pa.RecordBatch], id_dtype: np.dtype
) -> Iterator[tuple[int, Iterator[Document]]]:
    """Yield (shard ID, document iterator) for each shard in a partition of the `build_token_shards` output."""
    rows = chain.from_iterable(
        zip(
            batch["shard"].to_pylist(),
            batch["doc_id"].to_pylist(),
            batch["ids"].to_pylist(),
        )
        for batch in batches
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        yield shard, (
            Document(doc_id, np.frombuffer(ids, id_dtype))
            for _, doc_id, ids in shard_rows
        )


def _compute_shard_boundaries(texts: DataFrame, shard_bytes: int) -> list[tuple]:
    """Return the first sort key of each shard, based on cumulative text size."""
    key_sizes = texts.groupBy(ROW_KEY).agg(
        F.sum(F.octet_length("text") + 1).alias("size")
    )
    partitioned = range_partition_and_sort(key_sizes, *ROW_KEY)
    partition_sizes = partitioned.groupBy("slice").agg(F.sum("size").alias("size"))
    shard_bytes = max(
        shard_bytes,
        ceil((partition_sizes.agg(F.sum("size")).first()[0] or 0) / MAX_SHARDS),
    )

    partition_offset = F.sum("size").over(Window.orderBy("slice")) - F.col("size")
    row_offset = F.sum("size").over(
        Window.partitionBy("slice").orderBy(ROW_KEY)
    ) - F.col("size")
    assignments = partitioned.join(
        F.broadcast(partition_sizes.select("slice", partition_offset.alias("before"))),
        "slice",
    )
    assignments = assignments.withColumn(
        "shard", F.floor((F.col("before") + row_offset) / shard_bytes)
    )
    boundaries = (
        assignments.groupBy("shard")
        .agg(F.min(F.struct(ROW_KEY)).alias("first"))
        .select("first.*")
    )
    return sorted(_sort_keys(boundaries.toArrow()))


def _sort_keys(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for doc_id, text_hash in zip(
        rows["doc_id"].to_pylist(), rows["text_hash"].to_pylist()
    ):
        yield doc_id is not None, doc_id or 0, text_hash
