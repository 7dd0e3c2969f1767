"""Scan text for exposed credentials.

Three fixed patterns match assignments, access keys and long hexadecimal strings. Passwords have no fixed
format, so they are detected by context instead. Context matches are often placeholders or ordinary
words, so the estimated guessing cost (see `guessing`) is used to filter out false positives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidyard.llm.batches import split_batches_by_size, split_words
from bidyard.llm.corpus import select_texts
from bidyard.llm.guessing import WORD_LENGTHS, estimate_guesses, rank_words
from bidyard.scratch import materialize

ASSIGNMENT = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED_LENGTH = 8
KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

# Span kinds in tie-breaking order. Only `password` spans are filtered by guessing cost.
KINDS = ("assign", "access", "hex", "password")

_NAME = "password|passwd|passphrase|passcode|passwort|pwd|secret|token|api[_-]?key|access[_-]?key"
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.]))"""
CREDENTIAL_CONTEXT = re.compile(
    rf"""(?:(?:{_NAME})["']? *+(?::=|=>|[:=])|pass(?:word|phrase) (?:is|was):? |--password |bearer ) *+{_VALUE}"""
    r"|://[^\s:/@]++:([^\s/@]++)@",
    re.IGNORECASE | re.ASCII,
)

# Matches non-literal values: variables, template placeholders and function calls.
VARIABLE_REFERENCE = re.compile(r"\$[A-Z_]+|%\w+%|(?:[<{]|[$%][{(]|[A-Za-z_.]+[(\[]).*")

# Every match of the credential patterns above contains a match of this prefilter, which Arrow runs much faster.
PREFILTER_PATTERN = f"(?i:{_NAME}|bearer )|://|AKIA|[0-9a-f]{{32}}"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    guess_bits: float | None = None
    patterns: list[str] | None = None


SPAN_FIELD_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.list_(pa.string()),
)
SPAN_LIST_TYPE = pa.list_(pa.struct(zip(Span._fields, SPAN_FIELD_TYPES)))


def scan_secrets(
    documents: DataFrame, words: Iterable[str] | None = None, min_bits: float = 16
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` that `find_secrets` detects in its text.

    `words` is the attacker's dictionary, most likely first, and defaults to the corpus's `frequent_words`.
    Null or empty text has no spans, and long texts and values are never truncated. Rows with a null or
    duplicate `doc_id` are scanned normally. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    ranks = rank_words(frequent_words(documents) if words is None else words)
    schema = from_arrow_schema(
        pa.schema({"doc_id": pa.int64(), "spans": SPAN_LIST_TYPE})
    )
    return (
        select_texts(documents)
        .select("doc_id", "text")
        .mapInArrow(partial(_scan, ranks, min_bits), schema)
    )


def frequent_words(documents: DataFrame, top_k: int = 30_000) -> list[str]:
    """Return the `top_k` most frequent lowercased words in the corpus, breaking ties alphabetically."""
    partial_counts = (
        select_texts(documents)
        .select("text")
        .mapInArrow(_count_words, "word string, count long")
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    )
    # A limit alone would collect `top_k` words from every partition, so compute the frequency cutoff
    # first. A corpus of n words has at most sqrt(2n) distinct frequencies.
    histogram = word_counts.groupBy("uses").count()
    cumulative_counts = histogram.withColumn(
        "words", F.sum("count").over(Window.orderBy(F.desc("uses")))
    )
    min_frequency = (
        cumulative_counts.where(F.col("words") >= top_k).agg(F.max("uses")).first()[0]
        or 0
    )
    top_words = (
        word_counts.where(F.col("uses") >= min_frequency)
        .orderBy(F.desc("uses"), "word")
        .limit(top_k)
    )
    return [row.word for row in top_words.collect()]


def find_secrets(text: str, ranks: Mapping[str, int], min_bits: float) -> list[Span]:
    """Return the credential spans in `text`, sorted by `start`, then by `KINDS` order.

    Offsets are in code points and `end` is exclusive. An `assign` span covers the name and the value.
    A `password` span is a value matched by `CREDENTIAL_CONTEXT` that has a guessing cost of at least
    `min_bits` and is not an `assign` value, a variable reference or a single dictionary word. Both kinds
    include the guessing cost and the `patterns` of the minimum-cost segmentation.
    """

    def score_span(kind: str, offsets: tuple[int, int], value: str) -> Span:
        bits, segments = estimate_guesses(value, ranks)
        return Span(kind, *offsets, bits, [segment.pattern for segment in segments])

    spans = [
        Span(kind, *match.span())
        for kind, pattern in KEY_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    assignments = {
        match.span(1): match
        for match in ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_LENGTH
    }
    spans += [
        score_span("assign", match.span(), match[1]) for match in assignments.values()
    ]
    for match in CREDENTIAL_CONTEXT.finditer(text):
        value_offsets, value = match.span(match.lastindex), match[match.lastindex]
        if value_offsets not in assignments and not VARIABLE_REFERENCE.fullmatch(value):
            span = score_span("password", value_offsets, value)
            if span.guess_bits >= min_bits and span.patterns != ["word"]:
                spans.append(span)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _scan(
    ranks: Mapping[str, int], min_bits: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        candidate_texts = pc.if_else(
            pc.match_substring_regex(batch["text"], PREFILTER_PATTERN),
            batch["text"],
            "",
        )
        spans = [
            find_secrets(text, ranks, min_bits) if text else []
            for text in candidate_texts.to_pylist()
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, SPAN_LIST_TYPE)}
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        normalised = pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, ".,;:!?"))
        counts = pa.record_batch(
            {
                "word": normalised,
                "count": np.bincount(words.ids, minlength=len(normalised)),
            }
        )
        yield counts.filter(
            pc.and_(
                pc.utf8_is_alpha(normalised),
                np.isin(pc.utf8_length(normalised), WORD_LENGTHS),
            )
        )
