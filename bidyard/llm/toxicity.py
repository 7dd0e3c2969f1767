"""Toxic span detection and document scoring with a conditional random field (CRF).

The tagger is trained on a bounded sample of labelled documents, then applied to the full corpus in a
single pass without a shuffle. Token labels come from annotated spans or, when only document labels are
available, are inferred from the words that best separate toxic from clean documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidyard.llm import chain
from bidyard.llm.batches import (
    BATCH_BYTES,
    TokenizedTexts,
    split_batches_by_size,
    prefix_sums,
    segment_sums,
    split_words,
)
from bidyard.llm.corpus import select_texts
from bidyard.scratch import materialize

TOKEN = re.compile(r"[^\x20\x09-\x0D]+")

# Prefix lengths used as stems to group inflected forms. None keeps the full word.
STEM_LENGTHS = (None, 5, 6, 7)

# Each template is (stem length, offset from the current token). A stem length of 0 is the bias feature.
FEATURE_TEMPLATES = (
    (0, 0),
    *((stem_length, 0) for stem_length in STEM_LENGTHS),
    (None, -1),
    (None, 1),
)

# Score documents on only the top-k token probabilities, so length alone cannot inflate the score.
TOP_K_TOKENS = 3

# Features with an absolute weight below this threshold are pruned from the tagger.
MIN_WEIGHT = 0.02

# Assumed fraction of documents labelled clean despite a toxic word, or labelled toxic without one.
LABEL_NOISE = 0.05

# Defer terms scoring below this fraction of the top log-likelihood ratio, as stronger terms may explain them away.
LEADING_SHARE = 1 / 3

SPAN_LIST_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()})
)
SCORES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "spans": SPAN_LIST_TYPE}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits per class (toxic and clean) and optimizer hyperparameters."""

    max_documents: int = 2000
    max_characters: int = 2_000_000
    ridge: float = 0.02
    steps: int = 40


class Tagger(NamedTuple):
    """CRF parameters: word forms and weights per `FEATURE_TEMPLATES` entry, and the toxic-to-toxic transition weight."""

    forms: list[pa.Array]
    weights: list[np.ndarray]
    bond: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each token is toxic."""
        normalized = _normalize_words(words.vocabulary)
        scores = np.full(len(words.ids), chain.BASE_SCORE)
        for (stem_length, offset), known_forms, weights in zip(
            FEATURE_TEMPLATES, self.forms, self.weights
        ):
            form_ids = (
                pc.index_in(_stem_words(normalized, stem_length), known_forms)
                .fill_null(len(known_forms))
                .to_numpy()
            )
            scores += _gather_token_values(
                np.append(weights, 0)[form_ids], words, offset, 0
            )
        return chain.forward_backward(scores, _has_next_token(words), self.bond).tokens


def train_tagger(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger on document-level `labels` (`doc_id`, `toxic` as 0 or 1), using only text features.

    Identical texts are deduplicated and treated as toxic if any of their labels is toxic. Null IDs and
    labels are skipped. Full texts are sampled in hash order, up to the limits in `config`. A tagger
    trained without toxic examples detects no spans.
    """
    sample = labelled_sample(documents, labels, config)
    words = split_words(sample["text"].combine_chunks())
    return fit_tagger(words, label_tokens(words, sample["toxic"].to_numpy()), config)


def train_tagger_on_spans(
    documents: DataFrame, spans: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger on annotated toxic `spans` (`doc_id`, `start` and exclusive `end` in code points).

    Tokens that overlap a span are labelled toxic. A null or empty span means the document was reviewed
    and nothing was flagged. Spans may repeat, overlap, cover part of a token or extend past the text, and
    are merged across identical texts. Null IDs are skipped. Sampling is the same as in `train_tagger`.
    """
    texts = select_texts(documents)
    is_nonempty = F.col("end") > F.col("start")
    sample_keys = materialize(
        _select_sample(
            texts,
            spans.select("doc_id", is_nonempty.eqNullSafe(True).alias("toxic")),
            config,
        )
    )
    sampled_texts = texts.join(F.broadcast(sample_keys), "text_hash")
    toxic_spans = spans.where(is_nonempty).select(
        "doc_id", F.greatest("start", F.lit(0)).alias("start"), "end"
    )
    # Keep only the longest span per start offset, so the span count is bounded by the text length.
    valid_spans = (
        sampled_texts.drop("text")
        .join(toxic_spans, "doc_id")
        .where(is_nonempty & (F.col("start") < F.col("length")))
    )
    longest_spans = valid_spans.groupBy("text_hash", "start").agg(
        F.max("end").alias("end")
    )
    spans_by_text = longest_spans.groupBy("text_hash").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    sample = (
        sampled_texts.select("text_hash", "text")
        .distinct()
        .join(spans_by_text, "text_hash", "left")
        .toArrow()
        .sort_by("text")
    )
    token_labels = [
        label
        for row in sample.to_pylist()
        for label in _token_span_mask(row["text"], row["spans"] or [])
    ]
    return fit_tagger(
        split_words(sample["text"].combine_chunks()),
        np.array(token_labels, bool),
        config,
    )


def score_toxicity(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1 and the toxic `spans` for each row.

    The score is the probability that at least one of the `TOP_K_TOKENS` highest-scoring tokens is toxic.
    A span is a run of tokens with probability above 0.5, given as `start` and exclusive `end` in code
    points, along with its maximum token `probability`.

    Null or empty text scores 0, and long texts are not truncated. Rows with a null or duplicate `doc_id`
    are scored normally. Extra columns are ignored, and empty input produces empty output.
    """
    return (
        select_texts(documents)
        .select("doc_id", "text")
        .mapInArrow(partial(_score, tagger), from_arrow_schema(SCORES_SCHEMA))
    )


def fit_tagger(
    words: TokenizedTexts,
    token_labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Fit the CRF to boolean `token_labels`, where True means toxic."""
    normalized = _normalize_words(words.vocabulary)
    forms = [
        _stem_words(normalized, stem_length).dictionary_encode()
        for stem_length, _ in FEATURE_TEMPLATES
    ]
    # Each template has its own range of feature IDs. One extra padding ID represents positions outside the text.
    base_ids = prefix_sums([len(form.dictionary) for form in forms])
    features = [
        _gather_token_values(
            base_id + form.indices.to_numpy(), words, offset, base_ids[-1]
        )
        for (_, offset), form, base_id in zip(FEATURE_TEMPLATES, forms, base_ids)
    ]
    weights, transition_weight = chain.train(
        features,
        token_labels,
        _has_next_token(words),
        base_ids[-1] + 1,
        config.ridge,
        config.steps,
    )
    weights = [weights[start:end] for start, end in pairwise(base_ids)]
    keep_masks = [
        np.abs(template_weights) >= MIN_WEIGHT for template_weights in weights
    ]
    known_forms = [
        form.dictionary.filter(mask) for form, mask in zip(forms, keep_masks)
    ]
    return Tagger(
        known_forms,
        [template_weights[mask] for template_weights, mask in zip(weights, keep_masks)],
        transition_weight,
    )


def label_tokens(words: TokenizedTexts, doc_labels: np.ndarray) -> np.ndarray:
    """Infer token-level toxicity labels from document-level labels.

    A term (word or stem) is selected as toxic if its log-likelihood ratio (LLR) shows that it explains its
    documents' labels much better than chance. Toxic documents containing a selected term are then excluded,
    which lowers the base rate and makes rarer terms detectable. This repeats until no more terms qualify.
    """
    forms = [
        _stem_words(_normalize_words(words.vocabulary), stem_length).dictionary_encode()
        for stem_length in STEM_LENGTHS
    ]
    base_ids = prefix_sums([len(form.dictionary) for form in forms])
    token_terms = np.array(
        [
            base_id + form.indices.to_numpy()[words.ids]
            for base_id, form in zip(base_ids, forms)
        ]
    )
    token_to_doc = np.repeat(np.arange(len(doc_labels)), words.counts)
    doc_indices, term_ids = np.divmod(
        np.unique(token_to_doc * base_ids[-1] + token_terms), max(base_ids[-1], 1)
    )

    is_toxic_term = np.zeros(base_ids[-1], bool)
    active_docs = ~_near_duplicate_mask(words, token_to_doc)
    while True:
        toxic_counts, clean_counts = (
            np.bincount(
                term_ids[(active_docs & class_mask)[doc_indices]],
                minlength=base_ids[-1],
            )
            for class_mask in (doc_labels, ~doc_labels)
        )
        base_rate = max(
            (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2),
            LABEL_NOISE,
        )
        llr = toxic_counts * log((1 - LABEL_NOISE) / base_rate) + clean_counts * log(
            LABEL_NOISE / (1 - base_rate)
        )
        # Correct for multiple comparisons: testing more terms raises the highest LLR reached by chance.
        threshold = max(
            log(2 + np.count_nonzero(toxic_counts > 1)),
            LEADING_SHARE * llr.max(initial=0),
        )
        is_selected = (llr > threshold) & (toxic_counts > clean_counts + 1)
        if not is_selected.any():
            return is_toxic_term[token_terms].any(axis=0) & doc_labels[token_to_doc]
        is_toxic_term |= is_selected
        active_docs[doc_indices[is_selected[term_ids] & doc_labels[doc_indices]]] = (
            False
        )


def _near_duplicate_mask(words: TokenizedTexts, token_to_doc: np.ndarray) -> np.ndarray:
    """Flag documents whose word trigrams mostly occur in earlier documents, as they add no independent evidence."""
    ngram_ids = words.ids.astype(np.int64)
    for offset in (1, 2):
        ngram_keys = ngram_ids * len(words.vocabulary) + np.roll(words.ids, -offset)
        _, first_occurrence, ngram_ids = np.unique(
            ngram_keys, return_index=True, return_inverse=True
        )
    return (
        2
        * segment_sums(
            token_to_doc[first_occurrence[ngram_ids]] < token_to_doc, words.offsets
        )
        > words.counts
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect the training sample (`text`, `toxic`). Selection uses hashes and lengths to avoid shuffling text."""
    texts = select_texts(documents)
    sample = (
        texts.join(F.broadcast(_select_sample(texts, labels, config)), "text_hash")
        .select("text", "toxic")
        .distinct()
    )
    return sample.toArrow().sort_by("text")


def _select_sample(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return `text_hash`, `length` and `toxic` for up to `config.max_documents` texts per class."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    text_lengths = texts.select("doc_id", "text_hash", F.length("text").alias("length"))
    labelled = (
        text_lengths.join(valid_labels, "doc_id")
        .groupBy("text_hash", "length")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = materialize(labelled.where(F.col("length") <= config.max_characters))

    clean, toxic = (
        labelled.where(F.col("toxic") == label)
        .orderBy("text_hash")
        .limit(config.max_documents)
        for label in (False, True)
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("toxic").orderBy("text_hash")
    )
    return (
        clean.union(toxic)
        .withColumn("so_far", cumulative_length)
        .where(F.col("so_far") <= config.max_characters)
    )


def _token_span_mask(text: str, spans: list[list[int]]) -> list[bool]:
    char_mask = np.zeros(len(text), bool)
    for start, end in spans:
        char_mask[start:end] = True
    return [
        char_mask[token.start() : token.end()].any() for token in TOKEN.finditer(text)
    ]


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^[^\pL\pN]+|[^\pL\pN\pM]+$", ""
    )


def _stem_words(words: pa.Array, stem_length: int | None) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, stem_length)


def _gather_token_values(
    vocab_values: np.ndarray, words: TokenizedTexts, offset: int, fill_value: float
) -> np.ndarray:
    """Look up the value of the word at `offset` (-1, 0 or 1) from each token, using `fill_value` outside the text."""
    values = np.roll(vocab_values[words.ids], -offset)
    if offset:
        boundary_indices = words.offsets[1:] - 1 if offset > 0 else words.offsets[:-1]
        values[boundary_indices[words.counts > 0]] = fill_value
    return values


def _has_next_token(words: TokenizedTexts) -> np.ndarray:
    return _gather_token_values(np.ones(len(words.vocabulary), bool), words, 1, False)


def _score(
    tagger: Tagger, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, BATCH_BYTES // 2):
        words = split_words(batch["text"])
        scores, spans = [], []
        for text, marginals in zip(
            batch["text"], np.split(tagger.marginals(words), words.offsets[1:-1])
        ):
            top_probs = np.sort(marginals)[-TOP_K_TOKENS:]
            scores.append(1 - np.prod(1 - top_probs))
            spans.append(
                _extract_spans(text.as_py(), marginals)
                if top_probs.max(initial=0) > 0.5
                else []
            )
        yield pa.record_batch([batch["doc_id"], scores, spans], schema=SCORES_SCHEMA)


def _extract_spans(text: str, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    token_spans = [match.span() for match in TOKEN.finditer(text)]
    toxic_runs = np.flatnonzero(
        np.diff(marginals > 0.5, prepend=False, append=False)
    ).reshape(-1, 2)
    return [
        (token_spans[start][0], token_spans[end - 1][1], marginals[start:end].max())
        for start, end in toxic_runs
    ]
