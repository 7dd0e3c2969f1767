"""Quality filtering with weak supervision.

Heuristic rules vote for or against a document, or abstain. Their accuracies are estimated from the
whole corpus, and a document is kept if it is more likely good than bad. Unlike requiring every rule
to pass, this retains documents that fail just one, such as numeric tables or unsupported languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.llm.batches import (
    TokenizedTexts,
    split_batches_by_size,
    with_memory_release,
    segment_sums,
    split_words,
)
from bidyard.llm.corpus import ROW_KEY_SCHEMA, drop_rows, select_texts
from bidyard.llm.label_model import LabelModel, fit_label_model, log_odds, vote
from bidyard.scratch import materialize

# Hard thresholds on word count and percentage of repeated words, applied regardless of the rule votes.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by at this are from
    der die das und den des von zu mit sich auf für ist nicht ein eine
    le la les de du et un une est en dans qui que pour sur
    el los las y del se por con para no una su
""".split()

# Each metric counts the words that match its pattern.
WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_bare_words": r"^[\pL\pM]+$",
    "n_upper_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "n_sentence_ends": r"""[\pL\pM\pN][.!?]["')]?$""",
    "n_noisy_words": r"[!?#*$%&|<>]{2}",
}

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stop_words",
    *WORD_PATTERNS,
)


def default_rules() -> dict[str, Column]:
    """Return vote expressions over the `compute_text_metrics` columns. Rules abstain on inconclusive values."""

    def per_word(name: str) -> Column:
        return F.try_divide(name, "n_words")

    return {
        "word_length": vote(no=~per_word("word_chars").between(2.5, 14)),
        "symbols": vote(no=per_word("n_symbols") > 0.1),
        "noise": vote(no=per_word("n_noisy_words") > 0.1),
        "shouting": vote(no=per_word("n_upper_words") > 0.3),
        "letters": vote(no=per_word("n_letter_words") < 0.75),
        "repeated_lines": vote(no=F.try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(
            yes=per_word("n_repeat_words") < 0.1, no=per_word("n_repeat_words") > 0.3
        ),
        "bare_words": vote(
            yes=per_word("n_bare_words") > 0.65, no=per_word("n_bare_words") < 0.55
        ),
        "stop_words": vote(
            yes=per_word("n_stop_words") > 0.15, no=per_word("n_stop_words") < 0.06
        ),
        "sentences": vote(
            yes=per_word("n_sentence_ends").between(0.02, 0.3),
            no=F.col("n_sentence_ends") == 0,
        ),
    }


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's text metrics, rule `votes`, `base_failed` flag, posterior `quality` and `kept` flag.

    `kept` is true if the row passes the hard thresholds (see `MIN_WORDS`) and `quality` is at least
    `min_probability`. Null or empty text has no words and fails. Long text is never truncated.
    Rows with a null or duplicate `doc_id` are scored normally and independently. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    rules = rules or default_rules()
    votes = F.struct(*(rule.alias(name) for name, rule in rules.items()))
    votes_df = materialize(compute_text_metrics(documents)).withColumn("votes", votes)
    model = fit_rules(votes_df)
    vote_log_odds = sum(
        F.col("votes")[name] * weight
        for name, weight in zip(rules, log_odds(model.accuracies).tolist())
    )
    quality = 1 / (1 + F.exp(-vote_log_odds - log_odds(model.shares).item()))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return votes_df.withColumns(
        {
            "base_failed": base_failed,
            "quality": quality,
            "kept": ~base_failed & (quality >= min_probability),
        }
    )


def filter_quality(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all input columns unchanged."""
    return drop_rows(
        documents,
        score_quality(documents, rules, min_probability).where(~F.col("kept")),
    )


def fit_rules(votes_df: DataFrame) -> LabelModel:
    """Estimate rule accuracies from the `votes` struct, collecting at most 3 ** n_rules vote patterns."""
    pattern_counts = votes_df.groupBy("votes").count().select("votes.*", "count")
    pattern_matrix = np.array(sorted(pattern_counts.collect()), float).reshape(
        -1, len(pattern_counts.columns)
    )
    return fit_label_model(pattern_matrix[:, :-1], pattern_matrix[:, -1])


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and `METRIC_COLUMNS` for each row. Words are split on ASCII whitespace.

    `word_chars` counts code points in words and `n_symbols` counts the characters `#*$%&|<>`. `n_lines`
    counts non-blank lines and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words`
    counts words covered by a trigram that occurs more than once in the text.
    """
    schema = ", ".join([ROW_KEY_SCHEMA, *(f"{name} long" for name in METRIC_COLUMNS)])
    return select_texts(documents).mapInArrow(
        with_memory_release(_compute_batch_metrics), schema
    )


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        vocabulary = words.vocabulary
        lines_per_doc = [
            list(filter(bytes.strip, text.split(b"\n")))
            for text in batch["text"].cast("binary").to_pylist()
        ]
        metrics = {
            "n_words": words.counts,
            "word_chars": words.total(pc.utf8_length(vocabulary)),
            "n_symbols": words.total(
                pc.count_substring_regex(vocabulary, "[#*$%&|<>]")
            ),
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": [len(lines) for lines in lines_per_doc],
            "n_stop_words": words.total(
                pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS))
            ),
        }
        for name, pattern in WORD_PATTERNS.items():
            metrics[name] = words.total(pc.match_substring_regex(vocabulary, pattern))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **metrics}
        )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    # Factorize the n-gram prefixes after each word to keep the keys collision-free and within 64 bits.
    ngram_ids = doc_indices[starts]
    for offset in range(3):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.offsets)
