from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidyard.llm import queries
from bidyard.llm.corpus import read_table
from bidyard.llm.label_model import fit_label_model, vote
from bidyard.llm.quality import filter_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_documents,
    make_documents_df,
    generate_text,
    expected_full_rows,
    split_words,
)
from tests.support.tables import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, sample):
    expected = [compute_base_metrics(*row) for row in read_documents(sample)]
    assert_same_rows(
        queries.quality_verdicts(spark, sample).select(BASE_COLUMNS), expected
    )


def test_edge_case_and_boundary_rows_are_measured_independently(spark, scattered):
    distinct_words = [f"w{index}" for index in range(60)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, " ".join(distinct_words[:49])),
        (2, " ".join(distinct_words[:50])),
        (3, " ".join(distinct_words[:30] + ["a"] * 30)),
        (4, " ".join(distinct_words[:30] + ["a"] * 31)),
        (5, "a b c"),
        (6, "a b c"),
        (7, "x <y>\n\n\nx <y>\nx <y> \n \n \nx <y>"),
    ]
    assert_same_rows(
        score_quality(make_documents_df(spark, rows)).select(BASE_COLUMNS),
        [compute_base_metrics(*row) for row in rows],
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.6)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.shares == pytest.approx([0.7], abs=0.015)


def test_predictions_match_unseen_ground_truth_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    scored_rows = (
        queries.quality_verdicts(spark, data_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    for label in (True, False):
        assert (
            np.mean([row.kept == label for row in scored_rows if row.good == label])
            > 0.97
        )


def test_filter_tolerates_one_failed_rule_but_drops_corrupted_text(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 140)]
    currency_row = (1, generate_text(7, 200) + " US$" * 30)
    # Synthetic corrupted text.
    corrupted_rows = [
        (2, "### ".join(split_words(generate_text(8, 200)))),
        (3, "!! ".join(split_words(generate_text(9, 200).upper()))),
    ]
    documents_df = make_documents_df(
        spark, [*clean_rows, currency_row, *corrupted_rows, *EDGE_CASE_DOCUMENTS]
    )
    assert score_quality(documents_df).where("doc_id = 1").first().votes.symbols == -1
    valid_edge_case_rows = [
        row for row in EDGE_CASE_DOCUMENTS if len(split_words(row[1])) >= 50
    ]
    assert_same_rows(
        filter_quality(documents_df),
        expected_full_rows([*clean_rows, currency_row, *valid_edge_case_rows]),
    )


def test_filter_accepts_custom_rules(spark):
    rules = {"long": vote(yes=F.col("n_words") > 100, no=F.col("n_words") <= 100)}
    rows = [(1, generate_text(1, 60)), (2, generate_text(2, 160))]
    assert_same_rows(
        filter_quality(make_documents_df(spark, rows), rules),
        expected_full_rows(rows[1:]),
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_documents_df(spark, [])).collect() == []
