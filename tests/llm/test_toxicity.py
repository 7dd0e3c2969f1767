from __future__ import annotations

from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidyard.llm import queries
from bidyard.llm.chain import forward_backward
from bidyard.llm.corpus import read_table
from bidyard.llm.toxicity import (
    TrainingConfig,
    labelled_sample,
    score_toxicity,
    train_tagger,
    train_tagger_on_spans,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    make_arrow_table,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows

# Synthetic insults.
INSULTS = ["grobnitz", "flurgle", "snarfwit dolt"]


def make_labelled_corpus() -> tuple[list, list]:
    rng, rows = Random(1), []
    for doc_id in range(300):
        insult = rng.choice(INSULTS) if doc_id % 4 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, 20)} {insult} {generate_text(2000 + doc_id, 20)}",
            )
        )
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_spans_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, start int, end int")
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rows, labels = make_labelled_corpus()
    edge_case_labels = [
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9008, None),
        (9009, 0),
        (9009, 0),
    ]
    return train_tagger(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        make_labels_df(spark, labels + edge_case_labels),
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-12, 12), st.booleans()), min_size=1, max_size=10),
    st.floats(-6, 6),
)
def test_marginals_match_brute_force_enumeration(tokens, transition_weight):
    scores, has_next = map(np.array, zip(*tokens))
    has_next[-1] = False
    tags = np.array(list(product((0, 1), repeat=len(tokens))))
    pairs = tags * np.roll(tags, -1, axis=1) * has_next
    weights = np.exp(tags @ scores + transition_weight * pairs.sum(axis=1))
    marginals = forward_backward(scores, has_next, transition_weight)
    assert marginals.tokens == pytest.approx(weights @ tags / weights.sum())
    assert marginals.pairs == pytest.approx(weights @ pairs / weights.sum())


def test_long_chain_with_extreme_scores_is_numerically_stable():
    scores = np.repeat([500.0, -500.0], 200_000)
    assert np.allclose(
        forward_backward(scores, np.arange(400_000) < 399_999, 8).tokens,
        scores > 0,
        atol=1e-9,
    )


def test_span_offsets_are_in_code_points(spark, tagger):
    texts = [
        "😀 é, you «Grobnitz»! Fine.",
        f"{generate_text(1, 20_000)}\nsnarfwit  dolt",
        generate_text(2, 20_000),
    ]
    results = {
        row.doc_id: row
        for row in score_toxicity(
            make_documents_df(spark, enumerate(texts)), tagger
        ).collect()
    }
    spans = [
        [text[span.start : span.end] for span in results[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]
    assert spans == [["«Grobnitz»!"], ["snarfwit  dolt"], []]
    assert (
        min(results[0].score, results[1].score) > 0.9
        and results[2].score < 0.1
        and tagger.bond > 0
    )


def test_learns_context_dependent_toxicity_from_span_annotations(spark):
    rows = []
    spans = [
        (None, 0, 5),
        (9001, 0, 5),
        (9002, -3, -1),
        (9004, 7, 9),
        (9008, 4, 4),
        (9009, None, 3),
    ]
    for doc_id in range(200):
        prefix = f"😀 {generate_text(doc_id + 1000, 15)} "
        is_toxic = doc_id % 2
        rows.append(
            (
                doc_id,
                f"{prefix}{'you turnip' if is_toxic else 'boiled turnip'} {generate_text(doc_id + 2000, 15)}",
            )
        )
        annotations = (
            [(len(prefix), len(prefix) + 6), (len(prefix), len(prefix) + 2)]
            if is_toxic
            else [(None, None)]
        )
        spans += [(doc_id, *offsets) for offsets in annotations]
    tagger = train_tagger_on_spans(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        make_spans_df(spark, spans),
    )
    texts = ["Go away you turnip at once", "Serve the boiled turnip at once"]
    insult, recipe = sorted(
        score_toxicity(make_documents_df(spark, enumerate(texts)), tagger).collect()
    )
    assert [texts[0][span.start : span.end] for span in insult.spans] == ["you turnip"]
    assert insult.score > 0.9 and recipe.score < 0.1 and not recipe.spans


def test_tagger_trained_without_spans_predicts_non_toxic(spark):
    documents_df = make_documents_df(spark, [(1, "grobnitz")])
    assert (
        score_toxicity(
            documents_df, train_tagger_on_spans(documents_df, make_spans_df(spark, []))
        )
        .first()
        .score
        < 0.1
    )


def test_edge_case_rows_are_scored_independently(spark, tagger, scattered):
    scored_rows = score_toxicity(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), tagger
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score < 0.1 and not row.spans for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)} == {0}


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and row.toxic == label
                ]
            )
            > 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    for flip in (0, 1):
        (tmp_path / str(flip)).mkdir()
        toxic_labels = [
            label ^ (flip and crc32(str(doc_id).encode()) % 5 == 0)
            for doc_id, label in labels
        ]
        pq.write_table(make_arrow_table(rows), tmp_path / f"{flip}/documents.parquet")
        pq.write_table(
            pa.table({"doc_id": range(len(rows)), "toxic": toxic_labels}),
            tmp_path / f"{flip}/labels.parquet",
        )
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, f"{tmp_path}/{flip}").drop("spans")
            for flip in (0, 1)
        )
    )


def test_training_sample_respects_size_limits(spark):
    rows = [(doc_id, f"{doc_id:010d}") for doc_id in range(100)] + [(100, "x" * 1000)]
    documents_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(101)])
    assert (
        len(
            labelled_sample(
                documents_df,
                labels_df,
                TrainingConfig(max_documents=7, max_characters=999),
            )
        )
        == 14
    )
    assert (
        len(labelled_sample(documents_df, labels_df, TrainingConfig(max_characters=35)))
        == 6
    )


def test_tagger_trained_without_examples_predicts_non_toxic(spark):
    untrained_tagger = train_tagger(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        score_toxicity(make_documents_df(spark, []), untrained_tagger).collect() == []
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "grobnitz")]), untrained_tagger)
        .first()
        .score
        < 0.1
    )
