"""PII detection with weak supervision, using only built-in Spark functions.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each (see
`pii_labelers`). The first pass counts vote patterns across the corpus. Expectation-maximisation
estimates each labeler's reliability from those counts, and the resulting soft labels train a logistic
regression span classifier. The second pass applies the classifier. Neither pass shuffles text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.llm.corpus import select_texts
from bidyard.llm.expressions import find_all, let
from bidyard.llm.label_model import fit_label_model, log_odds, logistic
from bidyard.llm.pii_labelers import PII_KINDS, labeler_votes, shape_features

# L2 regularisation strength; shrinks the classifier's weights towards those of the label model.
RIDGE = 1.0

NEWTON_STEPS = 30

# Class priors are clipped to this range so that heavy class imbalance within a PII kind
# cannot outweigh the evidence for an individual span.
CLASS_PRIOR_RANGE = (0.3, 0.7)


class SpanClassifier(NamedTuple):
    """Labeler reliabilities, logistic weights for the vote and shape features, and a bias per PII kind."""

    reliabilities: dict[str, float]
    weights: list[float]
    biases: dict[str, float]


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`: structs of `kind`, `start`, `end`, `certain` and `probability`.

    Valid email addresses, IPv4 addresses, card numbers and international phone numbers are marked
    `certain` and always reported. Other candidates are reported if the classifier (trained on `documents`
    by default) scores them above `min_probability`. Offsets are in code points and `end` is exclusive.
    Spans of different kinds may overlap; they are sorted by `start`, then by `PII_KINDS` order.

    Null or empty text has no spans, and long text is never truncated. Rows with a null or duplicate
    `doc_id` are scanned normally. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    classifier = classifier or train_span_classifier(documents)

    def score_span(kind: str, span: Column) -> Column:
        terms = F.zip_with(
            _build_feature_vector(kind, span),
            F.lit(classifier.weights),
            lambda value, weight: value * weight,
        )
        logit = F.aggregate(
            terms, F.lit(classifier.biases[kind]), lambda acc, term: acc + term
        )
        is_certain = (
            PII_KINDS[kind].valid(span["value"])
            if PII_KINDS[kind].certain
            else F.lit(False)
        )
        scored_span = F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            is_certain.alias("certain"),
            (1 / (1 + F.exp(-logit))).alias("probability"),
        )
        return F.struct(
            span["start"].alias("start"),
            F.lit(list(PII_KINDS).index(kind)).alias("rank"),
            scored_span.alias("span"),
        )

    sorted_spans = F.sort_array(_find_candidate_spans(F.col("text"), score_span))[
        "span"
    ]
    spans = F.filter(
        sorted_spans,
        lambda span: span["certain"] | (span["probability"] > min_probability),
    )
    return select_texts(documents).select("doc_id", spans.alias("spans"))


def train_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Train a classifier on all candidate spans, collecting only one row per distinct feature vector and kind."""

    def encode_span(kind: str, span: Column) -> Column:
        return F.array_append(
            _build_feature_vector(kind, span), list(PII_KINDS).index(kind)
        )

    patterns = select_texts(documents).select(
        F.explode(_find_candidate_spans(F.col("text"), encode_span)).alias("pattern")
    )
    rows = sorted(
        [*row.pattern, row["count"]]
        for row in patterns.groupBy("pattern").count().collect()
    )
    labeler_names = list(labeler_votes("email", F.col("span")))
    shape_columns = shape_features(F.col("span"))
    pattern_matrix = np.array(rows, np.int64).reshape(
        -1, len(labeler_names) + len(shape_columns) + 2
    )
    span_features = pattern_matrix[:, :-2]
    kind_ids = pattern_matrix[:, -2]
    counts = pattern_matrix[:, -1]

    votes = span_features[:, : len(labeler_names)]
    model = fit_label_model(votes, counts, kind_ids, len(PII_KINDS))
    model = model._replace(shares=model.shares.clip(*CLASS_PRIOR_RANGE))
    prior = np.concatenate(
        [
            log_odds(model.accuracies),
            np.zeros(len(shape_columns)),
            log_odds(model.shares),
        ]
    )
    features = np.hstack([span_features, np.eye(len(PII_KINDS))[kind_ids]])
    weights = _fit_logistic(
        features, model.posterior(votes, kind_ids), counts, prior
    ).tolist()
    return SpanClassifier(
        reliabilities=dict(zip(labeler_names, model.accuracies.tolist())),
        weights=weights[: -len(PII_KINDS)],
        biases=dict(zip(PII_KINDS, weights[-len(PII_KINDS) :])),
    )


def _find_candidate_spans(
    text: Column, transform_span: Callable[[str, Column], Column]
) -> Column:
    """Return a single array of `transform_span(kind, span)` results for the candidates of all PII kinds."""
    prefilters = sorted({kind.needs for kind in PII_KINDS.values()})

    def find_spans_of_kind(name: str, prefilter_matches: Column) -> Column:
        kind = PII_KINDS[name]
        matches = F.filter(
            find_all(text, kind.pattern), lambda span: kind.plausible(span["value"])
        )
        transformed = F.transform(matches, lambda span: transform_span(name, span))
        return F.when(
            prefilter_matches[prefilters.index(kind.needs)], transformed
        ).otherwise(F.array())

    return let(
        F.array(*map(text.rlike, prefilters)),
        lambda matched: F.concat(
            *(find_spans_of_kind(name, matched) for name in PII_KINDS)
        ),
    )


def _build_feature_vector(kind: str, span: Column) -> Column:
    shape_columns = (feature.cast("int") for feature in shape_features(span).values())
    return F.array(*labeler_votes(kind, span).values(), *shape_columns)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft `targets` by Newton's method, with an L2 penalty centred on `prior`."""
    weights = prior
    for _ in range(NEWTON_STEPS):
        predicted = logistic(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + RIDGE * (
            weights - prior
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + RIDGE * np.eye(len(prior))
        weights = weights - np.linalg.solve(hessian, gradient)
    return weights
