"""Weak supervision: estimate labeling function accuracies from their agreement, without ground truth.

A labeling function votes 1 (yes), -1 (no) or 0 (abstain). Given the latent label, votes are conditionally
independent, and each is correct with its function's accuracy (Dawid and Skene 1979; Ratner et al., "Data
Programming", 2016). The likelihood depends only on the frequency of each vote pattern, so Spark
counts the patterns over all rows and expectation-maximisation runs on those counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Prior for each labeling function: a pseudo-count of votes and their accuracy.
PRIOR_VOTES, PRIOR_ACCURACY = 20, 0.8

# Clip accuracies above chance to prevent label switching, and below 1 so no single vote has infinite weight.
ACCURACY_RANGE = (0.55, 0.99)

MAX_STEPS, TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    """The accuracy of each labeling function and the positive class prior for each group of rows."""

    accuracies: np.ndarray
    shares: np.ndarray

    def posterior(self, votes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return logistic(
            log_odds(self.shares)[groups] + votes @ log_odds(self.accuracies)
        )


def vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    """Return -1 if `no` is true, else 1 if `yes` is true, else 0 (abstain)."""
    return F.when(F.lit(no), -1).when(F.lit(yes), 1).otherwise(0)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    groups: np.ndarray | None = None,
    group_count: int = 1,
) -> LabelModel:
    """Fit to the vote patterns in the rows of `votes`, weighted by `counts`. Empty input returns the priors."""
    groups = np.zeros(len(counts), int) if groups is None else groups
    model = LabelModel(
        np.full(votes.shape[1], PRIOR_ACCURACY), np.full(group_count, 0.5)
    )
    for _ in range(MAX_STEPS):
        expected_positives = counts * model.posterior(votes, groups)
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        accuracies = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        class_priors = (np.bincount(groups, expected_positives, group_count) + 1) / (
            np.bincount(groups, counts, group_count) + 2
        )
        prev_model = model
        model = LabelModel(accuracies.clip(*ACCURACY_RANGE), class_priors)
        if np.abs(np.concatenate(model) - np.concatenate(prev_model)).max() < TOLERANCE:
            break
    return model


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def logistic(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2
