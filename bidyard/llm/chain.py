"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al. 2001).

With two labels, the score of a label sequence reduces to an emission score for each token labelled 1 and a
`transition_weight` for each adjacent pair of such tokens. Multiple texts are concatenated and processed as
one chain, with no transition weight across text boundaries.
"""

from __future__ import annotations

from math import exp, isqrt
from typing import NamedTuple

import numpy as np

# Scores are clipped to this magnitude to prevent overflow.
MAX_SCORE = 40

# Bias added to every token's score. It is negative because positive labels are rare.
BASE_SCORE = -7.0

# Resilient backpropagation (Rprop): the initial and maximum step sizes, and the step multipliers
# applied when a weight's gradient keeps or flips its sign.
FIRST_STEP = 0.3
MAX_STEP = 1.0
SPEED_UP = 1.2
SLOW_DOWN = 0.5


class Marginals(NamedTuple):
    """Marginal probabilities that each token is labelled 1, and that both it and the next token are."""

    tokens: np.ndarray
    pairs: np.ndarray


def forward_backward(
    scores: np.ndarray, has_next: np.ndarray, transition_weight: float
) -> Marginals:
    """Compute exact marginals. `has_next` marks the tokens that are followed by another in the same text."""
    odds = np.exp(scores.clip(-MAX_SCORE, MAX_SCORE))
    transitions = np.where(has_next, exp(transition_weight), 1.0)
    forward = _compute_messages(odds, transitions) * odds
    backward = _compute_messages(odds[::-1], np.roll(transitions, 1)[::-1])[::-1]
    next_odds = np.roll(backward * odds, -1)
    token_odds = forward * backward
    pair_weights = transitions * forward * next_odds
    return Marginals(
        token_odds / (1 + token_odds),
        has_next * pair_weights / (1 + forward + next_odds + pair_weights),
    )


def train(
    features: list[np.ndarray],
    labels: np.ndarray,
    has_next: np.ndarray,
    num_features: int,
    l2: float,
    num_iters: int,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and transition weight by maximising the L2-regularised log-likelihood of `labels`.

    Each array in `features` holds one feature index per token. A token's score is `BASE_SCORE`
    plus the weights of its features.
    """
    positive_pairs = np.count_nonzero(labels & np.roll(labels, -1) & has_next)
    weights, step, prev_grad = (
        np.zeros(num_features + 1),
        np.full(num_features + 1, FIRST_STEP),
        np.zeros(num_features + 1),
    )
    for _ in range(num_iters):
        marginals = forward_backward(
            BASE_SCORE + sum(weights[ids] for ids in features), has_next, weights[-1]
        )
        errors = marginals.tokens - labels
        grad = l2 * weights + sum(
            np.bincount(ids, errors, num_features + 1) for ids in features
        )
        grad[-1] += marginals.pairs.sum() - positive_pairs
        grad_product = grad * prev_grad
        step = np.minimum(
            step
            * np.select([grad_product > 0, grad_product < 0], [SPEED_UP, SLOW_DOWN], 1),
            MAX_STEP,
        )
        prev_grad = np.where(grad_product < 0, 0, grad)
        weights -= step * np.sign(prev_grad)
    return weights[:-1], float(weights[-1])


def _compute_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each token's forward message, the factor by which preceding tokens multiply its odds of label 1.

    The recurrence is a product of 2 x 2 matrices. To vectorise it, the chain of n tokens is split into about
    sqrt(n) blocks. The matrix products are computed for all blocks at once, a short loop propagates the
    message from block to block, and the per-token messages are then computed for all blocks at once.
    """
    width = isqrt(len(odds)) + 1

    def to_blocks(values: np.ndarray) -> np.ndarray:
        return (
            np.pad(values, (0, width * width - len(values)), constant_values=1)
            .reshape(width, width)
            .T.copy()
        )

    emission_blocks = to_blocks(odds)
    pair_blocks = to_blocks(odds * transitions)
    state_0, state_1 = np.repeat(np.eye(2)[:, :, None], width, axis=2)
    for emission, pair_factor in zip(emission_blocks, pair_blocks):
        state_0, state_1 = state_0 + emission * state_1, state_0 + pair_factor * state_1
        scale = 1 / (state_0[0] + state_0[1])
        state_0 = state_0 * scale
        state_1 = state_1 * scale

    block_messages = [1.0]
    for a, b, c, d in zip(*state_0.tolist(), *state_1.tolist()):
        block_messages.append(
            (c + d * block_messages[-1]) / (a + b * block_messages[-1])
        )

    messages = np.empty_like(emission_blocks)
    message = np.array(block_messages[:-1])
    for step, (emission, pair_factor) in enumerate(zip(emission_blocks, pair_blocks)):
        messages[step] = message
        message = (1 + pair_factor * message) / (1 + emission * message)
    return messages.T.ravel()[: len(odds)]
