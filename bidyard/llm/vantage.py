"""Vantage-point trees over 64-bit fingerprints using Hamming distance (Yianilos 1993).

Each node splits its points by distance from a vantage point. By the triangle inequality, that distance
differs by at most `radius` for any two points within `radius` of each other. Extending the inner branch
by `radius` past the boundary therefore guarantees that every such pair shares a branch, so no
cross-branch comparisons are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from bidyard.functions.graph import compute_star_edges

# Number of candidate vantage points per node, and the approximate sample size used to evaluate each.
CANDIDATES, TRIAL_POINTS = 8, 1024

# Below this node size, brute-force pairwise comparison is faster than splitting further.
MAX_LEAF_POINTS = 256

# Reject a split as ineffective if either branch retains more than this fraction of the points.
MAX_BRANCH_SHARE = 0.9

NUM_DISTANCES = 65


class Split(NamedTuple):
    """A split by distance from `vantage`: the inner branch is <= `inner_end` and the outer is > `boundary`."""

    vantage: np.uint64
    boundary: int
    inner_end: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(points ^ self.vantage)
        return points[distances <= self.inner_end], points[distances > self.boundary]


class Node(NamedTuple):
    """An internal node with a split and two subtrees. Leaves are represented by integer IDs."""

    split: Split
    children: tuple[Node | int, ...]


def build_tree(points: np.ndarray, radius: int, max_leaf_size: int) -> Node | int:
    """Build a tree over unsigned `points`. Leaves exceed `max_leaf_size` only if they cannot be split."""
    leaf_ids = count()

    def build_subtree(node_points: np.ndarray) -> Node | int:
        split = (
            _find_best_split(node_points, radius)
            if len(node_points) > max_leaf_size
            else None
        )
        return (
            Node(split, tuple(map(build_subtree, split.branches(node_points))))
            if split
            else next(leaf_ids)
        )

    return build_subtree(points)


def route(tree: Node | int, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Route `points` through the tree, yielding (leaf ID, assigned points) for each leaf reached."""
    if isinstance(tree, int):
        yield tree, points
        return
    for child, child_points in zip(tree.children, tree.split.branches(points)):
        if len(child_points):
            yield from route(child, child_points)


def find_edges_within_radius(points: np.ndarray, radius: int) -> np.ndarray:
    """Return a (2, n) edge array with the same connected components as all pairs of distinct `points` within `radius`.

    The result has fewer edges than points, regardless of how many pairs match.
    """
    split = _find_best_split(points, radius) if len(points) > MAX_LEAF_POINTS else None
    edges = [np.empty((2, 0), np.uint64)]
    if split:
        edges += [
            find_edges_within_radius(branch, radius)
            for branch in split.branches(points)
        ]
    else:
        for start in range(0, len(points), MAX_LEAF_POINTS):
            block = points[start : start + MAX_LEAF_POINTS]
            candidates = points[start:]
            match_indices = np.flatnonzero(
                np.bitwise_count(block[:, None] ^ candidates) <= radius
            )
            left, right = np.divmod(match_indices, len(candidates))
            edges.append(np.stack([block[left], candidates[right]])[:, left < right])
    return compute_star_edges(np.concatenate(edges, axis=1))


def _find_best_split(points: np.ndarray, radius: int) -> Split | None:
    """Search sampled vantage points and all boundaries for the split that minimizes the larger branch."""
    sample = points[:: 1 + len(points) // TRIAL_POINTS]
    candidates = sample[:: 1 + len(sample) // CANDIDATES]
    histograms = [
        np.bincount(row, minlength=NUM_DISTANCES + radius)
        for row in np.bitwise_count(candidates[:, None] ^ sample)
    ]
    cumulative_counts = np.cumsum(histograms, axis=1)
    max_branch_sizes = np.maximum(
        cumulative_counts[:, radius:],
        len(sample) - cumulative_counts[:, :NUM_DISTANCES],
    )
    best_idx, boundary = divmod(int(max_branch_sizes.argmin()), NUM_DISTANCES)
    if max_branch_sizes[best_idx, boundary] > MAX_BRANCH_SHARE * len(sample):
        return None
    return Split(candidates[best_idx], boundary, boundary + radius)
