from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from bidyard.functions.graph import connected_components
from bidyard.llm import queries
from bidyard.llm.near_dedup import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from bidyard.llm.vantage import build_tree, find_edges_within_radius, route
from bidyard.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    Document,
    ascii_lower,
    read_documents,
    make_documents_df,
    generate_text,
    expected_full_rows,
    split_words,
)
from tests.support.tables import assert_same_rows, get_query_plan


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(points: np.ndarray, radius: int) -> np.ndarray:
    """Label each point with the lowest index in its connected component."""
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= radius)
    labels = np.arange(len(points))
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    return labels


def compute_expected_rows(rows: list[Document]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    simhashes = [fingerprint(text) for _, text in rows]
    labels = brute_force_components(np.array(simhashes, np.uint64), 2)
    return [
        (row[0], f"{simhash:016x}", rows[label][0])
        for row, simhash, label in zip(rows, simhashes, labels)
    ]


def generate_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate chains of fingerprints up to three bits apart, plus a dense cluster with a third of all points."""
    rng = np.random.default_rng(seed)
    bit_flips = (np.uint64(1) << rng.integers(0, 64, (500, 4, 3), np.uint64)) * (
        rng.random((500, 4, 3)) < 0.75
    )
    cumulative_masks = np.bitwise_xor.accumulate(
        np.bitwise_xor.reduce(bit_flips, axis=2), axis=1
    )
    chains = rng.integers(0, 2**64, (500, 1), np.uint64) ^ cumulative_masks
    return np.union1d(chains, chains[0, 0] ^ rng.integers(0, 2**18, 1000, np.uint64))


def test_sample_matches_all_pairs_comparison(spark, sample):
    assert_same_rows(
        queries.near_duplicates(spark, sample),
        compute_expected_rows(read_documents(sample)),
    )


def test_groups_edge_case_rows_and_near_duplicates(spark, scattered):
    base_text = generate_text(20, 3000)
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, f"{base_text} {generate_text(doc_id, 4 * doc_id)}")
        for doc_id in range(12)
    ]
    actual = near_duplicate_groups(make_documents_df(spark, rows))
    expected = compute_expected_rows(rows)
    assert_same_rows(
        actual.select(
            "doc_id", F.format_string("%016x", "fingerprint"), "component_id"
        ),
        expected,
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 12])
def test_vp_tree_edges_match_brute_force_components(radius):
    points = generate_clustered_fingerprints(radius)
    representatives = points[brute_force_components(points, radius)]
    assert np.array_equal(
        find_edges_within_radius(points, radius),
        np.stack([points, representatives])[:, points != representatives],
    )


def test_sharding_preserves_connected_components(spark):
    points = np.sort(generate_clustered_fingerprints(5).view(np.int64))
    edges = build_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": points})), 2, shard_size=100
    )
    representatives = points[brute_force_components(points.view(np.uint64), 2)]
    expected = [
        pair
        for pair in zip(points.tolist(), representatives.tolist())
        if pair[0] != pair[1]
    ]
    assert_same_rows(connected_components(edges).where("node != component"), expected)


def test_dense_cluster_is_split_across_shards():
    points = generate_clustered_fingerprints(6)
    assert (
        max(len(shard) for _, shard in route(build_tree(points[::3], 2, 64), points))
        < 400
    )


def test_keeps_one_document_per_group(spark):
    dropped_rows = [
        (9002, ""),
        (9003, EDGE_CASE_DOCUMENTS[2][1]),
        (None, None),
        (2**63 - 1, generate_text(6, 70)),
    ]
    expected = set(EDGE_CASE_DOCUMENTS) - set(dropped_rows)
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        expected_full_rows(expected),
    )


def test_text_is_shuffled_only_once(spark, scattered):
    documents = materialize(make_documents_df(spark, EDGE_CASE_DOCUMENTS[:4]))
    shuffles = re.findall(
        r"\) Exchange\n(Input .*)", get_query_plan(drop_near_duplicates(documents))
    )
    assert sum(columns.count("#") > 1 for columns in shuffles) == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
