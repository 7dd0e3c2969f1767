"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs
O(log^2 n) iterations regardless of graph diameter. Each iteration is a few aggregations and joins, so
a node's neighbours never have to fit in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import join_aggregated
from bidyard.scratch import checkpoint

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
BATCHES_PER_CHUNK = 50

# Pickle `_contract_local_edges` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node ID reachable from it.

    `edges` must have bigint columns `high` and `low`, with `high` > `low`.
    """
    edges = edges.select("high", "low")
    while True:
        # Sort so that the contraction is deterministic across task retries.
        stars = edges.sortWithinPartitions("low", "high").mapInArrow(
            _contract_local_edges, "high long, low long"
        )
        edges = checkpoint(stars.distinct())
        if _has_converged(edges):
            break
        edges = _small_star(_large_star(edges))
    components = edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    )
    return components.distinct()


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Contract a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[parent[is_leaf]]])


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    new_edges = join_aggregated(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_aggregated(edges, _min_neighbours(edges), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("end").alias("first_end")
    )
    return node_stats.where((F.col("first_end") == 0) & (F.col("degree") > 1)).isEmpty()


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges within a partition into stars with the same connectivity, reducing the iteration count."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        high, low = compute_star_edges(
            np.stack([edges["high"].to_numpy(), edges["low"].to_numpy()])
        )
        yield pa.record_batch({"high": high, "low": low})
