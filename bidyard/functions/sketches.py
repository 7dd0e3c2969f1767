"""Fixed-size, mergeable sketches for computing estimates without rescanning the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers take at most 16 KB and give a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the distinct values of `column`."""
    return F.hll_sketch_agg(column, REGISTER_BITS)
