"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bidyard.filesystem import Location
from bidyard.session import is_local, run_concurrently

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="bidyard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/bidyard-{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving partitioning and the row order within each partition."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet once and read it back, so downstream queries scan only the data they need.

    The result is bound to `spark`, which defaults to the session of `rows`. Its files are deleted when
    the enclosing `scratch_scope` exits, or at application exit if there is none. `partition_by` is an
    optional column to partition the files by.
    """
    spark = spark or rows.sparkSession
    location = Location(spark, new_scratch_path(spark, "scratch"))
    rows.write.parquet(location.path, partitionBy=partition_by)
    scoped_locations = _scope.get()
    if scoped_locations is None:
        location.remove_at_exit()
    else:
        scoped_locations.append(location)
    return spark.read.schema(rows.schema).parquet(location.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run `materialize` concurrently on independent DataFrames."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files `materialize` wrote in the block, so long-running jobs do not accumulate them."""
    scoped_locations: list[Location] = []
    token = _scope.set(scoped_locations)
    try:
        yield
    finally:
        _scope.reset(token)
        for location in scoped_locations:
            location.remove()
