"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# By default, AQE skips skew join optimization if it requires an extra shuffle. When a single
# product or customer accounts for a large share of the rows, the shuffle costs less than the skew.
FORCE_SKEW_JOIN_CONFIG_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming and incremental jobs rebuild the same query plans for every batch. These three
    # settings reduce planning overhead and let all batches reuse the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For jobs that write the same data multiple times.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` override the defaults in `SESSION_SETTINGS`."""
    builder = SparkSession.builder.appName("bidyard")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def configure_session(spark: SparkSession) -> SparkSession:
    """Force skew join optimization unless the option is already set explicitly."""
    if spark.conf.get(FORCE_SKEW_JOIN_CONFIG_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_CONFIG_KEY, "true")
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` as defaults, without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so straggler tasks in one do not block the others."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
