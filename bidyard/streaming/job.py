"""Base class for streaming jobs, providing exactly-once output and backfill from an archive."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidyard.errors import JobError
from bidyard.filesystem import Location, literal_path
from bidyard.scratch import materialize, scratch_scope
from bidyard.session import is_local, preferring
from bidyard.sources.schemas import SCHEMAS
from bidyard.sources.store import Release, TableStore
from bidyard.streaming.backfill import Backfill

STREAM_SETTINGS = {
    # State grows with traffic, so keep it off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for the watermark to advance, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

PROGRESS_CHECK_SECONDS = 60

# The only column of a micro-batch that contains source file paths instead of data rows.
SOURCE_FILE = "_source_file"

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as one `TableStore` release.

    Each release records its batch ID, making writes idempotent: if the job fails after publishing but
    before Spark commits the batch, the retried batch is skipped, so no data is lost or duplicated. The
    checkpoint is kept in the store's directory, so each streaming job needs its own store.
    """

    source: ClassVar[str] = "auction_calls"
    arrival_column: ClassVar[str] = "logged_at"
    output_mode: ClassVar[str] = "append"

    def __init__(self, store: TableStore):
        owner = store.mark("stream_job", type(self).__name__)
        if owner != type(self).__name__:
            raise JobError(
                f"{store.root} belongs to the stream {owner}. Give each stream its own output folder."
            )
        self.store = store
        # Arrival time of the final row, if known in advance.
        self.last_arrival: datetime | None = None

    @property
    def last_batch(self) -> int:
        """The ID of the last published batch, or -1 if there is none."""
        return self.store.mark("stream_batch", -1)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, with state managed by Spark."""
        return stream

    @abstractmethod
    def release(self, batch: DataFrame) -> Release:
        """Build the changes to publish for one micro-batch of the transformed stream."""

    def finish(self) -> None:
        """Hook called at the end of the input so subclasses can flush buffered rows."""

    def read(self, input_dir: str) -> DataFrame:
        """Read the Parquet files arriving under `input_dir` as a stream with the declared schema."""
        return self.store.spark.readStream.schema(SCHEMAS[self.source]).parquet(
            input_dir, recursiveFileLookup=True
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with `trigger_interval` (e.g. '1 minute'), or with an `availableNow` trigger if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream)
            .writeStream.foreachBatch(self.apply_batch)
            .trigger(**trigger)
        )
        with preferring(stream.sparkSession, _get_stream_settings(stream.sparkSession)):
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=f"{self.store.root}/_stream",
            )

    def run(self, input_dir: str, trigger_interval: str | None = None) -> None:
        """Start the query on `input_dir` and await termination, logging how many rows the watermark drops."""
        stream = self.read(input_dir)
        if self.transform(stream) is stream:
            # Without a transform, each batch consists of whole files that can be read in place instead of copied.
            first_rows = stream.where(F.col("_metadata.row_index") == 0)
            stream = first_rows.select(F.col("_metadata.file_path").alias(SOURCE_FILE))
        query = self.start(stream, trigger_interval)
        last_reported_batch = -1
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(PROGRESS_CHECK_SECONDS)
            for progress in query.recentProgress:
                num_dropped = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if num_dropped and progress.batchId > last_reported_batch:
                    last_reported_batch = progress.batchId
                    log.warning(
                        "Batch %d: %d rows came behind the watermark and were dropped",
                        last_reported_batch,
                        num_dropped,
                    )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Even a retried batch must be evaluated so that Spark updates its state store.
            materialized_batch = self._land(batch)
            if batch_id > self.last_batch and (
                batch_id == 0 or not materialized_batch.isEmpty()
            ):
                release = self.release(materialized_batch)
                progress = {"stream_job": type(self).__name__, "stream_batch": batch_id}
                self.store.publish(
                    *release._replace(marks={**release.marks, **progress})
                )

    def backfill(
        self,
        archive_df: DataFrame,
        min_partitions: int,
        rows_per_partition: int,
        is_final: bool,
    ) -> None:
        """Stream the archived rows that earlier runs have not processed, in arrival order.

        Rows are split into at least `min_partitions` partitions of up to roughly `rows_per_partition` rows,
        and the query is restarted for each. `is_final` indicates that no more input will follow.
        """
        backfill = Backfill(
            Location(self.store.spark, f"{self.store.root}/_backfill"),
            archive_df,
            self.arrival_column,
        )
        self.last_arrival = backfill.last_arrival if is_final else None
        if backfill.inbox.exists():
            # An earlier run may have stopped between delivering a partition and processing it.
            self.run(backfill.inbox.path)
        for _ in backfill.deliver(min_partitions, rows_per_partition):
            self.run(backfill.inbox.path)

    def _land(self, batch: DataFrame) -> DataFrame:
        """Return the micro-batch as a file-backed DataFrame, so downstream queries scan only what they need."""
        if batch.columns != [SOURCE_FILE]:
            return materialize(batch, self.store.spark)
        paths = [literal_path(uri) for (uri,) in batch.collect()]
        return self.store.spark.read.schema(SCHEMAS[self.source]).parquet(
            *paths, recursiveFileLookup=True
        )


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming settings, with shuffle partitions set to the default parallelism in local mode.

    A stream opens one state store per shuffle partition, and Spark's default of 200 is too many for one machine.
    """
    if is_local(spark):
        return {
            **STREAM_SETTINGS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    return STREAM_SETTINGS
