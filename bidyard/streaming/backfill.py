"""Backfill a stream from an archived table, in arrival order and in partitions of bounded size."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.errors import JobError
from bidyard.filesystem import Location
from bidyard.functions.clock import moment
from bidyard.session import preferring

OFFSET_FILE = "_position.json"

# A task writes to this many partitions concurrently before it falls back to sorting its rows by partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class BackfillOffset(NamedTuple):
    """Backfill progress: the latest arrival time delivered, with the cumulative row count and checksum."""

    until: str = str(datetime.min)
    rows: int = 0
    checksum: int = 0


class Backfill:
    """Moves each partition of an archive into `inbox` atomically, together with its end offset.

    A later run resumes from the last offset, regardless of how it partitions the remaining rows.
    """

    def __init__(self, work_dir: Location, archive_df: DataFrame, arrival_column: str):
        self._folder = work_dir
        self._archive = archive_df
        self._arrival = F.col(arrival_column)
        self.inbox = work_dir / "inbox"
        delivered_dirs = self.inbox.names()
        self._count = len(delivered_dirs)
        self._position = BackfillOffset(
            *(
                json.loads((self.inbox / delivered_dirs[-1] / OFFSET_FILE).read_text())
                if delivered_dirs
                else ()
            )
        )

        is_delivered = self._arrival <= moment(self._position.until)
        stats = archive_df.agg(
            F.count_if(is_delivered), F.count_if(~is_delivered), F.max(self._arrival)
        )
        row_count, self._pending, self.last_arrival = stats.first()
        checksum = (
            archive_df.where(is_delivered).agg(self._checksum()).first()[0]
            if row_count
            else 0
        )
        if (row_count, checksum) != self._position[1:]:
            raise JobError(
                f"The archive has changed in rows that arrived by {self._position.until} and have been streamed."
                " Start again with a new output folder."
            )

    def deliver(self, min_partitions: int, rows_per_partition: int) -> Iterator[None]:
        """Deliver pending rows in partitions of roughly equal size, yielding after each.

        Rows with the same arrival time share a partition. The first run delivers a partition
        even if the archive is empty, so that the stream initializes its tables.
        """
        if self._count and not self._pending:
            return
        pending_df = self._archive.where(self._arrival > moment(self._position.until))
        num_partitions = max(min_partitions, ceil(self._pending / rows_per_partition))
        quantiles = [i / num_partitions for i in range(1, num_partitions + 1)]
        upper_bounds = (
            pending_df.agg(F.percentile_approx(self._arrival, quantiles)).first()[0]
            or []
        )
        partitioned_df = pending_df.withColumn(
            "part", self._part(sorted(set(upper_bounds[:-1])))
        )

        staging_dir = self._folder / uuid4().hex
        with preferring(partitioned_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            partitioned_df.write.parquet(staging_dir.path, partitionBy="part")
        stats = partitioned_df.groupBy("part").agg(
            F.max(self._arrival), F.count("*"), self._checksum()
        )
        partitions = sorted(stats.collect())
        if not partitions:
            pending_df.write.parquet((staging_dir / "part=0").path)
            partitions = [(0, self._position.until, 0, 0)]
        for partition_id, max_arrival, row_count, checksum in partitions:
            self._position = BackfillOffset(
                str(max_arrival),
                self._position.rows + row_count,
                self._position.checksum + int(checksum),
            )
            partition_dir = staging_dir / f"part={partition_id}"
            partition_dir.create_text(OFFSET_FILE, json.dumps(self._position))
            partition_dir.move_to(self.inbox / f"{self._count:010d}")
            self._count += 1
            yield
        staging_dir.remove()

    def _checksum(self) -> Column:
        return F.sum(F.xxhash64(*self._archive.columns).cast("decimal(20,0)"))

    def _part(self, upper_bounds: list[datetime], start_id: int = 0) -> Column:
        """Build an expression that finds a row's partition ID by binary search over inclusive upper bounds."""
        if not upper_bounds:
            return F.lit(start_id)
        mid = len(upper_bounds) // 2
        left = self._part(upper_bounds[:mid], start_id)
        right = self._part(upper_bounds[mid + 1 :], start_id + mid + 1)
        return F.when(self._arrival <= moment(upper_bounds[mid]), left).otherwise(right)
