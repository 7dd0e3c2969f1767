"""Stage checkpoints that let a long-running job resume after an interruption."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bidyard.errors import JobError
from bidyard.filesystem import Location

INPUTS_MARKER = "_inputs"


class StageCheckpointStore:
    """Checkpoint store with one atomically committed Parquet directory per stage.

    `input_fingerprint` identifies the job's inputs. A directory created for different inputs is rejected
    because its checkpoints would be stale. Partial output from failed stages stays in `_drafts` and is never read.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, input_fingerprint: str
    ):
        self._spark = spark
        self._folder = Location(spark, checkpoint_dir)
        marker_file = self._folder / INPUTS_MARKER
        if all(name.startswith(".") for name in self._folder.names()):
            self._folder.create_text(INPUTS_MARKER, input_fingerprint)
        if not marker_file.exists() or marker_file.read_text() != input_fingerprint:
            raise JobError(
                f"{checkpoint_dir} holds results of other or changed inputs. Start again with a new output folder."
            )

    def get(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's checkpoint, computing and writing it first if it does not exist."""
        stage_dir = self._folder / name
        if not stage_dir.exists():
            temp_dir = self._folder / "_drafts" / f"{name}-{uuid4().hex}"
            compute().write.parquet(temp_dir.path, compression="zstd")
            temp_dir.move_to(stage_dir)
        return self._spark.read.parquet(stage_dir.path)
