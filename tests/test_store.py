from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidyard.errors import ConcurrentWriteError, MissingInputError
from bidyard.plans import upkeep
from bidyard.scratch import materialize, materialize_all, scratch_scope, get_scratch_dir
from bidyard.sources.store import TableStore
from tests.support.tables import assert_same_rows


def test_publish_replaces_appends_and_sets_marks_in_one_commit(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.publish(
        replace={"a": spark.range(2)},
        append={"b": spark.range(2)},
        marks={"x": 1, "y": 1},
    )
    store.publish(
        replace={"a": spark.range(5, 6)},
        append={"b": spark.range(5, 6)},
        marks={"x": 2},
    )
    reopened = TableStore(spark, output_dir)
    assert_same_rows(reopened.read("a"), [(5,)])
    assert_same_rows(reopened.read("b"), [(0,), (1,), (5,)])
    assert (reopened.mark("x"), reopened.mark("y"), reopened.mark("z")) == (2, 1, None)


def test_failed_publish_commits_nothing(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.publish(replace={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        store.publish(
            replace={"a": spark.range(7), "b": failing_df}, marks={"done": True}
        )
    reopened = TableStore(spark, output_dir)
    assert (
        reopened.read("a").count(),
        reopened.read("b").count(),
        reopened.mark("done"),
    ) == (1, 1, None)


def test_second_concurrent_writer_is_rejected(spark, output_dir):
    first_writer = TableStore(spark, output_dir)
    second_writer = TableStore(spark, output_dir)
    first_writer.publish(replace={"a": spark.range(1)})
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish(replace={"a": spark.range(2)})
    assert TableStore(spark, output_dir).read("a").count() == 1


def test_append_rejects_schema_mismatch(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.publish(append={"a": spark.range(1)})
    with pytest.raises(ValueError, match="Cannot append"):
        store.publish(append={"a": spark.range(1).selectExpr("string(id) AS id")})
    with pytest.raises(MissingInputError, match="which has: a"):
        store.read("b")


def test_compaction_preserves_rows_partitioning_and_old_folders(spark, output_dir):
    store = TableStore(spark, output_dir)
    df = spark.range(4).selectExpr("id", "int(id DIV 2) AS half")
    for condition in ("id < 0", "id < 3", "id = 3"):
        store.publish(append={"a": df.where(condition)}, partition_by={"a": "half"})
    assert_same_rows(upkeep.compact_table(spark, output_dir, "a"), df)
    folders = upkeep.list_folders(spark, output_dir).collect()
    assert [row.in_use for row in folders] == [True, False, False, False]
    assert sorted(path.name for path in Path(folders[0].folder).glob("half=*")) == [
        "half=0",
        "half=1",
    ]


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    def exists(uri: str) -> bool:
        return Path(urlparse(uri).path).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = [
            uri
            for df in materialize_all(outer_df, spark.range(1))
            for uri in df.inputFiles()
        ]
        assert scoped_files and all(map(exists, scoped_files))
    assert not any(map(exists, scoped_files))
    assert outer_df.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
