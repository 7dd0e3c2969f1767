"""An output directory of Parquet tables with atomic multi-table commits.

    <root>/<table>/release=<id>/...   Immutable Parquet files
    <root>/_manifests/<version>.json  Each table's directories, plus job metadata (marks)

A release writes its data directories first, then commits by adding a manifest. Readers use the latest
manifest, so they never see a partial release, and a failed job leaves the previous release in effect.

A release that changes a few rows of a large table writes only those rows, as a patch that is merged on read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidyard.errors import ConcurrentWriteError, MissingInputError
from bidyard.filesystem import Location
from bidyard.functions.joins import union_by_name, upsert, anti_join
from bidyard.scratch import new_scratch_path
from bidyard.session import run_concurrently

# Boolean column that flags the rows to delete in an update.
TOMBSTONE_COLUMN = "_removed"

# At this threshold, patches are compacted into one, or into the base table if they exceed its size.
MAX_PATCHES = 16

# Fan-in for tiered compaction: this many directories in one tier are merged into one in the next. The directory
# count, and with it manifest size and read overhead, grows only logarithmically with the number of appends.
APPENDS_PER_MERGE = 64


class Release(NamedTuple):
    """A set of changes to publish later, matching the leading arguments of `TableStore.publish`."""

    replace: Mapping[str, DataFrame]
    append: Mapping[str, DataFrame] = {}
    marks: Mapping[str, Any] = {}
    update: Mapping[str, DataFrame] = {}


class TableStore:
    """Reads and writes the tables under `root`, which defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._manifests = Location(spark, f"{self.root}/_manifests")
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self._manifest = {"version": 0, "tables": {}, "marks": {}}
        if manifest_files:
            self._manifest = json.loads(
                (self._manifests / manifest_files[-1]).read_text()
            )

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def table_names(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories in the table's current version."""
        return [*self._folders_of(name, "releases"), *self._folders_of(name, "patches")]

    def unused_folders(self, name: str) -> list[str]:
        """Return the table's directories that were superseded by later releases or orphaned by a failed job."""
        existing_paths = {
            f"{self.root}/{name}/{entry}"
            for entry in Location(self.spark, f"{self.root}/{name}").names()
        }
        return sorted(existing_paths - set(self.folders(name)))

    def schema(self, name: str) -> StructType:
        if name not in self:
            raise MissingInputError(
                f"No table {name} in {self.root}, which has: {', '.join(self.table_names())}"
            )
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def read(self, name: str) -> DataFrame:
        schema = self.schema(name)
        base_df = self._scan(name, self._folders_of(name, "releases"), schema).select(
            schema.names
        )
        return (
            _apply_patch(base_df, self._patches(name))
            if self._folders_of(name, "patches")
            else base_df
        )

    def sift(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read a table, applying `filter_fn` before merging patches. Keys must be unique within each update.

        Shuffles less than `read`: only the patch keys and the filtered rows that predate the latest patch.
        """
        schema = self.schema(name)
        patch_paths = self._folders_of(name, "patches")
        release_paths = self._folders_of(name, "releases")
        columns = schema.fieldNames()
        key = schema.names[0]
        schema.add(TOMBSTONE_COLUMN, "boolean")

        def scan_filtered(paths: list[str]) -> DataFrame:
            df = self._scan(name, paths, schema).where(
                ~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
            )
            return filter_fn(df.select(*columns, _version().alias("_version")))

        if not patch_paths:
            return scan_filtered(release_paths).select(columns)
        patch_keys = self._scan(name, patch_paths, schema).select(
            F.col(key).alias("_key"), _version().alias("_patch")
        )
        is_superseded = (F.col(key) == F.col("_key")) & (
            F.col("_version") < F.col("_patch")
        )
        older_df = scan_filtered([*release_paths, *patch_paths[:-1]]).join(
            patch_keys, is_superseded, "left_anti"
        )
        return union_by_name(older_df, scan_filtered(patch_paths[-1:])).select(columns)

    def get(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """Return the stored table, or `default` if it has not been published yet."""
        return self.read(name) if name in self else default

    def mark(self, key: str, default: Any = None) -> Any:
        """Return a metadata value that a job published with its tables, such as the last applied batch ID."""
        return self._manifest["marks"].get(key, default)

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, Any] | None = None,
        update: Mapping[str, DataFrame] | None = None,
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Commit table overwrites, appends, upserts and job metadata as one atomic release.

        Rows in `update` are upserted using the table's first column as the key.
        A row whose `TOMBSTONE_COLUMN` is true deletes its key.

        `partition_by` maps table names to partition columns. A table keeps its
        partitioning in later releases.
        """
        replace = dict(replace or {})
        append = append or {}
        partition_by = partition_by or {}
        version = self._manifest["version"] + 1
        release_id = f"v{version}-{uuid4().hex[:12]}"
        tables = dict(self._manifest["tables"])
        patches = {}
        for name, df in (update or {}).items():
            patch_df, retained_patches = self._plan_update(name, df)
            if retained_patches is None:
                replace[name] = _apply_patch(self.get(name), patch_df)
            else:
                patches[name], tables[name] = patch_df, {
                    **tables[name],
                    "patches": [*retained_patches, release_id],
                }
        changes = {**replace, **append}
        for name, df in changes.items():
            partition_column = partition_by.get(name) or tables.get(name, {}).get(
                "layout"
            )
            entry = {
                "schema": df.schema.jsonValue(),
                "layout": partition_column,
                "releases": [],
            }
            if name in append and name in self:
                changes[name], entry = self._plan_append(name, df)
            tables[name] = {**entry, "releases": [*entry["releases"], release_id]}
        changes |= patches

        def write_table(name: str) -> None:
            df = changes[name]
            partition_column = tables[name]["layout"]
            if partition_column:
                df = df.hint("rebalance", partition_column)
            df.write.parquet(
                self._folder(name, release_id), partitionBy=partition_column
            )

        run_concurrently(self.spark, write_table, changes)

        all_marks = {**self._manifest["marks"], **(marks or {})}
        manifest = {"version": version, "tables": tables, "marks": all_marks}
        try:
            self._manifests.create_text(f"{version:010d}.json", json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed meanwhile; run the job again."
            ) from error
        self._manifest = manifest

    @contextmanager
    def appending(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Iterator[DataFrame]:
        """Stage `df` for appending and yield a DataFrame backed by the written files, so the job can reuse it.

        The append is committed only if a release is published inside the `with` block.
        `partition_by` sets the partition column if the table does not exist yet.
        """
        base_manifest = self._manifest
        entry = base_manifest["tables"].get(
            name,
            {"schema": df.schema.jsonValue(), "layout": partition_by, "releases": []},
        )

        def write_release(append_df: DataFrame) -> str:
            release_id = f"v{base_manifest['version'] + 1}-{uuid4().hex[:12]}"
            append_df.write.parquet(
                self._folder(name, release_id), partitionBy=entry["layout"]
            )
            return release_id

        release_id = write_release(df)
        staged_df = self._scan(
            name, [self._folder(name, release_id)], df.schema
        ).select(df.columns)
        if name in self:
            compacted_df, entry = self._plan_append(name, staged_df)
            if compacted_df is not staged_df:
                release_id = write_release(compacted_df)
        entry = {**entry, "releases": [*entry["releases"], release_id]}
        self._manifest = {
            **base_manifest,
            "tables": {**base_manifest["tables"], name: entry},
        }
        try:
            yield staged_df
        finally:
            if self._manifest["version"] == base_manifest["version"]:
                self._manifest = base_manifest

    def _plan_append(self, name: str, df: DataFrame) -> tuple[DataFrame, dict]:
        """Return the rows to write and the table's updated manifest entry.

        When compaction is due, the latest directories are merged into the rows and removed from the entry.
        """
        schema = self.schema(name)
        entry = self._manifest["tables"][name]
        _validate_append_schema(name, schema, df.schema)
        num_appends = entry.get("appends", 0) + 1
        num_compacted = 0
        count = num_appends
        while count % APPENDS_PER_MERGE == 0:
            count = count // APPENDS_PER_MERGE
            num_compacted = num_compacted + APPENDS_PER_MERGE - 1
        num_retained = len(entry["releases"]) - num_compacted
        if num_compacted:
            df = union_by_name(
                self._scan(
                    name, self._folders_of(name, "releases")[num_retained:], schema
                ).select(schema.names),
                df,
            )
        return df, {
            **entry,
            "appends": num_appends,
            "releases": entry["releases"][:num_retained],
        }

    def _plan_update(
        self, name: str, df: DataFrame
    ) -> tuple[DataFrame, list[str] | None]:
        """Return the patch to write and the IDs of earlier patches to retain (None for a full table rewrite)."""
        columns = (
            self.schema(name).names
            if name in self
            else df.drop(TOMBSTONE_COLUMN).columns
        )
        is_deleted = (
            F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False)
        )
        patch_df = df.select(*columns, is_deleted.alias(TOMBSTONE_COLUMN))
        if name not in self:
            return patch_df, None
        existing_patches = self._manifest["tables"][name].get("patches", [])
        if len(existing_patches) < MAX_PATCHES:
            return patch_df, existing_patches
        table_size, patch_size = (
            sum(
                Location(self.spark, path).size()
                for path in self._folders_of(name, kind)
            )
            for kind in ("releases", "patches")
        )
        return (
            (patch_df, None)
            if patch_size > table_size
            else (upsert(self._patches(name), patch_df, columns[0]), [])
        )

    def _patches(self, name: str) -> DataFrame:
        """Return the latest record for each key across the table's patches."""
        schema = self.schema(name).add(TOMBSTONE_COLUMN, "boolean")
        latest_record = F.max_by(F.struct(schema.names), _version())
        df = self._scan(name, self._folders_of(name, "patches"), schema)
        return (
            df.groupBy(schema.names[0]).agg(latest_record.alias("row")).select("row.*")
        )

    def _scan(self, name: str, paths: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/{name}")
            .parquet(*paths)
        )

    def _folders_of(self, name: str, kind: str) -> list[str]:
        return [
            self._folder(name, release_id)
            for release_id in self._manifest["tables"][name].get(kind, [])
        ]

    def _folder(self, name: str, release_id: str) -> str:
        return f"{self.root}/{name}/release={release_id}"


def _version() -> Column:
    """Extract the manifest version from a scanned row's `release` partition value."""
    return F.substring_index("release", "-", 1).substr(2, 19).cast("long")


def _apply_patch(base_df: DataFrame | None, patch_df: DataFrame) -> DataFrame:
    unchanged_df = (
        None if base_df is None else anti_join(base_df, patch_df, patch_df.columns[0])
    )
    return union_by_name(
        unchanged_df, patch_df.where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
    )


def _validate_append_schema(
    name: str, table_schema: StructType, append_schema: StructType
) -> None:
    if {field.simpleString() for field in table_schema} != {
        field.simpleString() for field in append_schema
    }:
        raise ValueError(
            f"Cannot append {append_schema.simpleString()} to {name}: {table_schema.simpleString()}"
        )
