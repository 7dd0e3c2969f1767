"""Helpers for writing small input tables and comparing actual and expected results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from math import isclose
from pathlib import Path
from threading import Lock
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bidyard.sources.schemas import SCHEMAS

Rows = Sequence[Mapping | tuple]

# Jobs write tables concurrently, but only one thread can safely redirect stdout at a time.
_STDOUT_LOCK = Lock()


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from mappings or tuples in column order. Omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name].toNullable())
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet. Tables not passed in `tables` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def run_query(folder: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a relative tolerance."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(
        to_tuples(expected) if isinstance(expected, DataFrame | pa.Table) else expected
    )
    extra, missing = (
        sorted(diff.elements(), key=_non_float_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), f"{actual.columns}: {len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    expected = run_query(folder, sql)
    actual_fields = [
        (field.name, field.type) for field in to_arrow_schema(actual.schema)
    ]
    assert actual_fields == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual_fields} differs from {expected.schema}"
    assert_same_rows(actual, expected)


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
