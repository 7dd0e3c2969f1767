"""Loading and validation of a job's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from copy import copy
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.errors import MissingInputError
from bidyard.filesystem import Location
from bidyard.session import configure_session, run_concurrently
from bidyard.sources.schemas import SCHEMAS
from bidyard.sources.store import TableStore

# One or more input directories. Each table is read from the first directory that contains it.
Folders = str | Sequence[str]


def _lazy_table(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda self: self._open(name))


class Tables:
    """Input tables, each loaded lazily with its declared schema.

    An input directory holds either exports named `<table>.parquet` or the output of upstream jobs.
    Loading fails if a declared column is missing, since Spark would silently read it as null.
    """

    auction_calls = _lazy_table("auction_calls")
    calls_and_changes = _lazy_table("calls_and_changes")
    auction_config = _lazy_table("auction_config")
    auctions = _lazy_table("auctions")
    bids = _lazy_table("bids")
    products = _lazy_table("products")
    subcategories = _lazy_table("subcategories")
    customer_accounts = _lazy_table("customer_accounts")
    store_addresses = _lazy_table("store_addresses")
    addresses = _lazy_table("addresses")
    state_provinces = _lazy_table("state_provinces")
    order_headers = _lazy_table("order_headers")
    order_details = _lazy_table("order_details")
    product_launches = _lazy_table("product_launches")
    cycling_ratings = _lazy_table("cycling_ratings")

    def __init__(
        self, spark: SparkSession, input_dirs: Folders, first: TableStore | None = None
    ):
        """`first` is an open store that takes precedence over `input_dirs`."""
        self.spark = configure_session(spark)
        roots = input_dirs if isinstance(input_dirs, list | tuple) else [input_dirs]
        self._places = [
            *([first] if first else []),
            *(TableStore(spark, root) for root in roots),
        ]
        self._swapped: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return any(_has_table(store, name) for store in self._places)

    def reopened(self) -> Tables:
        """Return a refreshed view of the same directories, preserving overrides set by `replace`."""
        return Tables(self.spark, [store.root for store in self._places]).replace(
            **self._swapped
        )

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, for example by a single batch of orders."""
        unknown_names = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown_names:
            raise ValueError(f"Not input tables: {', '.join(unknown_names)}")
        updated_tables = copy(self)
        vars(updated_tables).update(overrides, _swapped=self._swapped | overrides)
        return updated_tables

    def require(self, names: Iterable[str]) -> None:
        """Fail fast if any of the named tables or their declared columns are missing."""
        missing = [
            item
            for items in run_concurrently(self.spark, self._missing_from, names)
            for item in items
        ]
        if missing:
            raise self._complaint(missing)

    def fingerprint(self, names: Iterable[str]) -> int | None:
        """Hash the named tables' file paths, sizes and modification times without opening the files."""
        paths = []
        for name in names:
            store = self._place_of(name)
            paths += (
                store.folders(name) if name in store else [_export_path(store, name)]
            )
        files = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        return files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def _place_of(self, name: str) -> TableStore:
        for store in self._places:
            if _has_table(store, name):
                return store
        raise self._complaint([f"table {name}"])

    def _open(self, name: str) -> DataFrame:
        if missing := self._missing_from(name):
            raise self._complaint(missing)
        store = self._place_of(name)
        schema = SCHEMAS[name]
        if name in store:
            return store.read(name).select(schema.names)
        return self.spark.read.schema(schema).parquet(_export_path(store, name))

    def _missing_from(self, name: str) -> list[str]:
        try:
            store = self._place_of(name)
        except MissingInputError:
            return [f"table {name}"]
        if name in store:
            actual_columns = store.schema(name).names
        else:
            export = Location(self.spark, _export_path(store, name))
            actual_columns = _read_export_columns(
                self.spark, export.path, export.changed_at()
            )
        return [
            f"column {name}.{column}"
            for column in SCHEMAS[name].names
            if column not in actual_columns
        ]

    def _complaint(self, missing: list[str]) -> MissingInputError:
        searched_dirs = " and ".join(store.root for store in self._places)
        return MissingInputError(f"Missing in {searched_dirs}: {', '.join(missing)}")


def _export_path(store: TableStore, name: str) -> str:
    return f"{store.root}/{name}.parquet"


def _has_table(store: TableStore, name: str) -> bool:
    return name in store or Location(store.spark, _export_path(store, name)).exists()


@lru_cache
def _read_export_columns(spark: SparkSession, path: str, changed_at: int) -> list[str]:
    """Return the export's column names in lowercase.

    Schema inference triggers a Spark job, so the result is cached until `changed_at` changes.
    """
    return [name.lower() for name in spark.read.parquet(path).columns]
