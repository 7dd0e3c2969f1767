"""Jobs that initialize the stored auction tables and optionally write the site reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.functions.clock import moment
from bidyard.functions.joins import union_by_name, anti_join
from bidyard.operators.auctions.rules import DEFAULT_SETTINGS, latest_settings
from bidyard.operators.sites.analysis import SiteAnalysis
from bidyard.plans.site_selection import build_site_outputs
from bidyard.sources.schemas import AUCTION_CONFIG
from bidyard.sources.store import TableStore
from bidyard.sources.tables import Folders, Tables

AUCTION_EXPORTS = ("auction_config", "auctions", "bids")
SALES_TABLES = (
    "order_headers",
    "order_details",
    "customer_accounts",
    "addresses",
    "state_provinces",
    "store_addresses",
    "products",
    "subcategories",
)

# Output tables of a complete run. The candidate table is also stored, as an intermediate result.
DELIVERED_TABLES = (
    "settings",
    "auctions",
    "bids",
    "recommend_store_sites",
    "reseller_report",
    "excluded_cities",
    "rank_cities",
    "site_category_breakdown",
    "site_yearly_trend",
)


def install_auction_tables(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Create the settings, auctions and bids tables if they do not exist, and insert missing exported rows.

    Existing rows are never overwritten. Returns the row counts and the settings.
    """
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    tables.require(AUCTION_EXPORTS)
    _set_up_tables(tables, store, marks={})
    row_counts = [
        store.read(table).agg(F.count("*")).scalar().alias(f"{prefix}_rows")
        for prefix, table in (
            ("config", "settings"),
            ("auction", "auctions"),
            ("bid", "bids"),
        )
    ]
    return store.read("settings").select(*row_counts, *DEFAULT_SETTINGS)


def change_settings(
    spark: SparkSession,
    output_dir: str,
    min_bid_increment: Decimal | None = None,
    max_bid_multiplier: Decimal | None = None,
    make_flag0_multiplier: Decimal | None = None,
    make_flag1_multiplier: Decimal | None = None,
    valid_from: datetime | None = None,
) -> DataFrame:
    """Update the given settings for calls made at or after `valid_from` (default: now).

    Unspecified settings keep the values in effect at that time. Later versions are unchanged.
    """
    new_values = (
        min_bid_increment,
        max_bid_multiplier,
        make_flag0_multiplier,
        make_flag1_multiplier,
    )
    changes = {
        name: F.lit(value).cast(AUCTION_CONFIG[name].dataType)
        for name, value in zip(DEFAULT_SETTINGS, new_values, strict=True)
        if value is not None
    }
    store = TableStore(spark, output_dir)
    start = moment(valid_from or datetime.now())
    versions = store.read("auction_config")
    new_version = latest_settings(
        versions.where(F.col("valid_from") <= start)
    ).withColumns({**changes, "valid_from": start})
    versions = union_by_name(versions.where(F.col("valid_from") != start), new_version)
    store.publish(
        replace={"settings": latest_settings(versions), "auction_config": versions}
    )
    return store.read("settings")


def run_setup_and_reports(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Set up the auction tables, write the site recommendation and its reports, and return their row counts.

    Each stage ('setup' and 'reports') is committed atomically with a fingerprint of its input
    files. Stages whose inputs have not changed are skipped, so an interrupted run resumes
    after the last completed stage.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"The stages are {', '.join(STAGES)}, not {stop_after}.")
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    tables.require([*AUCTION_EXPORTS, *SALES_TABLES])
    for name, stage in STAGES.items():
        fingerprint = tables.fingerprint(stage.inputs)
        if store.mark(name) != fingerprint:
            stage.run(tables, store, {name: fingerprint})
        if name == stop_after:
            break
    written_tables = [name for name in DELIVERED_TABLES if name in store]
    return union_by_name(
        *[
            store.read(name).agg(
                F.lit(name).alias("output_name"), F.count("*").alias("row_count")
            )
            for name in written_tables
        ]
    )


def _set_up_tables(tables: Tables, store: TableStore, marks: dict) -> None:
    missing_rows = {
        "auctions": anti_join(tables.auctions, store.get("auctions"), "auction_id"),
        "bids": anti_join(tables.bids, store.get("bids"), "bid_id"),
    }
    if "settings" not in store:
        # Keep the version history too, since each call is validated against the settings in effect when it was made.
        missing_rows |= {
            "settings": latest_settings(tables.auction_config),
            "auction_config": tables.auction_config,
        }
    store.publish(append=missing_rows, marks=marks)


def _write_reports(tables: Tables, store: TableStore, marks: dict) -> None:
    store.publish(replace=build_site_outputs(SiteAnalysis(tables)), marks=marks)


class Stage(NamedTuple):
    inputs: tuple[str, ...]
    run: Callable[[Tables, TableStore, dict], None]


STAGES = {
    "setup": Stage(AUCTION_EXPORTS, _set_up_tables),
    "reports": Stage(SALES_TABLES, _write_reports),
}
