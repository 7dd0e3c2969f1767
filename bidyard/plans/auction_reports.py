"""Audit and reporting jobs for the stored auctions and bids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bidyard.operators.auctions import audits, bidders, clearance
from bidyard.operators.sales import DEFAULT_COUNTRY
from bidyard.plans.calendar import CAMPAIGN_START, FIRST_DISPATCH
from bidyard.sources.tables import Folders, Tables


def audit_integrity(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the stored rows that break a constraint. Repeated ids or empty required columns fail the job."""
    tables = Tables(spark, data_dir)
    audits.validate_keys(tables.auctions, tables.bids)
    return audits.audit_integrity(
        tables.auctions, tables.bids, tables.products, tables.customer_accounts
    )


def audit_settings(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Validate each auction config version and count the listing and bid calls made while it was in effect."""
    tables = Tables(spark, data_dir)
    return audits.audit_settings(tables.auction_config, tables.auction_calls)


def audit_bid_races(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find stored bids that passed validation only because of a race condition between concurrent calls."""
    tables = Tables(spark, data_dir)
    return audits.audit_bid_races(tables.bids, tables.auctions, tables.auction_config)


def audit_auction_results(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find stored auctions whose last price, leader or winner is inconsistent with their bids."""
    tables = Tables(spark, data_dir)
    return audits.audit_auction_results(tables.auctions, tables.bids)


def dispatch_list(
    spark: SparkSession, data_dir: Folders, as_of: datetime = FIRST_DISPATCH
) -> DataFrame:
    """List every winning bid after an expiry sweep at `as_of`, with its product, price and delivery address."""
    tables = Tables(spark, data_dir)
    return bidders.dispatch_list(
        tables.auctions, tables.bids, tables.order_headers, as_of
    )


def lead_intervals(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Show who led each auction, for how long, and who outbid them."""
    return bidders.lead_intervals(Tables(spark, data_dir).bids)


def bidder_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarise each customer's bidding: auctions entered and won, and the totals of winning and active bids."""
    tables = Tables(spark, data_dir)
    return bidders.bidder_summary(tables.bids, tables.customer_accounts)


def rival_bidder_groups(
    spark: SparkSession, data_dir: Folders, min_auctions: int = 2
) -> DataFrame:
    """Find groups (connected components) of customers who repeatedly bid against each other."""
    return bidders.rival_groups(Tables(spark, data_dir).bids, min_auctions)


def auction_demand_by_city(
    spark: SparkSession, data_dir: Folders, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Aggregate individual customers' bids and wins by city."""
    return bidders.demand_by_city(Tables(spark, data_dir), country)


def approx_daily_bidders(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the campaign's reach as daily, trailing-week and cumulative distinct bidder counts."""
    return bidders.approx_daily_bidders(Tables(spark, data_dir).auction_calls)


def clearance_by_category(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute stock clearance metrics for the auctions, per year and category."""
    tables = Tables(spark, data_dir)
    return clearance.clearance_by_category(
        tables.auctions, tables.products, tables.subcategories
    )


def relisting_candidates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find products that are eligible for relisting and whose latest auctions ended without a sale."""
    tables = Tables(spark, data_dir)
    return clearance.relisting_candidates(tables.auctions, tables.products)


def select_clearance_products(
    spark: SparkSession, data_dir: Folders, as_of: datetime = CAMPAIGN_START
) -> DataFrame:
    """Select the products to auction: those with a new model launching within two weeks of `as_of`."""
    tables = Tables(spark, data_dir)
    return clearance.select_clearance_products(
        tables.product_launches,
        tables.products,
        tables.subcategories,
        tables.auctions,
        as_of,
    )
