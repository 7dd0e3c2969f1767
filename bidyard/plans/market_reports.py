"""Reports on consumer demand by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.operators.sales import (
    DEFAULT_COUNTRY,
    get_consumer_orders,
    latest_order_year,
    purchases,
)
from bidyard.operators.sites import demand, estimates, markets
from bidyard.sources.tables import Folders, Tables


def city_growth(
    spark: SparkSession, data_dir: Folders, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Compute each city's revenue trend over the last three calendar years."""
    tables = Tables(spark, data_dir)
    return markets.city_growth(
        get_consumer_orders(tables, country), latest_order_year(tables.order_headers)
    )


def city_customer_concentration(
    spark: SparkSession, data_dir: Folders, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Measure how much of each city's revenue comes from its top customers."""
    return markets.compute_customer_concentration(
        get_consumer_orders(Tables(spark, data_dir), country)
    )


def city_cross_selling(
    spark: SparkSession, data_dir: Folders, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Count each city's bike buyers who also buy accessories or clothing."""
    tables = Tables(spark, data_dir)
    return markets.compute_cross_selling(
        purchases(tables, get_consumer_orders(tables, country))
    )


def city_demand_ignoring_case(
    spark: SparkSession, data_dir: Folders, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Aggregate demand by city, ignoring case and trailing spaces, and count each city's spelling variants."""
    return demand.city_demand_ignoring_case(
        get_consumer_orders(Tables(spark, data_dir), country)
    )


def channel_category_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate all sales by channel and category, to test whether only resellers buy components."""
    return markets.channel_category_sales(Tables(spark, data_dir))


def reconcile_city_revenue(
    spark: SparkSession, data_dir: Folders, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Reconcile the two revenue measures that the site reports use: order totals and line totals."""
    tables = Tables(spark, data_dir)
    return markets.reconcile_revenue(
        get_consumer_orders(tables, country), tables.order_details
    )


def approx_demand_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate distinct consumers, with exact revenue and order counts, per city, state, country and overall."""
    return estimates.approx_demand_rollup(get_consumer_orders(Tables(spark, data_dir)))


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: Folders, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Estimate order value quantiles per city, since a few bike orders skew the mean."""
    return estimates.approx_order_value_quantiles(Tables(spark, data_dir), country)
