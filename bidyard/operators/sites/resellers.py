"""Reseller rankings, and the cities excluded because a shop there would compete with a top reseller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import flag_key_exists, join_aggregated
from bidyard.functions.money import MONEY_TOTAL, total
from bidyard.functions.ordered import top_rows
from bidyard.operators.sales import CITY_KEY, get_addresses_with_state
from bidyard.sources.tables import Tables


def store_revenue(tables: Tables, *group_cols: Column) -> DataFrame:
    """Sum `revenue` per store across all its customers' orders, optionally also grouping by `group_cols`."""
    store_customers = tables.customer_accounts.where(F.col("store_id").isNotNull())
    orders = tables.order_headers.join(store_customers, "customer_id")
    return orders.groupBy("store_id", *group_cols).agg(
        total("total_due").alias("revenue")
    )


def get_store_locations(tables: Tables, country: str) -> DataFrame:
    """Return registered store addresses in `country` with their cities. Duplicates are preserved."""
    return tables.store_addresses.join(
        get_addresses_with_state(tables, country), "address_id"
    )


def weight_by_address_count(revenue: DataFrame, locations: DataFrame) -> DataFrame:
    """Add `address_count` and `ranked_revenue` (revenue multiplied by the address count)."""
    address_counts = locations.groupBy("store_id").agg(
        F.count("*").alias("address_count")
    )
    return revenue.join(address_counts, "store_id").withColumn(
        "ranked_revenue", _address_weighted_revenue()
    )


def top_resellers(
    revenue: DataFrame, locations: DataFrame, count: int, count_once: bool = False
) -> DataFrame:
    """Return the top `count` stores with `store_rank`, by `ranked_revenue` (or `revenue` if `count_once`)."""
    metric_col = "revenue" if count_once else "ranked_revenue"
    return top_rows(
        weight_by_address_count(revenue, locations),
        metric_col,
        ["store_id"],
        count,
        "store_rank",
    )


def compare_rankings(revenue: DataFrame, locations: DataFrame, count: int) -> DataFrame:
    """Return the top stores by unweighted revenue, flagging those also in the address-weighted top `count`."""
    unweighted_top = top_resellers(revenue, locations, count, count_once=True)
    flagged = flag_key_exists(
        unweighted_top,
        top_resellers(revenue, locations, count),
        "store_id",
        "in_weighted_top",
    )
    return flagged.select(
        "store_id",
        "store_rank",
        F.col("revenue").alias("total_revenue"),
        "in_weighted_top",
    )


def reseller_report(revenue: DataFrame, locations: DataFrame, count: int) -> DataFrame:
    """Return the top `count` (store, city) pairs. A store's full revenue is counted for each of its addresses."""
    store_city_key = ["store_id", *CITY_KEY, "store_name"]
    store_cities = locations.groupBy(store_city_key).agg(
        F.count("*").alias("address_count")
    )
    sales = join_aggregated(store_cities, revenue, "store_id", "inner").withColumn(
        "total_sales", _address_weighted_revenue()
    )
    top_sales = top_rows(sales, "total_sales", store_city_key, count, "row_no")
    return top_sales.select(
        "row_no", "store_id", "store_name", *CITY_KEY, "total_sales"
    )


def excluded_cities(resellers: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the distinct cities in which any of `resellers` has an address."""
    return (
        locations.join(resellers, "store_id", "left_semi").select(*CITY_KEY).distinct()
    )


def exclusion_costs(
    resellers: DataFrame, locations: DataFrame, demand: DataFrame
) -> DataFrame:
    """Summarise each excluded city's `resellers`, their revenue, and its revenue from individual customers."""
    city_resellers = (
        locations.join(resellers, "store_id")
        .select(*CITY_KEY, "store_id", "store_rank", "revenue")
        .distinct()
    )
    excluded = city_resellers.groupBy(*CITY_KEY).agg(
        F.count("*").alias("top_resellers"),
        F.min("store_rank").alias("best_store_rank"),
        F.min_by("store_id", "store_rank").alias("best_store_id"),
        total("revenue").alias("reseller_revenue"),
    )
    individual_revenue = F.coalesce(F.col("total_revenue"), F.lit(0)).alias(
        "individual_revenue"
    )
    return excluded.join(demand, list(CITY_KEY), "left").select(
        *excluded.columns, individual_revenue
    )


def _address_weighted_revenue() -> Column:
    return (F.col("revenue") * F.col("address_count")).cast(MONEY_TOTAL)
