"""Consumer demand metrics and postal prefixes per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.money import average, total
from bidyard.operators.sales import CITY_KEY, get_addresses_with_state
from bidyard.sources.tables import Tables

# The first three digits of a US postal code identify its sorting area.
POSTAL_PREFIX_PATTERN = "^[0-9]{3}"


def aggregate_customer_spend(orders: DataFrame) -> DataFrame:
    """Aggregate spend and order count per city and customer. Grouping by customer reduces skew from large cities."""
    return orders.groupBy(*CITY_KEY, "customer_id").agg(
        total("total_due").alias("spend"), F.count("*").alias("orders")
    )


def city_demand(orders: DataFrame) -> DataFrame:
    """Compute revenue, exact distinct customer count, order count and average order value per city."""
    totals = (
        aggregate_customer_spend(orders)
        .groupBy(*CITY_KEY)
        .agg(
            total("spend").alias("total_revenue"),
            F.count("*").alias("customer_count"),
            F.sum("orders").alias("order_count"),
        )
    )
    return totals.withColumn("avg_order_value", average_order_value())


def average_order_value() -> Column:
    return average(F.col("total_revenue"), F.col("order_count"))


def city_demand_ignoring_case(orders: DataFrame) -> DataFrame:
    """Compute demand per city, ignoring case and trailing spaces, and count the merged spelling variants."""
    normalized_keys = [
        F.lower(F.rtrim("city")).alias("city_key"),
        F.lower(F.rtrim("state_name")).alias("state_key"),
    ]
    return (
        aggregate_customer_spend(orders)
        .groupBy(normalized_keys)
        .agg(
            total("spend").alias("total_revenue"),
            F.sum("orders").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct(*CITY_KEY).alias("spellings"),
        )
    )


def city_zip_prefix(tables: Tables) -> DataFrame:
    """Return each city's most frequent postal prefix and its address count (`votes`). Ties go to the lowest prefix."""
    prefix = F.regexp_substr(F.col("postal_code"), F.lit(POSTAL_PREFIX_PATTERN)).cast(
        "int"
    )
    addresses = get_addresses_with_state(tables).withColumn("zip_prefix", prefix)
    prefix_counts = addresses.groupBy(*CITY_KEY, "zip_prefix").agg(
        F.count("zip_prefix").alias("votes")
    )
    top_prefix = F.max_by("zip_prefix", F.struct("votes", -F.col("zip_prefix")))
    return prefix_counts.groupBy(*CITY_KEY).agg(
        top_prefix.alias("zip_prefix"), F.max("votes").alias("votes")
    )


def city_category_coverage(purchases: DataFrame) -> DataFrame:
    """Count the distinct categories purchased in each city."""
    return purchases.groupBy(*CITY_KEY).agg(
        F.count_distinct("category_name").alias("category_count")
    )
