"""Incremental aggregation of city demand, updated per batch without rescanning earlier orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import union_by_name
from bidyard.functions.money import total
from bidyard.operators.sales import CITY_KEY
from bidyard.operators.sites.demand import aggregate_customer_spend

CITY_CUSTOMER_KEY = [*CITY_KEY, "customer_id"]


def flag_new_customers(
    orders: DataFrame, seen_customers: DataFrame | None
) -> DataFrame:
    """Aggregate a batch's customer spend, setting `is_new` for (city, customer) keys not in `seen_customers`."""
    spend = aggregate_customer_spend(orders)
    if seen_customers is None:
        return spend.withColumn("is_new", F.lit(True))
    return spend.join(
        seen_customers.withColumn("is_new", F.lit(False)), CITY_CUSTOMER_KEY, "left"
    ).fillna({"is_new": True})


def get_new_customers(flagged_spend: DataFrame) -> DataFrame:
    """Return the new (city, customer) keys to record as seen, so returning customers are not double-counted."""
    return flagged_spend.where("is_new").select(CITY_CUSTOMER_KEY)


def merge_city_demand(
    existing_totals: DataFrame | None, flagged_spend: DataFrame, load_id: int
) -> DataFrame:
    """Add a flagged batch to the existing city totals. `last_load` is the highest `load_id` that updated a city."""
    increments = flagged_spend.select(
        *CITY_KEY,
        F.col("spend").alias("total_revenue"),
        F.col("orders").alias("order_count"),
        F.col("is_new").cast("long").alias("customer_count"),
        F.lit(load_id).cast("int").alias("last_load"),
    )
    return (
        union_by_name(existing_totals, increments)
        .groupBy(*CITY_KEY)
        .agg(
            total("total_revenue").alias("total_revenue"),
            F.sum("order_count").alias("order_count"),
            F.sum("customer_count").alias("customer_count"),
            F.max("last_load").alias("last_load"),
        )
    )
