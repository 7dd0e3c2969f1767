"""Distinct customer counts and percentiles per area, without shuffling all of an area's orders to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.money import total
from bidyard.functions.ordered import ordered_groups, sum_after, sum_before
from bidyard.functions.sketches import distinct_sketch
from bidyard.operators.sales import CITY_KEY, get_consumer_orders
from bidyard.scratch import materialize
from bidyard.sources.tables import Tables

AREA_COLUMNS = ("country_code", "state_name", "city")

# Aggregation levels, indexed by the number of rolled-up columns.
AREA_LEVELS = ["city", "state", "country", "all"]

PERCENTILES = (50, 90, 99)


def approx_demand_rollup(orders: DataFrame) -> DataFrame:
    """Roll up revenue, order count and approximate distinct customers by city, state, country and overall.

    Revenue and order counts are exact. Orders are scanned once to build an HLL sketch per city,
    and the sketches are merged for the higher levels.
    """
    city_totals = orders.groupBy(*AREA_COLUMNS).agg(
        total("total_due").alias("revenue"),
        F.count("*").alias("orders"),
        distinct_sketch("customer_id").alias("sketch"),
    )
    area_totals = city_totals.rollup(*AREA_COLUMNS).agg(
        F.get(F.lit(AREA_LEVELS), F.bit_count(F.grouping_id())).alias("area_level"),
        total("revenue").alias("total_revenue"),
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
    )
    return area_totals.select("area_level", *area_totals.drop("area_level").columns)


def approx_order_value_quantiles(tables: Tables, country: str) -> DataFrame:
    """Compute the nearest-rank p50, p90 and p99 of order totals per city. Each is an actual order total.

    Percentiles are derived from cumulative order counts per distinct total. This keeps them exact even
    for amounts that would lose precision in Spark's percentile sketch, which stores doubles.
    """
    value_counts = materialize(
        get_consumer_orders(tables, country).groupBy(*CITY_KEY, "total_due").count()
    )
    order_count = F.col("count")
    ranked = ordered_groups(value_counts, CITY_KEY, ["total_due"]).running(
        below=sum_before(order_count), above=sum_after(order_count)
    )
    rank = F.col("below") + order_count
    percentile_exprs = [
        F.min(
            F.when(
                rank * 100 >= (rank + F.col("above")) * percentile, F.col("total_due")
            )
        ).alias(f"p{percentile}")
        for percentile in PERCENTILES
    ]
    return ranked.rows.groupBy(*CITY_KEY).agg(
        F.sum(order_count).alias("order_count"), *percentile_exprs
    )
