"""Sales reports for the selected cities. Matching is by city and state name only, regardless of country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.money import LINE_TOTAL, total
from bidyard.operators.sales import CITY_KEY, SHOP_CATEGORIES, get_categorized_lines
from bidyard.sources.tables import Tables


def category_breakdown(
    tables: Tables, orders: DataFrame, categories: Sequence[str] = SHOP_CATEGORIES
) -> DataFrame:
    """Sum the line totals of `orders` per city, pivoted to one column per category (0 if there are no sales)."""
    category_totals = [
        total(
            "line_total", where=F.col("category_name") == name, kind=LINE_TOTAL
        ).alias(name.lower())
        for name in categories
    ]
    # The selected cities account for few order lines, so filter to those before the product lookup.
    lines = tables.order_details.join(orders, "order_id")
    return (
        get_categorized_lines(tables.replace(order_details=lines))
        .groupBy(*CITY_KEY)
        .agg(*category_totals)
        .orderBy(*CITY_KEY)
    )


def yearly_trend(orders: DataFrame, all_orders: DataFrame, years: int) -> DataFrame:
    """Count `orders` and sum their revenue per city and year, over the last `years` calendar years of `all_orders`."""
    # Compute the entire lower bound inside the subquery; otherwise the filter is not pushed down to the orders scan.
    period_start = F.make_date(
        F.year(F.max("order_date")) - years + 1, F.lit(1), F.lit(1)
    ).cast("timestamp_ntz")
    return (
        orders.where(F.col("order_date") >= all_orders.agg(period_start).scalar())
        .withColumn("order_year", F.year("order_date"))
        .groupBy(*CITY_KEY, "order_year")
        .agg(
            F.count("*").alias("order_count"),
            total("total_due").alias("yearly_revenue"),
        )
        .orderBy(*CITY_KEY, "order_year")
    )
