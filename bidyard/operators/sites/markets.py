"""Market metrics for validating site selection: growth, customer concentration and purchasing patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import union_by_name
from bidyard.functions.money import LINE_TOTAL, ratio, total
from bidyard.functions.ordered import ordered_groups, sum_after, sum_before
from bidyard.operators.sales import (
    ACCESSORIES,
    BIKES,
    CITY_KEY,
    CLOTHING,
    INDIVIDUAL,
    RESELLER,
    UNCATEGORIZED,
    get_categorized_lines,
    classify_customers,
)
from bidyard.operators.sites.demand import aggregate_customer_spend
from bidyard.scratch import materialize
from bidyard.sources.tables import Tables


def city_growth(orders: DataFrame, last_year: Column) -> DataFrame:
    """Compute each city's annual revenue for the three years through `last_year` and classify the trend."""
    years_ago = F.col("years_ago")
    revenue = (
        orders.withColumn("years_ago", last_year - F.year("order_date"))
        .groupBy(*CITY_KEY)
        .agg(
            total("total_due", where=years_ago == 2).alias("revenue_first"),
            total("total_due", where=years_ago == 1).alias("revenue_middle"),
            total("total_due", where=years_ago == 0).alias("revenue_last"),
        )
    )
    first = F.col("revenue_first")
    middle = F.col("revenue_middle")
    last = F.col("revenue_last")
    trend = (
        F.when((first < middle) & (middle < last), "growing")
        .when((first > middle) & (middle > last), "declining")
        .otherwise("mixed")
    )
    return revenue.withColumns({"trend": trend, "growth_factor": ratio(last, first)})


def compute_customer_concentration(orders: DataFrame) -> DataFrame:
    """Compute revenue concentration per city.

    Reports the revenue shares of the top customer and the top decile of customers, and the
    minimum number of customers that account for half of the revenue.
    """
    spend = F.col("spend")
    ranked = ordered_groups(
        materialize(aggregate_customer_spend(orders)),
        CITY_KEY,
        ["spend", "customer_id"],
    ).running(
        richer=sum_after(F.lit(1)),
        richer_spend=sum_after(spend),
        poorer=sum_before(F.lit(1)),
        poorer_spend=sum_before(spend),
    )
    in_top_decile = F.col("richer") * 10 < F.col("richer") + 1 + F.col("poorer")
    reaches_half_revenue = F.col("richer_spend") + spend >= F.col("poorer_spend")
    revenue = total("spend")
    return ranked.rows.groupBy(*CITY_KEY).agg(
        F.count("*").alias("customer_count"),
        revenue.alias("total_revenue"),
        F.when(revenue > 0, ratio(F.max(spend), revenue)).alias("top_customer_share"),
        F.when(revenue > 0, ratio(total("spend", where=in_top_decile), revenue)).alias(
            "top_tenth_share"
        ),
        F.when(
            revenue > 0, F.min(F.when(reaches_half_revenue, F.col("richer") + 1))
        ).alias("customers_for_half"),
    )


def compute_cross_selling(purchases: DataFrame) -> DataFrame:
    """Count each city's bike buyers and how many also bought accessories or clothing in that city."""
    has_bikes = F.col(BIKES)
    has_accessories = F.col(ACCESSORIES)
    has_clothing = F.col(CLOTHING)
    category_flags = purchases.groupBy(*CITY_KEY, "customer_id").agg(
        *[
            F.bool_or(F.col("category_name") == name).alias(name)
            for name in (BIKES, ACCESSORIES, CLOTHING)
        ]
    )
    return (
        category_flags.where(has_bikes)
        .groupBy(*CITY_KEY)
        .agg(
            F.count("*").alias("bike_buyers"),
            F.count_if(has_accessories).alias("with_accessories"),
            F.count_if(has_clothing).alias("with_clothing"),
            F.count_if(has_accessories & has_clothing).alias("with_both"),
            ratio(F.count_if(has_accessories), F.count("*")).alias("accessory_rate"),
        )
    )


def channel_category_sales(tables: Tables) -> DataFrame:
    """Aggregate all sales by channel and category, zero-filling combinations with no sales."""
    group_keys = ["channel", "category_name"]
    per_order = (
        get_categorized_lines(tables, how="left")
        .fillna({"category_name": UNCATEGORIZED})
        .join(tables.order_headers, "order_id")
        .groupBy("order_id", "customer_id", "category_name")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue"))
    )
    per_customer = (
        per_order.groupBy("customer_id", "category_name")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
        .join(classify_customers(tables.customer_accounts), "customer_id")
        .withColumnRenamed("customer_kind", "channel")
    )
    categories = union_by_name(
        tables.subcategories.select("category_name"),
        tables.spark.range(1, numPartitions=1).select(
            F.lit(UNCATEGORIZED).alias("category_name")
        ),
    )
    all_combinations = categories.withColumn(
        "channel", F.explode(F.lit([INDIVIDUAL, RESELLER]))
    )
    return (
        union_by_name(per_customer, all_combinations)
        .groupBy(group_keys)
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
            F.count("customer_id").alias("customer_count"),
            total("revenue", kind=LINE_TOTAL).alias("line_revenue"),
        )
    )


def reconcile_revenue(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Reconcile order and line revenue per city, counting orders with no lines or a total below their line sum."""
    line_sums = order_lines.groupBy("order_id").agg(
        F.sum("line_total").alias("line_sum")
    )
    order_revenue = total("total_due")
    line_revenue = total("line_sum", kind=LINE_TOTAL)
    return (
        orders.join(line_sums, "order_id", "left")
        .groupBy(*CITY_KEY)
        .agg(
            order_revenue.alias("order_revenue"),
            line_revenue.alias("line_revenue"),
            (order_revenue - line_revenue).cast(LINE_TOTAL).alias("difference"),
            F.count_if(F.col("line_sum").isNull()).alias("orders_without_lines"),
            F.count_if(
                F.col("total_due") < F.coalesce(F.col("line_sum"), F.lit(0))
            ).alias("orders_below_lines"),
        )
    )
