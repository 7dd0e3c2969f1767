"""Sensitivity analysis and backtesting for site selection.

All scenarios share the same aggregates, so they need no more scans of the orders than a single selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidyard.functions.money import total
from bidyard.operators.sales import CITY_KEY
from bidyard.operators.sites.analysis import SiteAnalysis
from bidyard.operators.sites.resellers import (
    store_revenue,
    top_resellers,
    weight_by_address_count,
)
from bidyard.operators.sites.selection import pick_sites


def compute_selection_sensitivity(
    analysis: SiteAnalysis,
    reseller_counts: Sequence[int],
    min_categories: Sequence[int],
    min_zip_gaps: Sequence[int],
) -> DataFrame:
    """Return the selected sites for every combination of the given thresholds."""
    city_key = list(CITY_KEY)
    thresholds = {
        "reseller_count": reseller_counts,
        "min_categories": min_categories,
        "min_zip_gap": min_zip_gaps,
    }
    ranked_stores = top_resellers(
        analysis.store_revenue, analysis.premises, max(reseller_counts)
    )
    best_ranks = (
        analysis.premises.join(ranked_stores, "store_id")
        .groupBy(city_key)
        .agg(F.min("store_rank").alias("rival"))
    )
    cities = (
        analysis.demand.join(analysis.coverage, city_key, "left")
        .join(analysis.zips, city_key, "left")
        .join(best_ranks, city_key, "left")
        .fillna({"category_count": 0})
    )
    for name, values in thresholds.items():
        cities = cities.withColumn(name, F.explode(F.lit(sorted(set(values)))))
    has_no_top_reseller = F.col("rival").isNull() | (
        F.col("rival") > F.col("reseller_count")
    )
    eligible = cities.where(
        has_no_top_reseller & (F.col("category_count") >= F.col("min_categories"))
    )
    candidates = eligible.select(*thresholds, *CITY_KEY, "zip_prefix", "total_revenue")
    return pick_sites(
        candidates,
        analysis.criteria.site_count,
        F.col("min_zip_gap"),
        per=list(thresholds),
    )


def backtest_selection_by_year(analysis: SiteAnalysis) -> DataFrame:
    """Select sites as of the end of each year with orders, adding the next year's revenue where available."""
    tables = analysis.tables
    criteria = analysis.criteria
    order_year = F.year("order_date").alias("year")
    # Safe to collect: there is only one row per calendar year.
    years = sorted(
        row.year for row in tables.order_headers.select(order_year).distinct().collect()
    )
    cutoff = F.col("as_of_year")
    year_city_key = ["as_of_year", *CITY_KEY]

    def explode_cutoff_years(yearly: DataFrame, years_ahead: int = 0) -> DataFrame:
        exploded = yearly.withColumn(
            "as_of_year", F.explode(F.lit(years).cast("array<int>"))
        )
        return exploded.where(F.col("year") <= cutoff + years_ahead)

    revenue = explode_cutoff_years(store_revenue(tables, order_year)).groupBy(
        "as_of_year", "store_id"
    )
    # Spark applies the rank filter within each task first, which avoids shuffling all of a year's stores to one partition.
    store_rank = F.row_number().over(
        Window.partitionBy("as_of_year").orderBy(F.desc("ranked_revenue"), "store_id")
    )
    excluded = (
        weight_by_address_count(
            revenue.agg(total("revenue").alias("revenue")), analysis.premises
        )
        .withColumn("store_rank", store_rank)
        .where(F.col("store_rank") <= criteria.reseller_count)
        .join(analysis.premises, "store_id")
        .select(year_city_key)
        .distinct()
    )

    first_sales = analysis.purchases.groupBy(*CITY_KEY, "category_name").agg(
        F.min(order_year).alias("year")
    )
    coverage = (
        explode_cutoff_years(first_sales)
        .groupBy(year_city_key)
        .agg(F.count("category_name").alias("category_count"))
    )

    is_past = F.col("year") <= cutoff
    yearly_demand = analysis.orders.groupBy(*CITY_KEY, order_year).agg(
        total("total_due").alias("revenue")
    )
    demand = (
        explode_cutoff_years(yearly_demand, years_ahead=1)
        .groupBy(year_city_key)
        .agg(
            F.bool_or(is_past).alias("has_orders"),
            total("revenue", where=is_past).alias("total_revenue"),
            F.when(
                cutoff < max(years, default=0), total("revenue", where=~is_past)
            ).alias("next_year_revenue"),
        )
    )

    eligible = (
        demand.where("has_orders")
        .join(coverage, year_city_key, "left")
        .where(F.coalesce(F.col("category_count"), F.lit(0)) >= criteria.min_categories)
        .join(excluded, year_city_key, "left_anti")
        .join(analysis.zips, list(CITY_KEY), "left")
        .select(*year_city_key, "zip_prefix", "total_revenue", "next_year_revenue")
    )
    return pick_sites(
        eligible, criteria.site_count, criteria.min_zip_gap, per=["as_of_year"]
    ).drop("zip_prefix")
