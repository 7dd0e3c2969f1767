"""Composite scoring of candidate cities against the seven site selection criteria.

Two criteria are eligibility filters that every candidate has passed: no top reseller in the city, and
enough product categories. The other five are scored from 0 to 1 and weighted:

revenue    The city's revenue, normalised by the maximum across candidates.
spread     1 for a metro hub, otherwise the normalised distance to the nearest higher-revenue hub.
customers  The effective customer count (the inverse Herfindahl index of customer spend, which is low
           when revenue is concentrated in a few customers), normalised by the maximum across candidates.
growth     The latest year's share of the combined revenue of that year and the year two years earlier;
           0.5 means no growth.
cycling    Suitability for cycling. The sales tables do not record this, so it comes from a ratings
           table, falling back to the share of the metro area's customers who bought a bike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.money import clamp, ratio
from bidyard.functions.ordered import ordered_groups, sum_before
from bidyard.operators.sales import CITY_KEY, latest_order_year, purchases
from bidyard.operators.sites.analysis import SiteAnalysis
from bidyard.operators.sites.demand import aggregate_customer_spend
from bidyard.operators.sites.markets import city_growth, compute_cross_selling
from bidyard.operators.sites.metros import select_metro_hubs, explode_nearby_prefixes
from bidyard.operators.sites.selection import is_eligible
from bidyard.scratch import materialize

# Criteria weights, in descending order of importance.
DEFAULT_WEIGHTS = {
    "revenue": 0.35,
    "spread": 0.20,
    "customers": 0.20,
    "growth": 0.15,
    "cycling": 0.10,
}

# Additive smoothing for the growth score: add this many average-value orders to both years to
# reduce noise in cities with few orders.
GROWTH_PRIOR_ORDERS = 5


def score_sites(
    analysis: SiteAnalysis,
    cycling_ratings: DataFrame | None = None,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return each candidate with its five scores, their weighted mean `total_score` and its `site_rank`.

    `cycling_ratings` must have `city`, `state_name` and `cycling_rating`; see `with_cycling_rating`.
    `cycling_basis` records the source of the cycling score: 'rated' or 'bike_sales'.
    """
    radius = analysis.criteria.min_zip_gap
    cities = materialize(_compute_city_metrics(analysis.keep("orders_anywhere")))
    candidates = cities.where(is_eligible(analysis.criteria.min_categories))
    max_metrics = candidates.agg(
        F.struct(
            F.max("total_revenue").alias("revenue"), F.max("breadth").alias("breadth")
        )
    )
    enriched = (
        candidates.withColumn("best", max_metrics.scalar())
        .join(
            F.broadcast(_find_nearby_leaders(candidates, radius)), "zip_prefix", "left"
        )
        .join(
            F.broadcast(_compute_metro_bike_shares(cities, radius)),
            "zip_prefix",
            "left",
        )
    )
    if cycling_ratings is None:
        enriched = enriched.withColumn("cycling_rating", F.lit(None).cast("double"))
    else:
        enriched = with_cycling_rating(enriched, cycling_ratings)

    scores = {
        name: clamp(score, 0.0, 1.0)
        for name, score in _score_expressions(radius).items()
    }
    total_score = sum(scores[name] * weight for name, weight in weights.items()) / sum(
        weights.values()
    )
    scored = enriched.select(
        *CITY_KEY,
        "zip_prefix",
        "total_revenue",
        "customer_count",
        "category_count",
        *[score.alias(f"{name}_score") for name, score in scores.items()],
        F.when(F.col("cycling_rating").isNull(), "bike_sales")
        .otherwise("rated")
        .alias("cycling_basis"),
        F.round(total_score, 6).alias("total_score"),
    )
    by_score = ordered_groups(
        scored.withColumn("lag", -F.col("total_score")),
        [],
        ["lag", *CITY_KEY],
        sized_by=candidates,
    )
    ranked = by_score.running(better=sum_before(F.lit(1))).rows
    return ranked.select(
        (F.col("better") + 1).cast("int").alias("site_rank"), *scored.columns
    )


def with_cycling_rating(cities: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `cycling_rating`, the city's mean rating on a scale of 0 to 1, or null if it has no ratings.

    Ratings above 1 are treated as percentages, and any still out of range are dropped. The ratings
    come from an external source, so the join key is trimmed and lowercased.
    """
    raw_rating = F.col("cycling_rating").cast("double")
    rating = F.col("cycling_rating")
    join_key = F.struct(
        *[F.lower(F.trim(name)).alias(name) for name in CITY_KEY]
    ).alias("place")
    scaled = ratings.select(
        join_key,
        F.when(raw_rating > 1, raw_rating / 100)
        .otherwise(raw_rating)
        .alias("cycling_rating"),
    )
    avg_ratings = (
        scaled.where(rating.between(0, 1))
        .groupBy("place")
        .agg(F.avg(rating).alias("cycling_rating"))
    )
    return cities.select("*", join_key).join(avg_ratings, "place", "left").drop("place")


def _score_expressions(radius: int) -> dict[str, Column]:
    """Build the unclamped score expressions. A null score (e.g. spread without a ZIP prefix) counts as 0."""
    higher_revenue_hubs = F.filter(
        "leaders", lambda hub: hub["total_revenue"] > F.col("total_revenue")
    )
    distance = F.array_min(
        F.transform(
            higher_revenue_hubs,
            lambda hub: F.abs(hub["home_prefix"] - F.col("zip_prefix")),
        )
    )
    prior = F.col("avg_order_value") * GROWTH_PRIOR_ORDERS
    smoothed_first = F.col("revenue_first") + prior
    smoothed_last = F.col("revenue_last") + prior
    city_bike_share = ratio(F.col("bike_buyers"), F.col("customer_count"))
    return {
        "revenue": ratio(
            F.greatest(F.col("total_revenue"), F.lit(0)), F.col("best.revenue")
        ),
        "spread": F.when(
            F.col("zip_prefix").isNotNull(),
            F.coalesce(distance / (radius + 1), F.lit(1.0)),
        ),
        "customers": ratio(F.col("breadth"), F.col("best.breadth")),
        "growth": ratio(smoothed_last, smoothed_first + smoothed_last),
        "cycling": F.coalesce(
            F.col("cycling_rating"), F.col("metro_bike_share"), city_bike_share
        ),
    }


def _compute_city_metrics(analysis: SiteAnalysis) -> DataFrame:
    tables, city_key = analysis.tables, list(CITY_KEY)
    spend = F.greatest(F.col("spend").cast("double"), F.lit(0.0))
    effective_customers = ratio(F.sum(spend) ** 2, F.sum(spend**2))
    effective_counts = (
        aggregate_customer_spend(analysis.orders)
        .groupBy(city_key)
        .agg(effective_customers.alias("breadth"))
    )
    growth = city_growth(analysis.orders, latest_order_year(tables.order_headers))
    bike_buyers = compute_cross_selling(purchases(tables, analysis.orders))
    return (
        analysis.profiles.join(effective_counts, city_key)
        .join(growth.select(*CITY_KEY, "revenue_first", "revenue_last"), city_key)
        .join(bike_buyers.select(*CITY_KEY, "bike_buyers"), city_key, "left")
        .fillna({"bike_buyers": 0})
    )


def _find_nearby_leaders(candidates: DataFrame, radius: int) -> DataFrame:
    """Collect the one or two metro hubs within `radius` of each ZIP prefix (at most 1,000 rows)."""
    nearby_by_prefix = explode_nearby_prefixes(
        select_metro_hubs(candidates, radius), radius
    ).groupBy("zip_prefix")
    return nearby_by_prefix.agg(
        F.collect_list(F.struct("home_prefix", "total_revenue")).alias("leaders")
    )


def _compute_metro_bike_shares(cities: DataFrame, radius: int) -> DataFrame:
    """Compute the share of bike buyers among customers within `radius` of each ZIP prefix (at most 1,000 rows)."""
    by_prefix = cities.groupBy("zip_prefix").agg(
        F.sum("bike_buyers").alias("bike_buyers"),
        F.sum("customer_count").alias("customers"),
    )
    nearby_by_prefix = explode_nearby_prefixes(by_prefix, radius).groupBy("zip_prefix")
    return nearby_by_prefix.agg(
        ratio(F.sum("bike_buyers"), F.sum("customers")).alias("metro_bike_share")
    )
