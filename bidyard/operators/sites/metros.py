"""Metro area grouping, using the difference between ZIP prefixes as a proxy for geographic distance.

Cities are first aggregated by ZIP prefix (at most 1,000 values). Neighbours are matched at the prefix
level, which avoids a self-join of cities and means only prefix-level rows are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidyard.functions.joins import union_by_name
from bidyard.functions.money import total
from bidyard.operators.sales import CITY_KEY
from bidyard.operators.sites.selection import PREFIX_COUNT, pick_sites


def explode_nearby_prefixes(by_prefix: DataFrame, radius: int) -> DataFrame:
    """Explode each row to one row per `zip_prefix` within `radius`, keeping the original as `home_prefix`."""
    home_prefix = F.col("home_prefix")
    nearby = F.sequence(
        F.greatest(home_prefix - radius, F.lit(0)),
        F.least(home_prefix + radius, F.lit(PREFIX_COUNT - 1)),
    )
    with_prefix = by_prefix.withColumnRenamed("zip_prefix", "home_prefix").where(
        home_prefix.isNotNull()
    )
    return with_prefix.withColumn("zip_prefix", F.explode(nearby))


def select_metro_hubs(cities: DataFrame, radius: int) -> DataFrame:
    """Select cities with a ZIP prefix more than `radius` from every higher-ranked hub, numbered by `pick_no`."""
    return pick_sites(
        cities.where(F.col("zip_prefix").isNotNull()), PREFIX_COUNT, radius
    )


def metro_areas(cities: DataFrame, radius: int) -> DataFrame:
    """Assign each city to a metro hub. `cities` must have `total_revenue` and `zip_prefix`.

    Assignment is greedy: the highest-revenue unassigned city becomes the hub for all unassigned
    cities within `radius`. A city with a null prefix is its own hub.
    """
    hub_coverage = explode_nearby_prefixes(select_metro_hubs(cities, radius), radius)
    hub_by_prefix = hub_coverage.groupBy("zip_prefix").agg(
        F.min_by(F.struct(*CITY_KEY), "pick_no").alias("hub")
    )
    areas = (
        cities.groupBy("zip_prefix")
        .agg(total("total_revenue").alias("revenue"))
        .join(hub_by_prefix, "zip_prefix")
        .select(
            "zip_prefix",
            "hub",
            F.sum("revenue").over(Window.partitionBy("hub")).alias("metro_revenue"),
        )
    )
    return cities.join(F.broadcast(areas), "zip_prefix", "left").select(
        *CITY_KEY,
        "zip_prefix",
        F.coalesce("hub.city", "city").alias("hub_city"),
        F.coalesce("hub.state_name", "state_name").alias("hub_state_name"),
        F.coalesce("metro_revenue", "total_revenue").alias("metro_revenue"),
    )


def metro_catchment(
    candidates: DataFrame, cities: DataFrame, reseller_cities: DataFrame, radius: int
) -> DataFrame:
    """Aggregate the demand of `cities` and count the `reseller_cities` within `radius` of each candidate.

    All three DataFrames must have a `zip_prefix` column. Candidates with a null prefix are dropped.
    """
    locations = union_by_name(
        cities.select("zip_prefix", "total_revenue", "order_count"),
        reseller_cities.select("zip_prefix", F.lit(True).alias("has_reseller")),
    )
    by_prefix = locations.groupBy("zip_prefix").agg(
        F.count("order_count").alias("nearby_cities"),
        total("total_revenue").alias("metro_revenue"),
        F.sum("order_count").alias("metro_orders"),
        F.count("has_reseller").alias("nearby_reseller_cities"),
    )
    metric_cols = by_prefix.drop("zip_prefix").columns
    nearby_by_prefix = explode_nearby_prefixes(by_prefix, radius).groupBy("zip_prefix")
    catchments = nearby_by_prefix.agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )
    return candidates.join(F.broadcast(catchments), "zip_prefix").select(
        *CITY_KEY, "zip_prefix", *metric_cols
    )
