"""Candidate city filtering and site selection under a minimum distance constraint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidyard.functions.money import MONEY_TOTAL
from bidyard.functions.ordered import top_rows
from bidyard.operators.sales import CITY_KEY

CANDIDATE_METRICS = (
    "zip_prefix",
    "total_revenue",
    "customer_count",
    "order_count",
    "avg_order_value",
)

# Number of possible three-digit ZIP prefixes.
PREFIX_COUNT = 1000


def profile_cities(
    demand: DataFrame, excluded: DataFrame, coverage: DataFrame, zips: DataFrame
) -> DataFrame:
    """Enrich city demand with the columns used for selection: `has_reseller`, `category_count`, `zip_prefix`."""
    city_key = list(CITY_KEY)
    return (
        demand.join(coverage, city_key, "left")
        .join(zips.select(*CITY_KEY, "zip_prefix"), city_key, "left")
        .join(excluded.withColumn("has_reseller", F.lit(True)), city_key, "left")
        .fillna({"category_count": 0, "has_reseller": False})
    )


def is_eligible(min_categories: int) -> Column:
    return ~F.col("has_reseller") & (F.col("category_count") >= min_categories)


def eligible_cities(profiles: DataFrame, min_categories: int) -> DataFrame:
    """Filter to cities with no top reseller and purchases in at least `min_categories` categories."""
    return profiles.where(is_eligible(min_categories)).select(
        *CITY_KEY, *CANDIDATE_METRICS
    )


def rank_cities(eligible: DataFrame, count: int) -> DataFrame:
    """Return the top `count` candidates by revenue. Ties share a rank and leave a gap, as with SQL `RANK`.

    The limit retains every higher-revenue city, so ranking after it still gives the correct global ranks.
    """
    top_cities = top_rows(eligible, "total_revenue", CITY_KEY, count, "row_no")
    rank = F.min("row_no").over(Window.partitionBy("total_revenue"))
    ranked = top_cities.withColumn("revenue_rank", rank).orderBy("row_no")
    return ranked.select(*CITY_KEY, "revenue_rank", *CANDIDATE_METRICS)


def pick_sites(
    cities: DataFrame, count: int, min_zip_gap: Column | int, per: Sequence[str] = ()
) -> DataFrame:
    """Greedily select up to `count` cities by revenue, each more than `min_zip_gap` from all earlier picks.

    Adds `pick_no`, the selection order. Distance is undefined for a city with a null prefix, so it can
    only be selected first, and is then the only pick. `per` lists grouping columns, such as a scenario,
    and selection runs independently per group; `min_zip_gap` may be one of these columns.

    Only the top city per prefix can be selected. This limits each group to `PREFIX_COUNT` + 1
    candidates regardless of input size, so a single array aggregate can iterate over them.
    """
    candidate = F.struct(
        (-F.col("total_revenue")).alias("shortfall"),
        *CITY_KEY,
        F.struct(cities.drop(*per).columns).alias("row"),
    )
    top_per_prefix = cities.groupBy(*per, "zip_prefix").agg(
        F.min(candidate).alias("contender")
    )
    sorted_candidates = top_per_prefix.groupBy(*per).agg(
        F.sort_array(F.collect_list("contender"))["row"].alias("field")
    )

    def append_if_eligible(acc: Column, city: Column) -> Column:
        exceeds_min_gap = F.forall(
            acc,
            lambda pick: F.abs(pick["zip_prefix"] - city["zip_prefix"]) > min_zip_gap,
        )
        return F.when(
            (F.size(acc) < count) & exceeds_min_gap, F.concat(acc, F.array(city))
        ).otherwise(acc)

    picks = sorted_candidates.select(
        *per,
        F.posexplode(F.aggregate("field", F.slice("field", 1, 0), append_if_eligible)),
    )
    return picks.select(*per, (F.col("pos") + 1).alias("pick_no"), "col.*")


def screen_cities(
    profiles: DataFrame, min_categories: int, min_zip_gap: int
) -> DataFrame:
    """Report why each city is or is not one of the two picks, and its revenue difference from the second pick."""
    picks = pick_sites(eligible_cities(profiles, min_categories), 2, min_zip_gap)

    def get_pick_value(pick_no: int, column: str) -> Column:
        return F.max(F.when(F.col("pick_no") == pick_no, F.col(column))).alias(column)

    reference_values = picks.agg(
        F.struct(get_pick_value(1, "zip_prefix"), get_pick_value(2, "total_revenue"))
    ).scalar()
    distance = F.abs(F.col("zip_prefix") - F.col("yardstick.zip_prefix"))
    selection_status = (
        F.when(F.col("has_reseller"), "reseller_city")
        .when(F.col("category_count") < min_categories, "too_few_categories")
        .when(F.col("pick_no").isNotNull(), F.format_string("pick_%d", "pick_no"))
        .when(distance.isNull(), "no_prefix")
        .when(distance <= min_zip_gap, "too_close")
        .otherwise("outranked")
    )
    revenue_diff = (F.col("total_revenue") - F.col("yardstick.total_revenue")).cast(
        MONEY_TOTAL
    )
    return (
        profiles.join(picks.select(*CITY_KEY, "pick_no"), list(CITY_KEY), "left")
        .withColumn("yardstick", reference_values)
        .select(
            *CITY_KEY,
            "total_revenue",
            selection_status.alias("verdict"),
            revenue_diff.alias("revenue_over_pick_2"),
        )
    )
