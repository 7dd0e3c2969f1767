"""Store site selection jobs, covering both the individual steps and the end-to-end pipeline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.operators.sales import CITY_KEY
from bidyard.operators.sites import metros, resellers, scenarios, scoring, selection
from bidyard.operators.sites.analysis import SiteAnalysis
from bidyard.operators.sites.criteria import DEFAULT_CRITERIA, SiteCriteria
from bidyard.scratch import materialize
from bidyard.sources.store import TableStore
from bidyard.sources.tables import Folders, Tables

ROLLOUT_CRITERIA = replace(DEFAULT_CRITERIA, site_count=10)


def recommend_store_sites(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    criteria: SiteCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Select two well-separated cities for new stores and publish the selection, candidates and five reports."""
    store = TableStore(spark, output_dir)
    store.publish(
        replace=build_site_outputs(_build_analysis(spark, data_dir, criteria))
    )
    return store.read("recommend_store_sites")


def build_site_outputs(analysis: SiteAnalysis) -> dict[str, DataFrame]:
    """Return all output tables keyed by name, computing the candidates and selected sites only once."""
    analysis.keep("orders_anywhere", "store_revenue", "premises", "zips").keep(
        "eligible"
    ).keep("picks")
    return {
        "eligible_cities": analysis.eligible,
        "recommend_store_sites": analysis.picks,
        "reseller_report": analysis.reseller_report,
        "excluded_cities": analysis.excluded.orderBy(*CITY_KEY),
        "rank_cities": analysis.ranking,
        "site_category_breakdown": analysis.category_breakdown,
        "site_yearly_trend": analysis.yearly_trend,
    }


def top_resellers(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Rank the top resellers by revenue weighted by domestic address count, as the site analysis does."""
    ranked_df = _build_analysis(spark, data_dir, criteria).top_resellers
    return ranked_df.select(
        "store_id",
        "store_rank",
        F.col("address_count").alias("us_addresses"),
        "ranked_revenue",
    )


def top_resellers_counted_once(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Rank the top resellers by unweighted revenue and flag whether each is also in the weighted top list."""
    analysis = _build_analysis(spark, data_dir, criteria)
    return resellers.compare_rankings(
        analysis.store_revenue, analysis.premises, criteria.reseller_count
    )


def reseller_report(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Report the top (reseller, city) pairs by sales."""
    return _build_analysis(spark, data_dir, criteria).reseller_report


def excluded_cities(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """List the cities excluded from site selection because a top reseller has an address there."""
    return _build_analysis(spark, data_dir, criteria).excluded.orderBy(*CITY_KEY)


def exclusion_costs(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Compare protected wholesale revenue with forgone retail demand for each excluded city."""
    analysis = _build_analysis(spark, data_dir, criteria)
    return resellers.exclusion_costs(
        analysis.top_resellers, analysis.premises, analysis.demand
    )


def city_demand(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Aggregate consumer revenue, customer count, order count and average order value by city."""
    return _build_analysis(spark, data_dir, criteria).demand


def city_zip_prefix(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find each city's most frequent three-digit ZIP prefix, used as a proxy for its location."""
    return _build_analysis(spark, data_dir).zips


def city_category_coverage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the distinct product categories purchased by consumers in each city."""
    return _build_analysis(spark, data_dir).coverage


def eligible_cities(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """List the candidate cities, which have no top reseller and meet the minimum consumer category coverage."""
    return _build_analysis(spark, data_dir, criteria).keep("orders_anywhere").eligible


def rank_cities(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Report the top candidate cities by consumer revenue."""
    return _build_analysis(spark, data_dir, criteria).keep("orders_anywhere").ranking


def site_category_breakdown(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Report consumer spending on bikes, clothing and accessories in the recommended cities."""
    return (
        _build_analysis(spark, data_dir, criteria)
        .keep("orders_anywhere")
        .keep("picks")
        .category_breakdown
    )


def site_yearly_trend(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Report orders and revenue in the recommended cities for the latest calendar years in the data."""
    return (
        _build_analysis(spark, data_dir, criteria)
        .keep("orders_anywhere")
        .keep("picks")
        .yearly_trend
    )


def pick_spaced_sites(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = ROLLOUT_CRITERIA
) -> DataFrame:
    """Select sites for a ten-store rollout, each in a different metro area."""
    return _build_analysis(spark, data_dir, criteria).picks.select(
        "pick_no", *CITY_KEY, "zip_prefix", "total_revenue"
    )


def city_screening(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Report why each city was selected or rejected, and the opportunity cost of rejecting it."""
    profiles_df = _build_analysis(spark, data_dir, criteria).keep("profiles").profiles
    return selection.screen_cities(
        profiles_df, criteria.min_categories, criteria.min_zip_gap
    )


def site_choice_sensitivity(
    spark: SparkSession,
    data_dir: Folders,
    reseller_counts: tuple[int, ...] = (10, 30, 100),
    min_categories: tuple[int, ...] = (2, 3, 4),
    min_zip_gaps: tuple[int, ...] = (10, 20, 50),
) -> DataFrame:
    """Run site selection for every combination of thresholds to measure its sensitivity to them."""
    return scenarios.compute_selection_sensitivity(
        _build_analysis(spark, data_dir), reseller_counts, min_categories, min_zip_gaps
    )


def site_choice_by_year(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Backtest site selection as of each year end and report each selected city's revenue in the following year."""
    return scenarios.backtest_selection_by_year(
        _build_analysis(spark, data_dir, criteria)
    )


def score_sites_all_criteria(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Rank the candidate cities by a composite score of revenue, spread, customer base, growth and cycling.

    The cycling score uses `cycling_ratings`, falling back to bike sales if the table or a city's rating is missing.
    """
    tables = Tables(spark, data_dir)
    ratings_df = tables.cycling_ratings if "cycling_ratings" in tables else None
    return scoring.score_sites(SiteAnalysis(tables, criteria), ratings_df)


def metro_areas(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Cluster all cities with demand into metro areas, using the highest-revenue cities as hubs."""
    analysis = _build_analysis(spark, data_dir, criteria)
    return metros.metro_areas(
        materialize(analysis.demand.join(analysis.zips, list(CITY_KEY))),
        criteria.min_zip_gap,
    )


def metro_catchment(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Aggregate demand and reseller conflicts in the metro area around each candidate city."""
    analysis = (
        _build_analysis(spark, data_dir, criteria)
        .keep("zips", "excluded")
        .keep("profiles")
    )
    reseller_cities_df = analysis.excluded.join(analysis.zips, list(CITY_KEY))
    return metros.metro_catchment(
        analysis.eligible, analysis.profiles, reseller_cities_df, criteria.min_zip_gap
    )


def _build_analysis(
    spark: SparkSession, data_dir: Folders, criteria: SiteCriteria = DEFAULT_CRITERIA
) -> SiteAnalysis:
    return SiteAnalysis(Tables(spark, data_dir), criteria)
