"""End-to-end site analysis, so that all reports use the same candidates and selected sites."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.operators.sales import CITY_KEY, get_consumer_orders, purchases
from bidyard.operators.sites import demand, resellers, selection, site_reports
from bidyard.operators.sites.criteria import DEFAULT_CRITERIA, SiteCriteria
from bidyard.scratch import materialize_all
from bidyard.sources.tables import Tables


class SiteAnalysis:
    """Site selection pipeline in which each step is a lazy DataFrame built from upstream steps.

    Use `keep` to materialize a step once when several outputs depend on it.
    """

    def __init__(self, tables: Tables, criteria: SiteCriteria = DEFAULT_CRITERIA):
        self.tables = tables
        self.criteria = criteria

    def keep(self, *steps: str) -> SiteAnalysis:
        """Materialize the named steps concurrently. Only steps built after this call reuse the results."""
        materialized = materialize_all(*[getattr(self, step) for step in steps])
        vars(self).update(zip(steps, materialized, strict=True))
        return self

    @cached_property
    def store_revenue(self) -> DataFrame:
        return resellers.store_revenue(self.tables)

    @cached_property
    def premises(self) -> DataFrame:
        return resellers.get_store_locations(self.tables, self.criteria.country)

    @cached_property
    def top_resellers(self) -> DataFrame:
        return resellers.top_resellers(
            self.store_revenue, self.premises, self.criteria.reseller_count
        )

    @cached_property
    def reseller_report(self) -> DataFrame:
        return resellers.reseller_report(
            self.store_revenue, self.premises, self.criteria.reseller_count
        )

    @cached_property
    def excluded(self) -> DataFrame:
        return resellers.excluded_cities(self.top_resellers, self.premises)

    @cached_property
    def orders_anywhere(self) -> DataFrame:
        return get_consumer_orders(self.tables)

    @cached_property
    def orders(self) -> DataFrame:
        return self.orders_anywhere.where(
            F.col("country_code") == self.criteria.country
        )

    @cached_property
    def purchases(self) -> DataFrame:
        return purchases(self.tables, self.orders_anywhere)

    @cached_property
    def demand(self) -> DataFrame:
        return demand.city_demand(self.orders)

    @cached_property
    def zips(self) -> DataFrame:
        return demand.city_zip_prefix(self.tables)

    @cached_property
    def coverage(self) -> DataFrame:
        return demand.city_category_coverage(self.purchases)

    @cached_property
    def profiles(self) -> DataFrame:
        return selection.profile_cities(
            self.demand, self.excluded, self.coverage, self.zips
        )

    @cached_property
    def eligible(self) -> DataFrame:
        return selection.eligible_cities(self.profiles, self.criteria.min_categories)

    @cached_property
    def ranking(self) -> DataFrame:
        return selection.rank_cities(self.eligible, self.criteria.ranking_length)

    @cached_property
    def picks(self) -> DataFrame:
        return selection.pick_sites(
            self.eligible, self.criteria.site_count, self.criteria.min_zip_gap
        )

    @cached_property
    def site_orders(self) -> DataFrame:
        return self.orders_anywhere.join(self.picks, list(CITY_KEY), "left_semi")

    @cached_property
    def category_breakdown(self) -> DataFrame:
        return site_reports.category_breakdown(self.tables, self.site_orders)

    @cached_property
    def yearly_trend(self) -> DataFrame:
        return site_reports.yearly_trend(
            self.site_orders, self.tables.order_headers, self.criteria.trend_years
        )
