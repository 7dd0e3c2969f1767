"""Incrementally update the ranking of candidate cities as orders arrive.

Each order is processed once. The store holds running totals, including for excluded cities, since a
city re-enters with its full history when its reseller is no longer a top reseller. The ranking is
recomputed from those totals after each batch:

store_revenue    Revenue per store.
city_totals      Revenue, orders and customers per city.
city_buyers      Distinct (city, customer) pairs counted so far.
city_categories  Distinct (city, category) pairs purchased so far.
city_ranking     The resulting ranking.

Order lines are loaded once into `order_categories`. That table is sorted by order ID and
`city_buyers` by customer ID, so each batch can skip data outside its own key ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidyard.functions.joins import build_pruning_filter, union_by_name
from bidyard.functions.money import total
from bidyard.operators.sales import CITY_KEY, get_categorized_lines
from bidyard.operators.sites import running_demand
from bidyard.operators.sites.analysis import SiteAnalysis
from bidyard.operators.sites.criteria import DEFAULT_CRITERIA, SiteCriteria
from bidyard.operators.sites.demand import average_order_value, city_category_coverage
from bidyard.operators.sites.resellers import excluded_cities, top_resellers
from bidyard.operators.sites.selection import (
    eligible_cities,
    profile_cities,
    rank_cities,
)
from bidyard.scratch import materialize_all
from bidyard.sources.store import Release, TableStore
from bidyard.sources.tables import Tables
from bidyard.streaming.job import StreamJob


class CityRanking(StreamJob):
    """Ranks cities by joining the order stream to the static inputs in `tables`."""

    source = "order_headers"
    arrival_column = "loaded_at"

    def __init__(
        self,
        store: TableStore,
        tables: Tables,
        criteria: SiteCriteria = DEFAULT_CRITERIA,
    ):
        super().__init__(store)
        self.tables = tables
        self.criteria = criteria
        static_analysis = SiteAnalysis(tables, criteria)
        self._premises, self._zips = materialize_all(
            static_analysis.premises, static_analysis.zips
        )

    def release(self, batch: DataFrame) -> Release:
        batch_analysis = SiteAnalysis(
            self.tables.replace(order_headers=batch), self.criteria
        )
        get_table = self.store.get
        if "order_categories" not in self.store:
            order_categories = (
                get_categorized_lines(self.tables)
                .select("order_id", "category_name")
                .distinct()
            )
            self.store.publish(
                {"order_categories": order_categories.orderBy("order_id")}
            )
        order_lines = get_table("order_categories").where(
            build_pruning_filter(batch, "order_id")
        )
        buyers = get_table("city_buyers")
        if buyers is not None:
            buyers = buyers.where(build_pruning_filter(batch, "customer_id"))
        revenue = union_by_name(
            get_table("store_revenue"), batch_analysis.store_revenue
        )
        purchases = order_lines.join(batch_analysis.orders_anywhere, "order_id").select(
            *CITY_KEY, "category_name"
        )
        revenue, categories, flagged_orders = materialize_all(
            revenue.groupBy("store_id").agg(total("revenue").alias("revenue")),
            union_by_name(get_table("city_categories"), purchases).distinct(),
            running_demand.flag_new_customers(batch_analysis.orders, buyers),
        )
        totals = running_demand.merge_city_demand(
            get_table("city_totals"), flagged_orders, self.last_batch + 1
        )
        return Release(
            replace={
                "store_revenue": revenue,
                "city_totals": totals,
                "city_categories": categories,
                "city_ranking": self._rank(revenue, totals, categories),
            },
            append={
                "city_buyers": running_demand.get_new_customers(flagged_orders).orderBy(
                    "customer_id"
                )
            },
        )

    def _rank(
        self, revenue: DataFrame, totals: DataFrame, categories: DataFrame
    ) -> DataFrame:
        criteria = self.criteria
        excluded = excluded_cities(
            top_resellers(revenue, self._premises, criteria.reseller_count),
            self._premises,
        )
        demand = totals.withColumn("avg_order_value", average_order_value())
        profiles = profile_cities(
            demand, excluded, city_category_coverage(categories), self._zips
        )
        return rank_cities(
            eligible_cities(profiles, criteria.min_categories), criteria.ranking_length
        )
