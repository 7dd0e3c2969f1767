"""Boundary tests for the site selection rules, using a small dataset with hand-computed results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidyard.operators.sites.analysis import SiteAnalysis
from bidyard.operators.sites.criteria import SiteCriteria
from bidyard.operators.sites.scoring import DEFAULT_WEIGHTS
from bidyard.plans import market_reports, site_selection
from bidyard.plans.site_selection_sql import ELIGIBLE_CITIES_SQL
from bidyard.sources.store import TableStore
from bidyard.sources.tables import Tables
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    run_query,
    to_tuples,
    write_tables,
)

SINGLE_RESELLER_CRITERIA = SiteCriteria(reseller_count=1)

CATEGORIES = ["Bikes", "Components", "Clothing", "Accessories"]
BIKES, COMPONENTS, CLOTHING, ACCESSORIES, OTHER = range(5)

ADDRESSES = [
    (1, "Alpha", 2, "90001"),
    (2, "Beta", 2, "92001"),
    (3, "Gamma", 2, "92101"),
    (4, "Delta", 1, "98001"),
    (5, "Alpha", 1, "98101"),
    (6, "Omega", 3, "V5K 0A1"),
    (7, "Thin", 2, "96001"),
    (8, "Echo", 1, "99001"),
    (9, "Alpha", 2, "90101"),
    (10, "NoZip", 2, "N/A"),
]

# id, customer, address, year, total due, line totals by product. Customers 1 to 3 are reseller accounts.
ORDERS = [
    (1, 1, 4, 2014, 600, {BIKES: 500}),
    (2, 2, 8, 2013, 1000, {BIKES: 900}),
    (3, 3, 6, 2013, 5000, {BIKES: 4500}),
    (4, 4, 1, 2011, 400, {BIKES: 300, CLOTHING: 20}),
    (5, 5, 1, 2013, 500, {ACCESSORIES: 30, OTHER: 5}),
    (6, 4, 2, 2013, 800, {BIKES: 700, CLOTHING: 10, ACCESSORIES: 10}),
    (7, 5, 3, 2012, 700, {BIKES: 500, CLOTHING: 10, COMPONENTS: 90}),
    (8, 4, 5, 2013, 2000, {BIKES: 1800, CLOTHING: 10, ACCESSORIES: 10}),
    (9, 5, 7, 2013, 3000, {BIKES: 2700, CLOTHING: 10, OTHER: 10}),
    (10, 4, 10, 2013, 750, {BIKES: 650, CLOTHING: 10, ACCESSORIES: 10}),
    (11, 5, 6, 2013, 4000, {BIKES: 3600, CLOTHING: 10, ACCESSORIES: 10}),
]


@pytest.fixture(scope="module")
def sales(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        state_provinces=[(1, "North", "US"), (2, "South", "US"), (3, "Abroad", "CA")],
        addresses=[(key, None, *rest) for key, *rest in ADDRESSES],
        store_addresses=[
            (100, "Twice", 4),
            (100, "Twice", 5),
            (101, "Once", 8),
            (102, "Foreign", 6),
        ],
        customer_accounts=[(1, 100), (2, 101), (3, 102), (4, None), (5, None)],
        subcategories=[(key, None, key, name) for key, name in enumerate(CATEGORIES)],
        products=[
            {"product_id": key, "list_price": Decimal(1), "subcategory_id": key}
            for key in range(5)
        ],
        order_headers=[
            (
                key,
                customer,
                address,
                datetime(year, 6, 1),
                Decimal(total_due),
                datetime(year, 6, 2),
            )
            for key, customer, address, year, total_due, _ in ORDERS
        ],
        order_details=[
            (order[0], product, 1, Decimal(amount))
            for order in ORDERS
            for product, amount in order[-1].items()
        ],
    )


@pytest.fixture(scope="module")
def reports(spark, sales, tmp_path_factory):
    reports_dir = str(tmp_path_factory.mktemp("reports"))
    site_selection.recommend_store_sites(spark, sales, reports_dir)
    site_selection.recommend_store_sites(
        spark, sales, reports_dir, SINGLE_RESELLER_CRITERIA
    )
    return TableStore(spark, reports_dir)


def test_store_with_two_addresses_is_double_counted_only_in_ranking(
    spark, sales, reports
):
    assert to_tuples(
        site_selection.top_resellers(spark, sales, SINGLE_RESELLER_CRITERIA)
    ) == [(100, 1, 2, 1200)]
    assert to_tuples(
        site_selection.top_resellers_counted_once(
            spark, sales, SINGLE_RESELLER_CRITERIA
        )
    ) == [(101, 1, 1000, False)]
    assert to_tuples(reports.read("reseller_report")) == [
        (1, 101, "Once", "Echo", "North", 1000)
    ]


def test_same_city_name_in_another_state_is_not_excluded(reports):
    assert_same_rows(
        reports.read("excluded_cities"), [("Alpha", "North"), ("Delta", "North")]
    )
    assert ("Alpha", "South", 900, 900, 2, 2, 450) in to_tuples(
        reports.read("eligible_cities")
    )


def test_any_three_categories_meet_category_threshold(reports):
    ranking_df = reports.read("rank_cities").select("revenue_rank", "city")
    assert to_tuples(ranking_df) == [
        (1, "Alpha"),
        (2, "Beta"),
        (3, "NoZip"),
        (4, "Gamma"),
    ]


def test_second_site_has_zip_prefix_and_exceeds_min_zip_gap(reports):
    assert to_tuples(
        reports.read("recommend_store_sites").select("pick_no", "city")
    ) == [(1, "Alpha"), (2, "Gamma")]


def test_category_without_sales_reports_zero(reports):
    expected_rows = [("Alpha", "South", 300, 20, 30), ("Gamma", "South", 500, 10, 0)]
    assert_same_rows(reports.read("site_category_breakdown"), expected_rows)


def test_reseller_order_shifts_trend_window(reports):
    expected_rows = [("Alpha", "South", 2013, 1, 500), ("Gamma", "South", 2012, 1, 700)]
    assert_same_rows(reports.read("site_yearly_trend"), expected_rows)


def test_selects_only_one_site_when_first_has_no_zip_prefix(spark, sales):
    tables = Tables(spark, sales)
    analysis = SiteAnalysis(
        tables.replace(
            addresses=tables.addresses.where("city NOT IN ('Alpha', 'Beta')")
        )
    )
    assert to_tuples(analysis.picks.select("pick_no", "city")) == [(1, "NoZip")]


def test_collated_city_names_match_case_insensitively(spark, sales):
    tables = Tables(spark, sales)
    city_variant = F.when(F.col("city") == "Beta", "ALPHA ").otherwise(F.col("city"))
    addresses_df = tables.addresses.withColumn(
        "city", F.collate(city_variant, "UTF8_LCASE_RTRIM")
    )
    assert (
        SiteAnalysis(tables.replace(addresses=addresses_df), SINGLE_RESELLER_CRITERIA)
        .picks.first()
        .total_revenue
        == 1700
    )


def test_thresholds_must_not_be_negative():
    with pytest.raises(ValueError, match="min_zip_gap"):
        SiteCriteria(min_zip_gap=-1)


def test_scores_reward_distance_customer_base_and_ratings(spark, sales, tmp_path):
    ratings = [
        ("Gamma", "South", Decimal("0.2")),
        (" GAMMA", "south", Decimal(30)),
        ("Beta", "South", Decimal(-1)),
    ]
    pq.write_table(
        make_arrow_table("cycling_ratings", ratings),
        tmp_path / "cycling_ratings.parquet",
    )
    scored_df = site_selection.score_sites_all_criteria(
        spark, [str(tmp_path), sales], SINGLE_RESELLER_CRITERIA
    )
    assert_same_rows(
        scored_df.select(
            "city",
            "revenue_score",
            "spread_score",
            "customers_score",
            "cycling_score",
            "cycling_basis",
        ),
        [
            ("Alpha", 1.0, 1.0, 1.0, 2 / 3, "bike_sales"),
            ("Beta", 8 / 9, 20 / 21, 41 / 81, 3 / 4, "bike_sales"),
            ("NoZip", 7.5 / 9, 0.0, 41 / 81, 1.0, "bike_sales"),
            ("Gamma", 7 / 9, 1.0, 41 / 81, 0.25, "rated"),
        ],
    )


def test_every_candidate_is_ranked_by_weighted_score(spark, awkward, small_slices):
    rows = (
        site_selection.score_sites_all_criteria(spark, awkward)
        .orderBy("site_rank")
        .collect()
    )
    candidates = {row[:2] for row in to_tuples(run_query(awkward, ELIGIBLE_CITIES_SQL))}
    assert {(row.city, row.state_name) for row in rows} == candidates
    assert [row.site_rank for row in rows] == list(range(1, len(candidates) + 1))
    assert rows == sorted(
        rows, key=lambda row: (-row.total_score, row.city, row.state_name)
    )
    for row in rows:
        scores = {name: row[f"{name}_score"] for name in DEFAULT_WEIGHTS}
        assert all(0 <= score <= 1 for score in scores.values())
        assert row.total_score == pytest.approx(
            sum(DEFAULT_WEIGHTS[name] * scores[name] for name in scores), abs=1e-6
        )


ALPHA, BETA, GAMMA, THIN, NO_ZIP = (
    (city, "South") for city in ("Alpha", "Beta", "Gamma", "Thin", "NoZip")
)
NORTH_ALPHA = ("Alpha", "North")

EXPECTED_SELECTION_REPORTS = {
    site_selection.exclusion_costs: [
        ("Delta", "North", 1, 1, 100, 600, 0),
        (*NORTH_ALPHA, 1, 1, 100, 600, 2000),
    ],
    site_selection.city_screening: [
        (*THIN, 3000, "too_few_categories", 2300),
        (*NORTH_ALPHA, 2000, "reseller_city", 1300),
        (*ALPHA, 900, "pick_1", 200),
        (*BETA, 800, "too_close", 100),
        (*NO_ZIP, 750, "no_prefix", 50),
        (*GAMMA, 700, "pick_2", 0),
    ],
    site_selection.site_choice_by_year: [
        (2012, 1, *GAMMA, 700, 0),
        (2013, 1, *NORTH_ALPHA, 2000, 0),
        (2013, 2, *ALPHA, 900, 0),
        (2014, 1, *ALPHA, 900, None),
        (2014, 2, *GAMMA, 700, None),
    ],
    site_selection.metro_areas: [
        (*THIN, 960, *THIN, 3000),
        (*NORTH_ALPHA, 981, *NORTH_ALPHA, 2000),
        (*ALPHA, 900, *ALPHA, 1700),
        (*BETA, 920, *ALPHA, 1700),
        (*NO_ZIP, None, *NO_ZIP, 750),
        (*GAMMA, 921, *GAMMA, 700),
    ],
    site_selection.metro_catchment: [
        (*ALPHA, 900, 2, 1700, 3, 0),
        (*BETA, 920, 3, 2400, 4, 0),
        (*GAMMA, 921, 2, 1500, 2, 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_SELECTION_REPORTS)
def test_selection_reports_match_expected_rows(spark, sales, job):
    assert_same_rows(
        job(spark, sales, SINGLE_RESELLER_CRITERIA), EXPECTED_SELECTION_REPORTS[job]
    )


def test_skipped_city_does_not_block_later_sites(spark, sales):
    criteria = SiteCriteria(reseller_count=1, min_categories=2, site_count=9)
    sites_df = site_selection.pick_spaced_sites(spark, sales, criteria)
    assert_same_rows(
        sites_df, [(1, *THIN, 960, 3000), (2, *ALPHA, 900, 900), (3, *GAMMA, 921, 700)]
    )


def test_cross_selling_requires_same_customer(spark, sales):
    result_df = market_reports.city_cross_selling(spark, sales).where(
        "state_name = 'South' AND city < 'C'"
    )
    assert_same_rows(result_df, [(*ALPHA, 1, 0, 1, 0, 0.0), (*BETA, 1, 1, 1, 1, 1.0)])


def test_channel_report_includes_categories_without_sales(spark, sales):
    rows = to_tuples(market_reports.channel_category_sales(spark, sales))
    assert len(rows) == 10 and set(rows) >= {
        ("reseller", "Bikes", 3, 3, 3, 5900),
        ("reseller", "Components", 0, 0, 0, 0),
        ("individual", "Components", 1, 1, 1, 90),
        ("individual", "Uncategorized", 2, 2, 1, 15),
    }
