"""Test that every job with an exact result matches its reference SQL or the sequential reference model."""

from __future__ import annotations

import re

import pytest

from bidyard.plans import (
    auction_reports,
    auction_reports_sql,
    call_log,
    live,
    live_sql,
    market_reports,
    market_reports_sql,
    procedures,
    procedures_sql,
    site_selection,
    site_selection_sql,
)
from tests.support import expected
from tests.support.tables import assert_matches_sql, assert_same_rows

SQL_BY_JOB = {
    procedures.add_products_to_auction: procedures_sql.ADD_PRODUCTS_TO_AUCTION_SQL,
    procedures.cancel_auctions: procedures_sql.CANCEL_AUCTIONS_SQL,
    procedures.bid_history: procedures_sql.BID_HISTORY_SQL,
    procedures.update_auction_status: procedures_sql.UPDATE_AUCTION_STATUS_SQL,
    procedures.repair_open_auctions: procedures_sql.REPAIR_OPEN_AUCTIONS_SQL,
    procedures.attach_rules: procedures_sql.ATTACH_RULES_SQL,
    procedures.check_listings: procedures_sql.CHECK_LISTINGS_SQL,
    procedures.price_listings: procedures_sql.PRICE_LISTINGS_SQL,
    procedures.current_prices: procedures_sql.CURRENT_PRICES_SQL,
    procedures.check_bids: procedures_sql.CHECK_BIDS_SQL,
    procedures.mark_outbid: procedures_sql.MARK_OUTBID_SQL,
    procedures.close_at_cap: procedures_sql.CLOSE_AT_CAP_SQL,
    procedures.expire_auctions: procedures_sql.EXPIRE_AUCTIONS_SQL,
    procedures.settle_bids: procedures_sql.SETTLE_BIDS_SQL,
    auction_reports.audit_integrity: auction_reports_sql.AUDIT_INTEGRITY_SQL,
    auction_reports.audit_settings: auction_reports_sql.AUDIT_SETTINGS_SQL,
    auction_reports.audit_bid_races: auction_reports_sql.AUDIT_BID_RACES_SQL,
    auction_reports.audit_auction_results: auction_reports_sql.AUDIT_AUCTION_RESULTS_SQL,
    auction_reports.dispatch_list: auction_reports_sql.DISPATCH_LIST_SQL,
    auction_reports.lead_intervals: auction_reports_sql.LEAD_INTERVALS_SQL,
    auction_reports.bidder_summary: auction_reports_sql.BIDDER_SUMMARY_SQL,
    auction_reports.rival_bidder_groups: auction_reports_sql.RIVAL_BIDDER_GROUPS_SQL,
    auction_reports.auction_demand_by_city: auction_reports_sql.AUCTION_DEMAND_BY_CITY_SQL,
    auction_reports.clearance_by_category: auction_reports_sql.CLEARANCE_BY_CATEGORY_SQL,
    auction_reports.relisting_candidates: auction_reports_sql.RELISTING_CANDIDATES_SQL,
    auction_reports.select_clearance_products: auction_reports_sql.SELECT_CLEARANCE_PRODUCTS_SQL,
    site_selection.recommend_store_sites: site_selection_sql.RECOMMEND_STORE_SITES_SQL,
    site_selection.top_resellers: site_selection_sql.TOP_RESELLERS_SQL,
    site_selection.top_resellers_counted_once: site_selection_sql.TOP_RESELLERS_COUNTED_ONCE_SQL,
    site_selection.reseller_report: site_selection_sql.RESELLER_REPORT_SQL,
    site_selection.excluded_cities: site_selection_sql.EXCLUDED_CITIES_SQL,
    site_selection.exclusion_costs: site_selection_sql.EXCLUSION_COSTS_SQL,
    site_selection.city_demand: site_selection_sql.CITY_DEMAND_SQL,
    site_selection.city_zip_prefix: site_selection_sql.CITY_ZIP_PREFIX_SQL,
    site_selection.city_category_coverage: site_selection_sql.CITY_CATEGORY_COVERAGE_SQL,
    site_selection.eligible_cities: site_selection_sql.ELIGIBLE_CITIES_SQL,
    site_selection.rank_cities: site_selection_sql.RANK_CITIES_SQL,
    site_selection.site_category_breakdown: site_selection_sql.SITE_CATEGORY_BREAKDOWN_SQL,
    site_selection.site_yearly_trend: site_selection_sql.SITE_YEARLY_TREND_SQL,
    site_selection.pick_spaced_sites: site_selection_sql.PICK_SPACED_SITES_SQL,
    site_selection.city_screening: site_selection_sql.CITY_SCREENING_SQL,
    site_selection.site_choice_sensitivity: site_selection_sql.SITE_CHOICE_SENSITIVITY_SQL,
    site_selection.site_choice_by_year: site_selection_sql.SITE_CHOICE_BY_YEAR_SQL,
    site_selection.metro_areas: site_selection_sql.METRO_AREAS_SQL,
    site_selection.metro_catchment: site_selection_sql.METRO_CATCHMENT_SQL,
    market_reports.city_growth: market_reports_sql.CITY_GROWTH_SQL,
    market_reports.city_customer_concentration: market_reports_sql.CITY_CUSTOMER_CONCENTRATION_SQL,
    market_reports.city_cross_selling: market_reports_sql.CITY_CROSS_SELLING_SQL,
    market_reports.city_demand_ignoring_case: market_reports_sql.CITY_DEMAND_IGNORING_CASE_SQL,
    market_reports.channel_category_sales: market_reports_sql.CHANNEL_CATEGORY_SALES_SQL,
    market_reports.reconcile_city_revenue: market_reports_sql.RECONCILE_CITY_REVENUE_SQL,
    live.stream_call_load: live_sql.STREAM_CALL_LOAD_SQL,
    live.stream_hot_products: live_sql.STREAM_HOT_PRODUCTS_SQL,
    live.stream_bidder_sessions: live_sql.STREAM_BIDDER_SESSIONS_SQL,
    live.stream_city_ranking: live_sql.STREAM_CITY_RANKING_SQL,
}

MODELLED_JOBS = [
    procedures.place_bids,
    call_log.replay_call_outcomes,
    call_log.replay_auctions,
    call_log.replay_bids,
    call_log.run_clearance_campaign,
    call_log.rejected_calls,
    call_log.bid_history_at_call_time,
    call_log.auction_daily_snapshots,
    call_log.sweep_delay,
    call_log.rule_change_impact,
    call_log.hourly_call_outcomes,
    live.stream_call_outcomes,
    live.stream_auction_board,
    live.stream_bid_ledger,
    live.stream_scheduled_settlement,
]

SLICED_JOBS = [
    procedures.cancel_auctions,
    procedures.bid_history,
    procedures.place_bids,
    call_log.replay_call_outcomes,
    call_log.bid_history_at_call_time,
    call_log.sweep_delay,
    auction_reports.audit_bid_races,
    auction_reports.lead_intervals,
    auction_reports.rival_bidder_groups,
    market_reports.city_customer_concentration,
]


def assert_job_matches_reference(spark, job, data_dir):
    if job in SQL_BY_JOB:
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])
    else:
        assert_same_rows(
            job(spark, data_dir), getattr(expected, job.__name__)(data_dir)
        )


@pytest.mark.parametrize("job", [*SQL_BY_JOB, *MODELLED_JOBS])
def test_job_matches_reference_on_sample_without_cross_joins_or_row_udfs(
    spark, job, sample, plans
):
    assert_job_matches_reference(spark, job, sample)
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.mark.parametrize("job", [*SQL_BY_JOB, *MODELLED_JOBS])
def test_job_matches_reference_on_edge_cases(spark, job, awkward):
    assert_job_matches_reference(spark, job, awkward)


@pytest.mark.parametrize("job", [*SQL_BY_JOB, *MODELLED_JOBS])
def test_job_matches_reference_on_empty_tables(spark, job, empty):
    assert_job_matches_reference(spark, job, empty)


@pytest.mark.parametrize("job", SLICED_JOBS)
def test_slicing_hot_groups_preserves_results(spark, job, awkward, small_slices):
    assert_job_matches_reference(spark, job, awkward)


def test_replay_handles_sweeps_and_settings_versions_above_inline_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("bidyard.functions.timeline.MAX_INLINE_ENTRIES", 2)
    assert_job_matches_reference(spark, call_log.replay_bids, awkward)
