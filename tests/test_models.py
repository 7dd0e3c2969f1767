"""Test that the models beat simple baselines on held-out data without label leakage."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bidyard.operators.models import listing_outcomes, revenue_forecast
from bidyard.operators.models.city_segments import SHARE_COLUMNS, segment_cities
from bidyard.operators.sales import get_consumer_orders
from bidyard.plans import predictions
from bidyard.plans.market_reports_sql import CATEGORIZED_LINES, US_ORDERS
from bidyard.sources.tables import Tables
from tests.support.tables import assert_same_rows, run_query, to_tuples, write_tables

SOLD_PREDICATE = "auction_status IN ('FINISHED by TIME', 'FINISHED by PRICE') AND last_bid_price IS NOT NULL"
VALID_PRICE_RANGE_PREDICATE = (
    "0 <= initial_bid_price AND initial_bid_price < max_bid_price"
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def history(request, data_root):
    return str(data_root / request.param)


def join_with_sql_result(df, data_dir: str, sql: str) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().merge(run_query(data_dir, sql).to_pandas(), how="left")
    )


def test_sale_probabilities_meet_auc_threshold(spark, history):
    scored = (
        predictions.predict_auction_sale(spark, history).dropna().toArrow().to_pandas()
    )
    num_sold = scored.sold.sum()
    num_unsold = (~scored.sold).sum()
    auc = (
        scored.sale_probability.rank()[scored.sold].sum()
        - num_sold * (num_sold + 1) / 2
    ) / (num_sold * num_unsold)
    assert auc >= 0.8


def test_closing_price_model_beats_mean_price_to_cap_ratio_baseline(spark, history):
    training_sql = f"FROM auctions WHERE year(start_date) < 2023 AND {SOLD_PREDICATE} AND {VALID_PRICE_RANGE_PREDICATE}"
    [(mean_ratio,)] = to_tuples(
        run_query(history, f"SELECT avg(last_bid_price / max_bid_price) {training_sql}")
    )
    scored = join_with_sql_result(
        predictions.predict_closing_price(spark, history).dropna(),
        history,
        "FROM auctions",
    )
    actual = (scored.actual_price / scored.max_bid_price).astype(float)
    predicted = (scored.predicted_price / scored.max_bid_price).astype(float)
    assert (predicted - actual).abs().mean() <= 0.8 * (mean_ratio - actual).abs().mean()


@pytest.mark.parametrize("year", [2023, 2024])
def test_forecast_beats_seasonal_naive_baseline(spark, history, year):
    sql = f"""
        SELECT city, state_name, (date_trunc('month', order_date) + INTERVAL 1 YEAR)::DATE AS month_start,
               sum(total_due)::DOUBLE AS year_before
        FROM {US_ORDERS} GROUP BY ALL
    """
    scored = join_with_sql_result(
        predictions.forecast_city_revenue(spark, history, date(year, 1, 1)),
        history,
        sql,
    ).fillna(0)
    actual = scored.actual_revenue.astype(float)
    assert np.linalg.norm(scored.forecast_revenue - actual) <= 0.9 * np.linalg.norm(
        scored.year_before - actual
    )
    assert scored.forecast_revenue.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_segments_are_compact_and_cities_are_assigned_to_nearest_centroid(
    spark, history
):
    cities = predictions.segment_cities(spark, history).toArrow().to_pandas()
    centroids = cities.groupby("segment")[SHARE_COLUMNS].mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.bikes_share.is_monotonic_decreasing
    )
    points = cities[SHARE_COLUMNS].to_numpy()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[cities.index, cities.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_distances.sum() <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "model", [listing_outcomes.predict_sale, listing_outcomes.predict_closing_price]
)
def test_scored_auction_outcomes_do_not_leak_into_predictions(spark, sample, model):
    tables = Tables(spark, sample)
    is_training = F.year("start_date") < 2023
    masked_auctions_df = tables.auctions.withColumns(
        {
            "auction_status": F.when(is_training, F.col("auction_status")).otherwise(
                "Active"
            ),
            "last_bid_price": F.when(is_training, F.col("last_bid_price")),
        }
    )
    full_predictions_df, masked_predictions_df = (
        model(
            auctions_df, tables.products, tables.subcategories, datetime(2023, 1, 1)
        ).drop("sold", "actual_price")
        for auctions_df in (tables.auctions, masked_auctions_df)
    )
    assert_same_rows(full_predictions_df, masked_predictions_df)


def test_future_orders_do_not_leak_into_forecast(spark, sample):
    orders_df = get_consumer_orders(Tables(spark, sample), "US")
    full_forecast_df, past_only_forecast_df = (
        revenue_forecast.forecast_city_revenue(input_df, date(2024, 1, 1), 10).drop(
            "actual_revenue"
        )
        for input_df in (orders_df, orders_df.where(F.year("order_date") < 2024))
    )
    assert_same_rows(full_forecast_df, past_only_forecast_df)


@pytest.mark.parametrize("year", [2000, 2023])
def test_every_listing_gets_in_range_prediction_even_without_training_data(
    spark, awkward, year
):
    holdout_sql = f"FROM auctions WHERE year(start_date) >= {year}"
    probabilities = (
        predictions.predict_auction_sale(spark, awkward, datetime(year, 1, 1))
        .toArrow()
        .to_pandas()
    )
    assert (
        len(probabilities) == len(run_query(awkward, holdout_sql))
        and probabilities.sale_probability.between(0, 1).all()
    )
    prices = join_with_sql_result(
        predictions.predict_closing_price(spark, awkward, datetime(year, 1, 1)),
        awkward,
        holdout_sql,
    )
    assert len(prices) == len(
        run_query(awkward, f"{holdout_sql} AND {VALID_PRICE_RANGE_PREDICATE}")
    )
    assert prices.predicted_price.between(
        prices.initial_bid_price, prices.max_bid_price
    ).all()


def test_constant_features_predict_base_rate_even_for_unseen_category(spark, tmp_path):
    def make_auction(
        auction_id: int, product_id: int, year: int, price: Decimal | None
    ) -> tuple:
        dates = datetime(year, 11, 1), datetime(year, 11, 8)
        return (
            auction_id,
            product_id,
            Decimal(50),
            price,
            *dates,
            "FINISHED by TIME",
            Decimal(100),
        )

    training_rows = [
        make_auction(i, 1, 2022, [None, Decimal(60), Decimal(70), Decimal(80)][i % 4])
        for i in range(40)
    ]
    data_dir = write_tables(
        tmp_path,
        auctions=[
            *training_rows,
            make_auction(40, 1, 2023, None),
            make_auction(41, 2, 2023, None),
        ],
        products=[{"product_id": 1, "list_price": Decimal(100), "subcategory_id": 1}],
        subcategories=[(1, None, 1, "Bikes")],
    )
    probabilities = [
        row.sale_probability
        for row in predictions.predict_auction_sale(spark, data_dir).collect()
    ]
    assert probabilities == pytest.approx([0.75, 0.75], abs=0.01)
    prices = [
        float(row.predicted_price)
        for row in predictions.predict_closing_price(spark, data_dir).collect()
    ]
    assert prices == pytest.approx([70, 70], abs=0.5)


def test_every_city_has_finite_forecast_and_correct_actual_revenue(spark, awkward):
    sql = f"""
        SELECT city, state_name, month_start, sum(if(date_trunc('month', order_date) = month_start, total_due, 0))
        FROM (SELECT *, make_date(2024, unnest(range(1, 11)), 1) AS month_start FROM {US_ORDERS})
        GROUP BY ALL HAVING min(year(order_date)) < 2024
    """
    forecast_df = predictions.forecast_city_revenue(spark, awkward)
    assert_same_rows(
        forecast_df.where("forecast_revenue BETWEEN 0 AND 1e9").drop(
            "forecast_revenue"
        ),
        run_query(awkward, sql),
    )


def test_shares_are_computed_from_order_lines_in_three_retail_categories(
    spark, awkward
):
    sql = f"""
        SELECT city, state_name, avg((category_name = 'Bikes')::INT), avg((category_name = 'Clothing')::INT),
               avg((category_name = 'Accessories')::INT)
        FROM {US_ORDERS} JOIN {CATEGORIZED_LINES} USING (order_id) WHERE category_name <> 'Components' GROUP BY ALL
    """
    assert_same_rows(
        predictions.segment_cities(spark, awkward).drop("segment"),
        run_query(awkward, sql),
    )


def test_assigns_one_segment_per_distinct_point_when_fewer_than_k(spark):
    shares_df = spark.createDataFrame(
        [(0.0, 1.0, 0.0), (1.0, 0.0, 0.0), (1.0, 0.0, 0.0)], SHARE_COLUMNS
    )
    assert_same_rows(
        segment_cities(shares_df, 4).select("bikes_share", "segment"),
        [(0.0, 1), (1.0, 0), (1.0, 0)],
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_auction_sale,
        predictions.predict_closing_price,
        predictions.forecast_city_revenue,
        predictions.segment_cities,
    ],
)
def test_empty_tables_produce_no_rows(spark, job, empty):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("examples", [2, 19, 20])
def test_sale_model_fits_small_training_sets(spark, tmp_path, examples):
    def make_auction(auction_id: int, year: int) -> tuple:
        initial_price, closing_price = [
            (Decimal(10), Decimal(20 + auction_id)),
            (Decimal(90), None),
        ][auction_id % 2]
        dates = datetime(year, 11, 1), datetime(year, 11, 8)
        return (
            auction_id,
            1,
            initial_price,
            closing_price,
            *dates,
            "FINISHED by TIME",
            Decimal(100),
        )

    training_rows = [make_auction(i, 2022) for i in range(examples)]
    data_dir = write_tables(
        tmp_path,
        auctions=[*training_rows, make_auction(40, 2023), make_auction(41, 2023)],
    )
    probabilities = [
        row.sale_probability
        for row in sorted(predictions.predict_auction_sale(spark, data_dir).collect())
    ]
    assert probabilities == pytest.approx([1, 0], abs=0.05)


@pytest.mark.parametrize("length", [1, 11, 23, 24, 35])
def test_every_historical_month_affects_forecast(length):
    history = dict.fromkeys(range(-length, 0), 100.0)
    assert revenue_forecast.forecast_country(history, 12) == pytest.approx([100] * 12)
    for month in history:
        assert revenue_forecast.forecast_country(
            {**history, month: 200.0}, 12
        ) != pytest.approx([100] * 12, abs=1)


def test_seasonal_effect_increases_with_history_length():
    def compute_june_to_may_ratio(num_months: int) -> float:
        history = {
            month: 200.0 if month % 12 == 5 else 100.0
            for month in range(-num_months, 0)
        }
        may, june = revenue_forecast.forecast_country(history, 6)[-2:]
        return june / may

    assert (
        1.5
        < compute_june_to_may_ratio(12)
        < compute_june_to_may_ratio(23)
        < compute_june_to_may_ratio(48)
        < 2
    )
    assert compute_june_to_may_ratio(23) == pytest.approx(
        compute_june_to_may_ratio(24), rel=0.01
    )
