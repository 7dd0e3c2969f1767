"""Jobs that train models on historical auctions and sales."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from bidyard.operators.models import city_segments, listing_outcomes, revenue_forecast
from bidyard.operators.sales import DEFAULT_COUNTRY, get_consumer_orders, purchases
from bidyard.plans.calendar import FORECAST_MONTHS, FORECAST_START, MODEL_CUTOFF
from bidyard.sources.tables import Folders, Tables


def predict_auction_sale(
    spark: SparkSession, data_dir: Folders, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Train on auctions before `cutoff` and predict the sale probability of later listings."""
    tables = Tables(spark, data_dir)
    return listing_outcomes.predict_sale(
        tables.auctions, tables.products, tables.subcategories, cutoff
    )


def predict_closing_price(
    spark: SparkSession, data_dir: Folders, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Train on auctions before `cutoff` and predict the closing price of later listings, assuming they sell."""
    tables = Tables(spark, data_dir)
    return listing_outcomes.predict_closing_price(
        tables.auctions, tables.products, tables.subcategories, cutoff
    )


def forecast_city_revenue(
    spark: SparkSession,
    data_dir: Folders,
    first_month: date = FORECAST_START,
    months: int = FORECAST_MONTHS,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Forecast each city's monthly consumer revenue, to assess whether demand will last."""
    orders = get_consumer_orders(Tables(spark, data_dir), country)
    return revenue_forecast.forecast_city_revenue(orders, first_month, months)


def segment_cities(
    spark: SparkSession,
    data_dir: Folders,
    segments: int = 4,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Cluster cities by the category mix of consumer purchases, to plan a store's product range."""
    tables = Tables(spark, data_dir)
    category_shares = city_segments.compute_category_shares(
        purchases(tables, get_consumer_orders(tables, country))
    )
    return city_segments.segment_cities(category_shares, segments)
