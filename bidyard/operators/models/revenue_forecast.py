"""Top-down forecast of monthly revenue per city.

Most cities have too few orders to model as separate time series, so country-level revenue is
forecast from trend and seasonality and then allocated to cities. A city's share depends on its
recent orders, its average order value and the drift of its share over time. The last two are
shrunk towards the country-level values, with stronger shrinkage for cities with fewer orders.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.money import MONEY_TOTAL, clamp, ratio, total
from bidyard.operators.sales import CITY_KEY
from bidyard.scratch import materialize

# Half-life of the exponential decay used to weight orders by recency.
HALF_LIFE_YEARS = 2.0

# Prior strength for a city's average order value, in pseudo-orders at the country average.
VALUE_PRIOR_ORDERS = 50

# Prior standard deviation and hard limit for the difference between city and country annual growth rates.
DRIFT_PRIOR_STDDEV = 0.15
MAX_DRIFT = 1.0

# Prior strength for each calendar month's seasonal factor, in pseudo-observations exactly on the trend.
SEASON_PRIOR_MONTHS = 0.25

# Ridge penalty that shrinks the trend slope towards zero, in squared years.
TREND_PRIOR = 0.25

FIT_ITERATIONS = 50


def forecast_city_revenue(
    orders: DataFrame, first_month: date, horizon_months: int
) -> DataFrame:
    """Forecast `horizon_months` months of revenue from `first_month` for every city with an earlier order.

    Orders in the forecast period do not affect the forecast. They are only reported as `actual_revenue`.
    """
    forecast_start = F.lit(first_month.replace(day=1))
    month_offset = F.months_between(
        F.trunc(F.col("order_date").cast("date"), "month"), forecast_start
    ).cast("int")
    by_month = orders.groupBy(*CITY_KEY, month_offset.alias("month"))
    monthly_totals = materialize(
        by_month.agg(total("total_due").alias("revenue"), F.count("*").alias("orders"))
    )
    city_history = monthly_totals.where(F.col("month") < 0)
    # Only one row per calendar month is collected to the driver.
    country_history = dict(
        city_history.groupBy("month").agg(F.sum("revenue").cast("double")).collect()
    )
    country_forecast = F.lit(forecast_country(country_history, horizon_months)).cast(
        "array<double>"
    )
    return (
        _forecast_city_shares(city_history, years_ahead=horizon_months / 24)
        .select(
            *CITY_KEY,
            "share",
            F.posexplode(country_forecast).alias("month", "country_revenue"),
        )
        .join(monthly_totals, [*CITY_KEY, "month"], "left")
        .select(
            *CITY_KEY,
            F.add_months(forecast_start, "month").alias("month_start"),
            F.coalesce(F.col("revenue"), F.lit(0))
            .cast(MONEY_TOTAL)
            .alias("actual_revenue"),
            (F.col("share") * F.col("country_revenue")).alias("forecast_revenue"),
        )
    )


def forecast_country(history: dict[int, float], horizon_months: int) -> list[float]:
    """Forecast monthly revenue using a linear trend with multiplicative seasonality.

    `history` maps month offsets to revenue, with -1 as the last observed month. The trend and seasonal
    factors are fitted alternately on the full history. Shorter histories shrink both more towards a flat line.
    """
    past_months = np.arange(min(history, default=-1), 0)
    revenue = np.array([max(history.get(month, 0.0), 0.0) for month in past_months])
    weights = 2 ** (past_months / 12 / HALF_LIFE_YEARS)
    prior = SEASON_PRIOR_MONTHS * (np.average(revenue, weights=weights) or 1.0)
    mean_month = np.average(past_months, weights=weights)
    centered_years = (past_months - mean_month) / 12
    seasonality = np.ones(12)
    for _ in range(FIT_ITERATIONS):
        deseasonalized = revenue / seasonality[past_months % 12]
        level = np.average(deseasonalized, weights=weights)
        slope = (
            weights
            @ (centered_years * deseasonalized)
            / (weights @ centered_years**2 + TREND_PRIOR)
        )
        trend = (level + slope * centered_years).clip(min=0)
        observed, expected = (
            np.bincount(past_months % 12, weights * values, 12) + prior
            for values in (revenue, trend)
        )
        seasonality = observed / expected
    future_months = np.arange(horizon_months)
    return (
        (level + slope * (future_months - mean_month) / 12).clip(min=0)
        * seasonality[future_months % 12]
    ).tolist()


def _forecast_city_shares(city_history: DataFrame, years_ahead: float) -> DataFrame:
    """Forecast each city's `share` of country revenue `years_ahead` years after the history ends."""
    year_offset = F.col("month") / 12
    decay = F.pow(2.0, year_offset / HALF_LIFE_YEARS)
    weight = F.col("orders") * decay
    weighted_sums = F.struct(
        F.sum(weight).alias("orders"),
        F.sum(F.col("revenue") * decay).alias("revenue"),
        F.sum(weight * year_offset).alias("ages"),
        F.sum(weight * year_offset * year_offset).alias("squared_ages"),
    )
    city_stats = (
        city_history.groupBy(*CITY_KEY)
        .agg(weighted_sums.alias("own"))
        .withColumn("country", city_history.agg(weighted_sums).scalar())
    )

    def country_mean(field: str) -> Column:
        return ratio(F.col("country")[field], F.col("country.orders"))

    city_sums = F.col("own")
    mean_offset = country_mean("ages")
    offset_variance = country_mean("squared_ages") - mean_offset**2
    # A city with a growing share has more recent orders than the country, by drift * variance on average.
    drift = clamp(
        (city_sums["ages"] - city_sums["orders"] * mean_offset)
        / (city_sums["orders"] * offset_variance + DRIFT_PRIOR_STDDEV**-2),
        -MAX_DRIFT,
        MAX_DRIFT,
    )
    growth = F.exp(
        clamp(
            drift * (years_ahead - mean_offset) - drift**2 * offset_variance / 2,
            -10.0,
            10.0,
        )
    )
    order_value = (
        city_sums["revenue"] + VALUE_PRIOR_ORDERS * country_mean("revenue")
    ) / (city_sums["orders"] + VALUE_PRIOR_ORDERS)
    allocation_weights = city_stats.select(
        *CITY_KEY,
        F.greatest(city_sums["orders"] * growth * order_value, F.lit(0.0)).alias(
            "pull"
        ),
    )
    share = ratio(F.col("pull"), allocation_weights.agg(F.sum("pull")).scalar())
    return allocation_weights.select(
        *CITY_KEY, F.coalesce(share, F.lit(0.0)).alias("share")
    )
