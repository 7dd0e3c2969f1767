"""Predict whether a listing will sell, and at what price, from earlier campaigns.

Both models use only features known at listing time: the ratio of opening price to price cap, the
cap, the duration and the category. They train on auctions started before a cutoff and score the rest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.clock import moment, seconds_between
from bidyard.functions.money import MONEY, clamp, ratio
from bidyard.operators.auctions.rules import is_finished, is_sold
from bidyard.operators.sales import UNCATEGORIZED, with_categories
from bidyard.scratch import materialize

SECONDS_PER_DAY = 86_400

RIDGE_PENALTY = 0.001


def predict_sale(
    auctions: DataFrame, products: DataFrame, subcategories: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the `sale_probability` and actual outcome, if known, of auctions starting at or after `cutoff`.

    Listings that cannot accept a bid, because they open at their cap or have already expired,
    score 0. The rest are scored by logistic regression.
    """
    listings = _build_listing_features(auctions, products, subcategories).withColumn(
        "sold", F.when(is_finished(), is_sold())
    )
    accepts_bids = (F.col("initial_bid_price") < F.col("max_bid_price")) & (
        F.col("expire_date") >= F.col("start_date")
    )
    training_data = listings.where(
        _starts_before(cutoff) & is_finished() & accepts_bids
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
    )
    scored = _fit_and_score(
        estimator,
        training_data,
        F.col("sold").cast("double"),
        listings.where(~_starts_before(cutoff)),
    )
    probability = F.when(accepts_bids, F.col("prediction")).otherwise(0.0)
    return scored.select("auction_id", "sold", probability.alias("sale_probability"))


def predict_closing_price(
    auctions: DataFrame, products: DataFrame, subcategories: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the closing price, given a sale, of auctions that start at or after `cutoff` and open below their cap.

    A linear model predicts the price increase as a fraction of the range from opening price to cap.
    """
    opening_price = F.col("initial_bid_price")
    cap = F.col("max_bid_price")
    listings = _build_listing_features(
        auctions.where((opening_price >= 0) & (opening_price < cap)),
        products,
        subcategories,
    )
    normalized_increase = clamp(
        ratio(F.col("last_bid_price") - opening_price, cap - opening_price), 0.0, 1.0
    )
    estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    scored = _fit_and_score(
        estimator,
        listings.where(_starts_before(cutoff) & is_sold()),
        normalized_increase,
        listings.where(~_starts_before(cutoff)),
    )
    predicted_price = opening_price + (cap - opening_price) * clamp(
        F.col("prediction"), 0.0, 1.0
    ).cast("decimal(7,6)")
    return scored.select(
        "auction_id",
        F.when(is_sold(), F.col("last_bid_price")).alias("actual_price"),
        predicted_price.cast(MONEY).alias("predicted_price"),
    )


def _starts_before(cutoff: datetime) -> Column:
    return F.col("start_date") < moment(cutoff)


def _feature_expressions() -> dict[str, Column]:
    duration_days = (
        seconds_between(F.col("start_date"), F.col("expire_date")) / SECONDS_PER_DAY
    )
    return {
        "opening_share": clamp(
            ratio(F.col("initial_bid_price"), F.col("max_bid_price")), 0.0, 1.0
        ),
        "log_cap": F.log1p(
            F.greatest(F.col("max_bid_price").cast("double"), F.lit(0.0))
        ),
        "log_days": F.log1p(F.greatest(duration_days, F.lit(0.0))),
    }


def _build_listing_features(
    auctions: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    categories = with_categories(products, subcategories).select(
        "product_id", "category_name"
    )
    listings = auctions.join(categories, "product_id", "left").fillna(
        {"category_name": UNCATEGORIZED}
    )
    return listings.withColumns(_feature_expressions())


def _fit_and_score(
    estimator: Estimator, training_data: DataFrame, label: Column, listings: DataFrame
) -> DataFrame:
    """Fit `estimator` to a label in [0, 1] and add a `prediction` column to `listings`.

    With fewer than two distinct label values there is nothing to fit, so fall back to the smoothed label mean.
    """
    numeric_features = list(_feature_expressions())
    training_data = materialize(
        training_data.select(*numeric_features, "category_name", label.alias("label"))
    )
    row_count, label_sum, label_varies = training_data.agg(
        F.count("*"), F.sum("label"), F.min("label") < F.max("label")
    ).first()
    if not label_varies:
        return listings.withColumn(
            "prediction", F.lit(((label_sum or 0) + 0.5) / (row_count + 1))
        )
    stages = [
        StringIndexer(
            inputCol="category_name", outputCol="category_index", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="category_index", outputCol="category"),
        VectorAssembler(
            inputCols=[*numeric_features, "category"], outputCol="features"
        ),
        estimator,
    ]
    return Pipeline(stages=stages).fit(training_data).transform(listings)
