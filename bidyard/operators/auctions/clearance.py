"""Clearance product selection and reports on clearance auction performance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.clock import moment
from bidyard.functions.joins import join_aggregated
from bidyard.functions.money import ratio, total
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.listings import listing_error, flag_listed_products
from bidyard.operators.auctions.rules import is_active, is_finished, is_on_sale, is_sold
from bidyard.operators.auctions.settlement import has_timed_out
from bidyard.operators.sales import UNCATEGORIZED, with_categories

# Lead time between listing the old stock for auction and the launch of the new model.
CLEARANCE_NOTICE = timedelta(weeks=2)


def due_launches(
    launches: DataFrame,
    timestamps: Sequence[datetime],
    notice: timedelta = CLEARANCE_NOTICE,
) -> DataFrame:
    """Return each product's earliest launch between `as_of` and `as_of + notice`, for each `as_of` in `timestamps`."""
    as_of = F.col("as_of")
    candidates = launches.where(
        F.col("launch_date").between(
            moment(min(timestamps)), moment(max(timestamps) + notice)
        )
    )
    return (
        candidates.withColumn("as_of", F.explode(F.array(*map(moment, timestamps))))
        .where(F.col("launch_date").between(as_of, as_of + notice))
        .groupBy("product_id", "as_of")
        .agg(F.min("launch_date").alias("launch_date"))
    )


def select_clearance_products(
    launches: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    auctions: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return known products whose successor is due at `as_of`, with the `error_code` that listing them would give."""
    catalogue = with_categories(flag_listed_products(products, auctions), subcategories)
    error = listing_error(F.col("listed"))
    return catalogue.join(due_launches(launches, [as_of]), "product_id").select(
        "product_id",
        "launch_date",
        F.coalesce(F.col("category_name"), F.lit(UNCATEGORIZED)).alias("category_name"),
        "list_price",
        error.alias("error_code"),
        error.isNull().alias("listable"),
    )


def clearance_by_category(
    auctions: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Aggregate units sold, revenue and the share of list price recovered by year and category."""
    status = F.col("auction_status")
    is_priced_sale = is_sold() & F.col("list_price").isNotNull()
    return (
        auctions.join(with_categories(products, subcategories), "product_id", "left")
        .fillna({"category_name": UNCATEGORIZED})
        .groupBy(F.year("start_date").alias("campaign_year"), "category_name")
        .agg(
            F.count("*").alias("auction_count"),
            F.count_if(is_sold()).alias("sold"),
            F.count_if(is_sold() & (status == terms.FINISHED_BY_PRICE)).alias(
                "sold_at_cap"
            ),
            F.count_if(is_finished() & ~is_sold()).alias("unsold"),
            F.count_if(status == terms.CANCELLED).alias("cancelled"),
            total("last_bid_price", where=is_sold()).alias("revenue"),
            ratio(
                total("last_bid_price", is_priced_sale),
                total("list_price", is_priced_sale),
            ).alias("recovery_rate"),
        )
    )


def relisting_candidates(auctions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products eligible for relisting whose most recent auctions ended without a sale."""
    sort_key = F.struct("start_date", "auction_id")
    is_failed = (F.col("auction_status") == terms.CANCELLED) | (
        has_timed_out() & F.col("last_bid_price").isNull()
    )
    eligible_products = (
        auctions.groupBy("product_id")
        .agg(
            F.max(F.when(~is_failed, sort_key)).alias("last_break"),
            F.bool_or(is_active()).alias("listed"),
        )
        .where(~F.col("listed"))
        .join(products.where(is_on_sale()), "product_id", "left_semi")
    )
    return (
        join_aggregated(
            auctions.where(is_failed), eligible_products, "product_id", "inner"
        )
        .where(F.col("last_break").isNull() | (sort_key > F.col("last_break")))
        .groupBy("product_id")
        .agg(
            F.max(sort_key)["auction_id"].alias("last_auction_id"),
            F.count("*").alias("failed_in_a_row"),
            F.min("start_date").alias("failing_since"),
            F.min("initial_bid_price").alias("lowest_opening_price"),
        )
    )
