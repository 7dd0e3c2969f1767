"""Validate and price listing calls, and open auctions for the accepted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import join_aggregated
from bidyard.functions.money import MONEY
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.rules import (
    DEFAULT_DURATION,
    attach_rules,
    deduplicate_calls,
    is_accepted,
    is_active,
    is_on_sale,
)


def check_listings(
    calls: DataFrame, products: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Validate each listing call independently, so multiple calls for the same product can all pass."""
    requests = (
        calls.where(F.col("op") == terms.LIST)
        .select("call_id", "product_id")
        .distinct()
    )
    joined = join_aggregated(
        requests, flag_listed_products(products, auctions), "product_id"
    )
    return joined.select(
        "call_id", "product_id", listing_error(F.col("listed")).alias("error_code")
    )


def price_listings(
    calls: DataFrame, products: DataFrame, config: DataFrame
) -> DataFrame:
    """Compute the opening price, cap and expiry of each listing call for a known product, eligible or not."""
    requests = attach_rules(
        deduplicate_calls(calls, terms.LIST, "product_id", "amount", "expire_date"),
        config,
    )
    priced = requests.join(products, "product_id").withColumns(listing_terms())
    return priced.select(
        "call_id", "product_id", "initial_bid_price", "max_bid_price", "expire_date"
    )


def open_auctions(
    calls: DataFrame, products: DataFrame, auctions: DataFrame, config: DataFrame
) -> DataFrame:
    """Evaluate listing calls in order. A product's first valid call opens an auction; later ones are rejected.

    Returns one row per call. The new auction's columns are null for rejected calls.
    """
    requests = attach_rules(
        deduplicate_calls(calls, terms.LIST, "product_id", "amount", "expire_date"),
        config,
    )
    first_calls = (
        calls.where(F.col("op") == terms.LIST)
        .groupBy("product_id")
        .agg(F.min(F.struct(*terms.CALL_ORDER))["call_id"].alias("first_call_id"))
    )
    requested_products = flag_listed_products(products, auctions).join(
        first_calls, "product_id"
    )
    is_listed = F.col("listed") | (
        is_on_sale() & (F.col("call_id") != F.col("first_call_id"))
    )
    validated = join_aggregated(requests, requested_products, "product_id").withColumn(
        "error_code", listing_error(is_listed)
    )
    auction_columns = {
        "auction_id": F.col("call_id"),
        "start_date": F.col("called_at"),
        **listing_terms(),
    }
    return validated.select(
        "call_id",
        "product_id",
        "error_code",
        *[
            F.when(is_accepted(), value).alias(name)
            for name, value in auction_columns.items()
        ],
    )


def append_auctions(auctions: DataFrame, listing_results: DataFrame) -> DataFrame:
    """Append the accepted calls from `open_auctions` to the auctions table."""
    initial_state = {
        "auction_status": F.lit(terms.ACTIVE),
        "last_bid_price": F.lit(None).cast(MONEY),
    }
    return auctions.unionByName(
        listing_results.where(is_accepted())
        .withColumns(initial_state)
        .select(auctions.columns)
    )


def listing_error(taken: Column) -> Column:
    """Return the error code for a listing call left-joined to its product. `taken` flags already listed products."""
    return (
        F.when(F.col("product_id").isNull(), terms.LISTING_WITHOUT_PRODUCT)
        .when(F.col("list_price").isNull(), terms.UNKNOWN_PRODUCT)
        .when(taken, terms.ALREADY_LISTED)
        .when(~is_on_sale(), terms.NOT_ON_SALE)
    )


def listing_terms() -> dict[str, Column]:
    """Return opening price, cap and expiry expressions for a listing call joined to its product and settings.

    Caller-supplied values are not validated. A product with a null `make_flag` is priced as if made in-house.
    """
    multiplier = F.when(~F.col("make_flag"), F.col("make_flag0_multiplier")).otherwise(
        F.col("make_flag1_multiplier")
    )
    return {
        "initial_bid_price": F.coalesce(
            F.col("amount"), (F.col("list_price") * multiplier).cast(MONEY)
        ),
        "max_bid_price": (F.col("list_price") * F.col("max_bid_multiplier")).cast(
            MONEY
        ),
        "expire_date": F.coalesce(
            F.col("expire_date"), F.col("called_at") + DEFAULT_DURATION
        ),
    }


def flag_listed_products(products: DataFrame, auctions: DataFrame) -> DataFrame:
    """Add a `listed` flag indicating whether a product has an active auction."""
    listed = (
        auctions.where(is_active())
        .select("product_id", F.lit(True).alias("listed"))
        .distinct()
    )
    return products.join(listed, "product_id", "left").fillna({"listed": False})
