"""Views of the sales tables shared by the auction and site reports.

Rows with an unknown customer, address or state are dropped from any view that requires that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.sources.tables import Tables

# Cities are keyed by exact city and state name. Identical names in different countries share a key.
CITY_KEY = ("city", "state_name")

DEFAULT_COUNTRY = "US"

# The product categories that a shop would stock.
BIKES = "Bikes"
CLOTHING = "Clothing"
ACCESSORIES = "Accessories"
SHOP_CATEGORIES = (BIKES, CLOTHING, ACCESSORIES)

UNCATEGORIZED = "Uncategorized"

INDIVIDUAL = "individual"
RESELLER = "reseller"


def get_individual_customers(customers: DataFrame) -> DataFrame:
    """Return the IDs of customers who are not associated with a store."""
    return customers.where(F.col("store_id").isNull()).select("customer_id")


def classify_customers(customers: DataFrame) -> DataFrame:
    customer_kind = F.when(F.col("store_id").isNull(), INDIVIDUAL).otherwise(RESELLER)
    return customers.select("customer_id", customer_kind.alias("customer_kind"))


def with_categories(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Add `category_name` to products. It is null if the subcategory is missing or unknown."""
    return products.join(
        subcategories.select("subcategory_id", "category_name"),
        "subcategory_id",
        "left",
    )


def get_categorized_lines(tables: Tables, how: str = "inner") -> DataFrame:
    """Return order lines with their `category_name`. A 'left' join keeps lines with unknown products."""
    categories = with_categories(tables.products, tables.subcategories).select(
        "product_id", "category_name"
    )
    return tables.order_details.join(categories, "product_id", how)


def get_addresses_with_state(tables: Tables, country: str | None = None) -> DataFrame:
    """Return addresses with their state name and country code, optionally filtered by `country`."""
    states = tables.state_provinces
    if country is not None:
        states = states.where(F.col("country_code") == country)
    return tables.addresses.join(states, "state_id").select(
        "address_id", *CITY_KEY, "country_code", "postal_code"
    )


def get_consumer_orders(tables: Tables, country: str | None = None) -> DataFrame:
    """Return individual customers' orders with their shipping city, optionally filtered by `country`."""
    ship_addresses = get_addresses_with_state(tables, country).withColumnRenamed(
        "address_id", "ship_address_id"
    )
    return (
        tables.order_headers.join(
            get_individual_customers(tables.customer_accounts),
            "customer_id",
            "left_semi",
        )
        .join(ship_addresses, "ship_address_id")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "total_due",
            *CITY_KEY,
            "country_code",
        )
    )


def purchases(tables: Tables, orders: DataFrame) -> DataFrame:
    """Join the order lines from `get_categorized_lines` to `orders`."""
    return get_categorized_lines(tables).join(orders, "order_id")


def get_latest_ship_addresses(orders: DataFrame) -> DataFrame:
    """Return the shipping `address_id` of each customer's latest order."""
    latest_order = F.max(F.struct("order_date", "order_id", "ship_address_id"))
    return orders.groupBy("customer_id").agg(
        latest_order["ship_address_id"].alias("address_id")
    )


def latest_order_year(orders: DataFrame) -> Column:
    """Return the latest order year across all customers and destinations, as a scalar subquery."""
    return orders.agg(F.year(F.max("order_date"))).scalar()
