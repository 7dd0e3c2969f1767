"""Referential integrity checks for each order's customer, address and state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import flag_key_exists


def validate_orders(
    orders: DataFrame, customers: DataFrame, addresses: DataFrame, states: DataFrame
) -> DataFrame:
    """Add `order_year`, `city`, `postal_code` and a `reject_reason` for the first failed foreign key check."""
    ship_addresses = flag_key_exists(addresses, states, "state_id", "has_state").select(
        F.col("address_id").alias("ship_address_id"), "city", "postal_code", "has_state"
    )
    reason = (
        F.when(~F.col("has_customer"), "unknown_customer")
        .when(F.col("has_state").isNull(), "unknown_address")
        .when(~F.col("has_state"), "unknown_state")
    )
    joined = flag_key_exists(orders, customers, "customer_id", "has_customer").join(
        ship_addresses, "ship_address_id", "left"
    )
    return joined.select(
        *orders.columns,
        F.year("order_date").alias("order_year"),
        "city",
        "postal_code",
        reason.alias("reject_reason"),
    )
