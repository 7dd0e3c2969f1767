"""Input table schemas. All timestamps are timezone-naive and use the same reference clock."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bidyard.functions.money import MONEY, MULTIPLIER

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


AUCTION_CALLS = StructType(
    [
        _required("call_id", ID),
        _required("called_at", TIME),
        _required("logged_at", TIME),
        _required("op", TEXT),
        _optional("product_id", ID),
        _optional("customer_id", ID),
        _optional("amount", MONEY),
        _optional("expire_date", TIME),
        _optional("start_time", TIME),
        _optional("end_time", TIME),
        _optional("active_only", BooleanType()),
    ]
)

AUCTION_CONFIG = StructType(
    [
        _required("valid_from", TIME),
        _required("min_bid_increment", MONEY),
        _required("max_bid_multiplier", MULTIPLIER),
        _required("make_flag0_multiplier", MULTIPLIER),
        _required("make_flag1_multiplier", MULTIPLIER),
    ]
)

AUCTIONS = StructType(
    [
        _required("auction_id", ID),
        _required("product_id", ID),
        _required("initial_bid_price", MONEY),
        _optional("last_bid_price", MONEY),
        _required("start_date", TIME),
        _required("expire_date", TIME),
        _required("auction_status", TEXT),
        _required("max_bid_price", MONEY),
    ]
)

BIDS = StructType(
    [
        _required("bid_id", ID),
        _required("auction_id", ID),
        _required("customer_id", ID),
        _required("bid_value", MONEY),
        _required("bid_status", TEXT),
        _required("bid_date", TIME),
    ]
)

PRODUCTS = StructType(
    [
        _required("product_id", ID),
        _optional("product_name", TEXT),
        _required("list_price", MONEY),
        _optional("make_flag", BooleanType()),
        _optional("sell_end_date", TIME),
        _optional("discontinued_date", TIME),
        _optional("subcategory_id", ID),
    ]
)

SUBCATEGORIES = StructType(
    [
        _required("subcategory_id", ID),
        _optional("subcategory_name", TEXT),
        _required("category_id", ID),
        _required("category_name", TEXT),
    ]
)

CUSTOMER_ACCOUNTS = StructType(
    [_required("customer_id", ID), _optional("store_id", ID)]
)

STORE_ADDRESSES = StructType(
    [
        _required("store_id", ID),
        _required("store_name", TEXT),
        _required("address_id", ID),
        _optional("address_type", TEXT),
    ]
)

ADDRESSES = StructType(
    [
        _required("address_id", ID),
        _optional("address_line", TEXT),
        _required("city", TEXT),
        _required("state_id", ID),
        _required("postal_code", TEXT),
    ]
)

STATE_PROVINCES = StructType(
    [
        _required("state_id", ID),
        _required("state_name", TEXT),
        _required("country_code", TEXT),
    ]
)

ORDER_HEADERS = StructType(
    [
        _required("order_id", ID),
        _required("customer_id", ID),
        _required("ship_address_id", ID),
        _required("order_date", TIME),
        _required("total_due", MONEY),
        _required("loaded_at", TIME),
    ]
)

ORDER_DETAILS = StructType(
    [
        _required("order_id", ID),
        _required("product_id", ID),
        _optional("order_qty", IntegerType()),
        _required("line_total", DecimalType(25, 6)),
    ]
)

PRODUCT_LAUNCHES = StructType(
    [_required("product_id", ID), _optional("launch_date", TIME)]
)

CYCLING_RATINGS = StructType(
    [
        _required("city", TEXT),
        _required("state_name", TEXT),
        _optional("cycling_rating", DecimalType(5, 2)),
    ]
)

# Call log combined with lookup table change events. A change event has `logged_at` and one of the three structs.
CALLS_AND_CHANGES = StructType(
    [
        *AUCTION_CALLS.toNullable(),
        _optional("customer", CUSTOMER_ACCOUNTS.toNullable()),
        _optional("product", PRODUCTS.toNullable()),
        _optional("settings", AUCTION_CONFIG.toNullable()),
    ]
)

SCHEMAS = {
    "auction_calls": AUCTION_CALLS,
    "calls_and_changes": CALLS_AND_CHANGES,
    "auction_config": AUCTION_CONFIG,
    "auctions": AUCTIONS,
    "bids": BIDS,
    "products": PRODUCTS,
    "subcategories": SUBCATEGORIES,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "store_addresses": STORE_ADDRESSES,
    "addresses": ADDRESSES,
    "state_provinces": STATE_PROVINCES,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "product_launches": PRODUCT_LAUNCHES,
    "cycling_ratings": CYCLING_RATINGS,
}


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns."""
    return [field.name for field in schema if not field.nullable]
