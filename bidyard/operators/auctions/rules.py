"""Administrator settings and column expressions shared by the auction operators."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.functions.timeline import Timeline
from bidyard.operators.auctions import terms
from bidyard.sources.schemas import AUCTION_CONFIG

# The settings in effect until the administrator stores the first version.
DEFAULT_SETTINGS = {
    "min_bid_increment": Decimal("0.05"),
    "max_bid_multiplier": Decimal("1.00"),
    "make_flag0_multiplier": Decimal("0.75"),
    "make_flag1_multiplier": Decimal("0.50"),
}

# Auction duration when the listing does not specify an expiry.
DEFAULT_DURATION = timedelta(days=7)


def deduplicate_calls(calls: DataFrame, op: str, *columns: str) -> DataFrame:
    """Select the id, timestamp and given columns of each `op` call, dropping duplicate deliveries."""
    return (
        calls.where(F.col("op") == op)
        .select("call_id", "called_at", *columns)
        .distinct()
    )


def attach_rules(df: DataFrame, config: DataFrame, at: str = "called_at") -> DataFrame:
    """Add the settings in effect as of column `at`, plus `valid_from`, which is null when the defaults apply."""
    versioned = Timeline(config, ["valid_from"]).attach_latest(df, F.col(at))
    return versioned.withColumns({name: _or_default(name) for name in DEFAULT_SETTINGS})


def latest_settings(config: DataFrame) -> DataFrame:
    """Return a single row with the latest version of the settings, or the defaults if there is none."""
    latest = config.agg(
        F.max_by(F.struct(AUCTION_CONFIG.names), "valid_from").alias("version")
    )
    return latest.select("version.*").withColumns(
        {name: _or_default(name) for name in DEFAULT_SETTINGS}
    )


def get_rejected_calls(df: DataFrame) -> DataFrame:
    """Return rejected calls with their error messages. `df` must have `call_id`, `op` and `error_code`."""
    messages = F.create_map(
        [F.lit(item) for pair in terms.ERROR_MESSAGES.items() for item in pair]
    )
    return df.where(~is_accepted()).select(
        "call_id",
        "op",
        "error_code",
        messages[F.col("error_code")].alias("error_message"),
    )


def is_accepted() -> Column:
    return F.col("error_code").isNull()


def is_active() -> Column:
    """Check whether an auction is active. An expired auction stays active until a sweep closes it."""
    return F.col("auction_status") == terms.ACTIVE


def is_finished() -> Column:
    return F.col("auction_status").isin(*terms.FINISHED_STATUSES)


def is_sold() -> Column:
    return is_finished() & F.col("last_bid_price").isNotNull()


def is_on_sale() -> Column:
    """Check that a product has no sell end date or discontinued date. Even a future date takes it off sale."""
    return F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull()


def current_price() -> Column:
    return F.coalesce("last_bid_price", "initial_bid_price")


def bid_error(bid_value: Column, bid_time: Column, price: Column) -> Column:
    """Return the error code for a bid given the auction's current `price`, or null if the bid is valid.

    A bid at the cap is exempt from the minimum increment, since no higher bid is possible.
    """
    cap = F.col("max_bid_price")
    return (
        F.when(bid_time > F.col("expire_date"), terms.AUCTION_EXPIRED)
        .when(bid_value > cap, terms.BID_ABOVE_CAP)
        .when(bid_value <= price, terms.BID_NOT_ABOVE_PRICE)
        .when(
            (bid_value < price + F.col("min_bid_increment")) & (bid_value < cap),
            terms.BID_INCREMENT_TOO_SMALL,
        )
    )


def _or_default(name: str) -> Column:
    """Fall back to the default only when no settings version applies. Nulls in a stored version are preserved."""
    default = F.lit(DEFAULT_SETTINGS[name]).cast(AUCTION_CONFIG[name].dataType)
    return F.when(F.col("valid_from").isNull(), default).otherwise(F.col(name))
