"""Data quality audits for the stored auction tables. Parquet enforces no constraints, so these detect violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidyard.errors import TableIntegrityError
from bidyard.functions.clock import moment
from bidyard.functions.joins import flag_key_exists, join_aggregated, union_by_name
from bidyard.functions.ordered import max_before, min_after, ordered_groups, sum_before
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.rules import (
    DEFAULT_SETTINGS,
    attach_rules,
    bid_error,
    is_active,
    is_finished,
)
from bidyard.sources.schemas import AUCTIONS, BIDS, required_columns

# Maps the error code that should have rejected a stored bid to its fault label.
RACE_FAULTS = {
    terms.AUCTION_EXPIRED: "after_expiry",
    terms.BID_ABOVE_CAP: "above_cap",
    terms.BID_NOT_ABOVE_PRICE: "not_higher",
    terms.BID_INCREMENT_TOO_SMALL: "small_step",
}


def validate_keys(auctions: DataFrame, bids: DataFrame) -> None:
    """Raise `TableIntegrityError` if either table has duplicate ids or nulls in required columns."""
    counts = union_by_name(
        _count_key_violations("auctions", auctions, AUCTIONS),
        _count_key_violations("bids", bids, BIDS),
    ).collect()
    errors = [
        f"{table_name}: {duplicate_count} repeated ids, {incomplete_count} rows with an empty required column"
        for table_name, duplicate_count, incomplete_count in counts
        if duplicate_count or incomplete_count
    ]
    if errors:
        raise TableIntegrityError("; ".join(errors))


def audit_settings(config: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each settings version with its first `fault` and the number of listing and bid calls it applied to.

    Version 0 represents the defaults. Raises `TableIntegrityError` if any `valid_from` is null or duplicated.
    """
    row_count, distinct_count = config.agg(
        F.count("*"), F.count_distinct("valid_from")
    ).first()
    if row_count != distinct_count:
        raise TableIntegrityError(
            f"auction_config: {row_count - distinct_count} versions with an empty or repeated valid_from"
        )
    max_opening_multiplier = F.greatest(
        "make_flag0_multiplier", "make_flag1_multiplier"
    )
    fault = (
        F.when(
            F.greatest(*[F.col(name).isNull() for name in DEFAULT_SETTINGS]),
            "missing_value",
        )
        .when(F.col("min_bid_increment") <= 0, "no_increment")
        .when(max_opening_multiplier >= F.col("max_bid_multiplier"), "opens_at_cap")
    )
    op, valid_from = F.col("op"), F.col("valid_from")
    requests = (
        calls.where(op.isin(terms.LIST, terms.BID))
        .select("call_id", "called_at", "op")
        .distinct()
    )
    version_rows = union_by_name(
        config.select(valid_from, fault.alias("fault")),
        config.sparkSession.range(1).select(moment(None).alias("valid_from")),
        attach_rules(requests, config).select(valid_from, op),
    )
    versions = version_rows.groupBy(valid_from).agg(
        F.max("fault").alias("fault"),
        F.count_if(op == terms.LIST).alias("listing_calls"),
        F.count_if(op == terms.BID).alias("bid_calls"),
    )
    ordered_versions = ordered_groups(versions, [], ["valid_from"], sized_by=config)
    return ordered_versions.running(
        version_no=sum_before(F.lit(1)), valid_until=min_after(valid_from)
    ).rows.select(
        F.col("version_no").cast("int"),
        valid_from,
        "valid_until",
        "fault",
        "listing_calls",
        "bid_calls",
    )


def audit_integrity(
    auctions: DataFrame, bids: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per record and violated rule: unknown foreign key, invalid status or multiple active auctions."""
    active_counts = (
        auctions.where(is_active())
        .groupBy("product_id")
        .count()
        .where(F.col("count") > 1)
    )
    flagged_auctions = flag_key_exists(auctions, products, "product_id", "has_product")
    auction_rules = {
        "unknown_product": ~F.col("has_product"),
        "bad_status": ~F.col("auction_status").isin(*terms.AUCTION_STATUSES),
        "several_active": is_active() & F.col("count").isNotNull(),
    }
    flagged_bids = flag_key_exists(bids, auctions, "auction_id", "has_auction")
    flagged_bids = flag_key_exists(
        flagged_bids, customers, "customer_id", "has_customer"
    )
    bid_rules = {
        "unknown_auction": ~F.col("has_auction"),
        "unknown_customer": ~F.col("has_customer"),
        "bad_status": ~F.col("bid_status").isin(*terms.BID_STATUSES),
    }
    return union_by_name(
        _find_rule_violations(
            "auctions",
            join_aggregated(flagged_auctions, active_counts, "product_id"),
            "auction_id",
            auction_rules,
        ),
        _find_rule_violations("bids", flagged_bids, "bid_id", bid_rules),
    )


def audit_bid_races(
    bids: DataFrame, auctions: DataFrame, config: DataFrame
) -> DataFrame:
    """Return the stored bids that would have been rejected if bids had been validated sequentially."""
    enriched_bids = bids.select("bid_id", "auction_id", "bid_value", "bid_date").join(
        auctions.select(
            "auction_id", "initial_bid_price", "max_bid_price", "expire_date"
        ),
        "auction_id",
    )
    ordered_bids = ordered_groups(
        enriched_bids, ["auction_id"], terms.BID_ORDER, sized_by=bids
    )
    with_prior_price = ordered_bids.running(
        best_before=max_before(F.col("bid_value"))
    ).rows.withColumn("price_before", F.greatest("initial_bid_price", "best_before"))
    fault_by_code = F.create_map(
        [F.lit(item) for pair in RACE_FAULTS.items() for item in pair]
    )
    fault = fault_by_code[
        bid_error(F.col("bid_value"), F.col("bid_date"), F.col("price_before"))
    ]
    return (
        attach_rules(with_prior_price, config, at="bid_date")
        .select(
            "bid_id", "auction_id", "bid_value", "price_before", fault.alias("fault")
        )
        .where(F.col("fault").isNotNull())
    )


def audit_auction_results(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the auctions whose last price, leader count or winner count is inconsistent with their bids."""
    bid_stats = bids.groupBy("auction_id").agg(
        F.max("bid_value").alias("top_bid"),
        F.count_if(F.col("bid_status") == terms.ACTIVE).alias("leaders"),
        F.count_if(F.col("bid_status") == terms.WINNER).alias("winners"),
    )
    has_bids = F.col("top_bid").isNotNull()
    mismatch_flags = {
        "price_wrong": ~F.col("last_bid_price").eqNullSafe(F.col("top_bid")),
        "leaders_wrong": F.col("leaders") != (has_bids & is_active()).cast("long"),
        "winners_wrong": F.col("winners") != (has_bids & is_finished()).cast("long"),
    }
    return (
        auctions.select("auction_id", "auction_status", "last_bid_price")
        .join(bid_stats, "auction_id", "left")
        .fillna(0, ["leaders", "winners"])
        .withColumns(mismatch_flags)
        .where(F.col("price_wrong") | F.col("leaders_wrong") | F.col("winners_wrong"))
    )


def _count_key_violations(
    table_name: str, df: DataFrame, schema: StructType
) -> DataFrame:
    """Return a single row counting the duplicated ids and the rows with a null in a required column."""
    is_incomplete = F.greatest(
        *[F.col(column).isNull() for column in required_columns(schema)]
    )
    by_id = df.groupBy(schema.names[0]).agg(
        F.count("*").alias("rows"), F.count_if(is_incomplete).alias("gaps")
    )
    counts = by_id.agg(
        F.count_if(F.col("rows") > 1).alias("repeated"),
        F.sum("gaps").alias("incomplete"),
    )
    return counts.select(F.lit(table_name).alias("table"), "repeated", "incomplete")


def _find_rule_violations(
    table_name: str, df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    violation = F.explode(
        F.array([F.when(condition, rule) for rule, condition in rules.items()])
    )
    exploded = df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("row_id"),
        violation.alias("rule_name"),
    )
    return exploded.where(F.col("rule_name").isNotNull())
