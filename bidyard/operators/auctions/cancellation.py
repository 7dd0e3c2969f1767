"""Auction cancellation. No rows are deleted, so bid histories stay complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import flag_key_exists
from bidyard.functions.ordered import ordered_groups, sum_after, sum_before
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.rules import deduplicate_calls, is_accepted, is_active


def cancel_auctions(
    calls: DataFrame, auctions: DataFrame, bids: DataFrame
) -> DataFrame:
    """Evaluate the cancel calls in order and return one row per call, with the auction it cancels.

    Each call cancels its product's remaining active auction with the highest id. A product's n-th
    call therefore matches its n-th highest auction, so a join on that rank (`turn`) replaces a loop.
    """
    has_product = F.col("product_id").isNotNull()
    cancel_calls = calls.where((F.col("op") == terms.CANCEL) & has_product)
    requests = deduplicate_calls(cancel_calls, terms.CANCEL, "product_id")
    ordered_requests = ordered_groups(
        requests, ["product_id"], terms.CALL_ORDER, sized_by=cancel_calls
    )
    active_auctions = auctions.where(is_active()).select("product_id", "auction_id")
    ranked_auctions = ordered_groups(
        active_auctions, ["product_id"], ["auction_id"]
    ).running(turn=sum_after(F.lit(1)))

    has_auction = F.col("auction_id").isNotNull()
    bid_counts = bids.groupBy("auction_id").count()
    outcomes = (
        ordered_requests.running(turn=sum_before(F.lit(1)))
        .rows.join(
            ranked_auctions.rows.join(bid_counts, "auction_id", "left"),
            ["product_id", "turn"],
            "left",
        )
        .select(
            "call_id",
            "product_id",
            F.when(~has_auction, terms.CANCEL_WITHOUT_ACTIVE_AUCTION).alias(
                "error_code"
            ),
            "auction_id",
            F.when(has_auction, F.coalesce(F.col("count"), F.lit(0))).alias(
                "bids_cancelled"
            ),
        )
    )
    missing_product_calls = deduplicate_calls(
        calls.where(~has_product), terms.CANCEL
    ).select("call_id", F.lit(terms.CANCEL_WITHOUT_PRODUCT).alias("error_code"))
    return outcomes.unionByName(missing_product_calls, allowMissingColumns=True)


def mark_cancelled(df: DataFrame, status_col: str, outcomes: DataFrame) -> DataFrame:
    """Set `status_col` to cancelled for the auctions or bids that `cancel_auctions` cancelled."""
    flagged = flag_key_exists(
        df, outcomes.where(is_accepted()), "auction_id", "withdrawn"
    )
    new_status = F.when(F.col("withdrawn"), terms.CANCELLED).otherwise(
        F.col(status_col)
    )
    return flagged.withColumn(status_col, new_status).select(df.columns)
