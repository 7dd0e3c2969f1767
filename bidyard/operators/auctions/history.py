"""Bid history queries: return a customer's own bids within a time range."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidyard.functions.clock import moment
from bidyard.functions.joins import flag_key_exists, range_join, union_by_name
from bidyard.functions.ordered import min_after, ordered_groups, sum_after, sum_before
from bidyard.functions.sieve import KeyBitmapFilter
from bidyard.operators.auctions import terms
from bidyard.operators.auctions.replay import Replay, with_final_status
from bidyard.operators.auctions.rules import deduplicate_calls, is_accepted, is_active
from bidyard.operators.auctions.sweeps import call_position
from bidyard.scratch import materialize, materialize_all

SHOWN_COLUMNS = (
    "bid_id",
    "auction_id",
    "product_id",
    "bid_value",
    "bid_status",
    "bid_date",
    "auction_status",
)

# The bucket that holds all of a customer's bids, for requests that are not limited to active auctions.
ALL_BIDS = -1

# A customer's requests are equi-joined to all of their bids if the number of request-bid pairs is within
# both limits: per input row and in total. Customers above either limit are skewed and use a range join.
PAIRS_PER_ROW = 128
PAIRS_PER_CUSTOMER = 1_000_000


def check_history_requests(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate history calls and add their `error_code`. A null `active_only` flag defaults to true."""
    requests = deduplicate_calls(
        calls,
        terms.HISTORY,
        "op",
        "customer_id",
        "start_time",
        "end_time",
        "active_only",
    )
    error = (
        F.when(F.col("customer_id").isNull(), terms.HISTORY_WITHOUT_CUSTOMER)
        .when(~F.col("known"), terms.UNKNOWN_CUSTOMER)
        .when(
            F.col("start_time").isNull() | F.col("end_time").isNull(),
            terms.HISTORY_WITHOUT_RANGE,
        )
    )
    validated = flag_key_exists(requests, customers, "customer_id", "known").withColumn(
        "error_code", error
    )
    return validated.drop("known").fillna({"active_only": True})


def bid_history(
    calls: DataFrame, bids: DataFrame, auctions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the results of each history call from the stored tables: one row per bid, numbered newest first.

    `active_only` filters on the auction's status, so a customer's outbid bids are still included. A rejected
    call produces a single row, numbered 0, with its error code.
    """
    requests = check_history_requests(calls, customers)
    bid_details = bids.join(auctions, "auction_id").select(
        "customer_id", *SHOWN_COLUMNS
    )
    # Include `active_only` in the join key so that active-only requests search a separate bucket.
    join_keys = ["customer_id", "active_only"]
    flags = F.lit([False, True])
    ranges = requests.where(is_accepted()).select(
        *join_keys, "call_id", "start_time", "end_time"
    )
    points = bid_details.withColumn(
        "active_only", F.explode(F.when(is_active(), flags).otherwise(F.lit([False])))
    )
    sized_by = _customer_rows(calls, bids).withColumn("active_only", F.explode(flags))
    matches = range_join(
        ranges, points, join_keys, ("start_time", "end_time"), terms.BID_ORDER, sized_by
    )
    results = matches.select(
        "range.call_id", (F.col("points_after") + 1).alias("row_no"), "point.*"
    )
    return _append_rejected_requests(results, requests)


def bid_history_at_call_time(
    calls: DataFrame, replayed: Replay, stored_bids: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return point-in-time results: what `bid_history` would have returned at each call's position in the log.

    A bid's status changes at most twice, when it is outbid and when its auction is settled. A single
    replay finds the positions of those events, which are then compared with each request's position.
    """
    requests, histories = materialize_all(
        check_history_requests(calls, customers),
        _build_bid_histories(replayed, stored_bids),
    )
    accepted = requests.where(is_accepted())
    skewed = KeyBitmapFilter(_find_skewed_customers(accepted, histories), "customer_id")
    (skewed_requests, other_requests), (skewed_bids, other_bids) = skewed.split(
        accepted
    ), skewed.split(histories)
    skewed_results = (
        None
        if skewed.is_empty()
        else _history_by_range_search(skewed_requests, skewed_bids)
    )
    return _append_rejected_requests(
        union_by_name(
            _history_by_equi_join(other_requests, other_bids), skewed_results
        ),
        requests,
    )


def join_visible_bids(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Join each request (`range`) to exactly the bids visible to it (`point`), with no post-join filter needed.

    Stored and newly placed bids are searched separately, because for placed bids the range is capped at the request.
    """
    request_position = call_position(*terms.CALL_ORDER)
    open_ended_position = F.when(
        is_active(), call_position(moment(datetime.max), F.lit(terms.MAX_CALL_ID))
    )
    bids = histories.select(
        "customer_id",
        F.coalesce("closing", open_ended_position).alias("active_at"),
        F.col("bid_id").alias("id"),
        F.struct(histories.drop("customer_id").columns).alias("bid"),
    )
    calls = requests.select(
        "customer_id",
        F.when(F.col("active_only"), request_position).alias("active_at"),
        F.col("call_id").alias("id"),
        F.struct(*terms.CALL_ORDER, "start_time", "end_time").alias("request"),
    )
    bucketed = _with_filter_buckets(materialize(union_by_name(bids, calls))).withColumn(
        "list", F.explode("lists")
    )

    range_start = call_position("start_time", F.lit(terms.MIN_CALL_ID))
    range_end = call_position("end_time", F.lit(terms.MAX_CALL_ID))
    ranges = (
        bucketed.where(F.col("request").isNotNull())
        .select(
            "customer_id",
            "list",
            "request.*",
            F.explode(F.lit([False, True])).alias("placed"),
        )
        .withColumns(
            {
                "first": range_start,
                "last": F.least(range_end, F.when(F.col("placed"), request_position)),
            }
        )
    )
    points = (
        bucketed.where(F.col("bid").isNotNull())
        .select("customer_id", "list", "bid.*")
        .withColumn("at", call_position(*terms.BID_ORDER))
    )
    return range_join(
        ranges,
        points,
        ["customer_id", "list", "placed"],
        ("first", "last"),
        ("at", "bid_id"),
    )


def _find_skewed_customers(requests: DataFrame, bids: DataFrame) -> DataFrame:
    combined = union_by_name(
        requests.select("customer_id", F.lit(True).alias("asks")),
        bids.select("customer_id"),
    )
    counts = combined.groupBy("customer_id").agg(
        F.count("*").alias("rows"), F.count("asks").alias("requests")
    )
    pair_count = F.col("requests").cast("double") * (F.col("rows") - F.col("requests"))
    return counts.where(
        pair_count > F.least(F.col("rows") * PAIRS_PER_ROW, F.lit(PAIRS_PER_CUSTOMER))
    )


def _history_by_equi_join(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Join requests to their visible bids by customer. The join and the row-number window share one shuffle."""
    request_position = call_position(*terms.CALL_ORDER)
    is_visible = (
        F.col("bid_date").between(F.col("start_time"), F.col("end_time"))
        & (~F.col("placed") | (call_position(*terms.BID_ORDER) <= request_position))
        & (
            ~F.col("active_only")
            | F.coalesce(F.col("closing") > request_position, is_active())
        )
    )
    newest_first = Window.partitionBy("customer_id", "call_id").orderBy(
        *map(F.desc, terms.BID_ORDER)
    )
    visible = _with_statuses_at_call_time(
        histories.join(requests, "customer_id").where(is_visible)
    )
    return visible.select(
        "call_id", *SHOWN_COLUMNS, F.row_number().over(newest_first).alias("row_no")
    )


def _history_by_range_search(requests: DataFrame, histories: DataFrame) -> DataFrame:
    visible = _with_statuses_at_call_time(
        join_visible_bids(requests, histories).select("range.*", "point.*")
    )
    visible = materialize(visible.select("call_id", *SHOWN_COLUMNS))
    ranked = (
        ordered_groups(visible, ["call_id"], terms.BID_ORDER)
        .running(newer=sum_after(F.lit(1)))
        .rows
    )
    return ranked.withColumn("row_no", F.col("newer") + 1)


def _with_statuses_at_call_time(pairs: DataFrame) -> DataFrame:
    def precedes_request(event_col: str) -> Column:
        return F.col(event_col) < call_position(*terms.CALL_ORDER)

    statuses = {
        "auction_status": F.when(~precedes_request("closing"), terms.ACTIVE).otherwise(
            F.col("auction_status")
        ),
        "bid_status": F.when(precedes_request("settling"), F.col("bid_status"))
        .when(
            precedes_request("outbidding") & (F.col("first_status") == terms.ACTIVE),
            terms.INACTIVE,
        )
        .otherwise(F.col("first_status")),
    }
    return pairs.withColumns(statuses)


def _with_filter_buckets(df: DataFrame) -> DataFrame:
    """Add bucket ids (`lists`) so that a request and a bid share one if the bid passes the `active_only` filter.

    `active_at` is the position of an active-only request, or the last position at which a bid's auction is active.
    Each row is ranked by the number of the customer's active-only requests before it, and a request matches bids
    with a higher rank. Two different ranks have a unique highest differing bit, so a bucket id encodes a bit
    position and the prefix above it. Bids go in the buckets of their 1 bits and requests in those of their
    0 bits, giving O(log n) buckets per row.
    """
    is_request = F.col("request").isNotNull()
    has_active_at = F.col("active_at").isNotNull()
    active_only_flag = (is_request & has_active_at).cast("long")
    by_time = ordered_groups(df, ["customer_id"], ["active_at", "id"])
    ranked = by_time.running(
        before=sum_before(active_only_flag), after=sum_after(active_only_flag)
    ).rows

    rank = F.col("before")
    bits = F.sequence(
        F.lit(0), F.length(F.bin(rank + active_only_flag + F.col("after"))) - 1
    )
    bucket_bits = F.filter(
        bits, lambda bit: has_active_at & ((F.bit_get(rank, bit) == 0) == is_request)
    )
    buckets = F.transform(
        bucket_bits, lambda bit: F.call_function("shiftright", rank, bit + 1) * 64 + bit
    )
    buckets = F.when(is_request & has_active_at, buckets).otherwise(
        F.array_append(buckets, F.lit(ALL_BIDS).cast("long"))
    )
    return materialize(
        ranked.select("customer_id", "request", "bid", buckets.alias("lists"))
    )


def _customer_rows(calls: DataFrame, bids: DataFrame) -> DataFrame:
    return union_by_name(
        calls.where(F.col("op") == terms.HISTORY).select("customer_id"),
        bids.select("customer_id"),
    ).dropna()


def _build_bid_histories(replayed: Replay, stored_bids: DataFrame) -> DataFrame:
    """Return the bids of known auctions. `outbidding` is the position of the first call that placed a higher bid."""
    # Stored bids sort after placed bids of the same value, so a tie does not mark a stored bid as outbid.
    bids = (
        union_by_name(stored_bids, replayed.placed_bids)
        .withColumn("stored", F.col("placed").isNull())
        .drop("placed")
    )
    by_value = ordered_groups(bids, ["auction_id"], ["bid_value", "stored", "bid_id"])
    outbid = by_value.running(
        outbidding=min_after(F.when(~F.col("stored"), call_position(*terms.BID_ORDER)))
    )
    # Join the unsliced groups separately so they reuse the partitioning from the sort.
    auctions = replayed.decided_auctions(stored_bids)
    parts = [
        with_final_status(part, auctions)
        for part in (outbid.whole, outbid.sliced)
        if part is not None
    ]
    matched = (
        union_by_name(*parts)
        .where(F.col("auction_status").isNotNull())
        .withColumn("placed", ~F.col("stored"))
    )
    return matched.select(
        "customer_id",
        *SHOWN_COLUMNS,
        "first_status",
        "placed",
        "outbidding",
        "closing",
        "settling",
    )


def _append_rejected_requests(results: DataFrame, requests: DataFrame) -> DataFrame:
    rejected = requests.where(~is_accepted()).select(
        "call_id", F.lit(0).alias("row_no"), "error_code"
    )
    return union_by_name(results, rejected).select(
        "call_id", F.col("row_no").cast("int"), "error_code", *SHOWN_COLUMNS
    )
