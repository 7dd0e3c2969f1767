"""DuckDB reference queries over the input tables, used to test `live` job output once all rows have arrived."""

from bidyard.plans.site_selection_sql import RANK_CITIES_SQL

_PUNCTUAL_CALLS = "(SELECT DISTINCT * FROM auction_calls WHERE logged_at <= called_at + INTERVAL 1 HOUR)"

STREAM_CALL_LOAD_SQL = """
    SELECT time_bucket(INTERVAL 5 MINUTE, called_at) AS window_start, op, count(DISTINCT call_id) AS call_count,
           count(DISTINCT call_id) FILTER (logged_at > called_at + INTERVAL 1 HOUR) AS late_count,
           count(*) - count(DISTINCT call_id) AS repeat_count
    FROM auction_calls
    GROUP BY ALL
"""

STREAM_HOT_PRODUCTS_SQL = f"""
    SELECT window_start, product_id,
           (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS product_rank,
           count(*) AS bid_calls, max(amount) AS top_amount
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, called_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {_PUNCTUAL_CALLS}
        WHERE op = 'bid' AND product_id IS NOT NULL
    )
    GROUP BY window_start, product_id
    QUALIFY product_rank <= 10
"""

STREAM_BIDDER_SESSIONS_SQL = f"""
    WITH paused AS (
        SELECT *, called_at > lag(called_at) OVER (PARTITION BY customer_id ORDER BY called_at) + INTERVAL 30 MINUTE
               AS after_pause
        FROM {_PUNCTUAL_CALLS}
        WHERE op IN ('bid', 'history') AND customer_id IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY called_at) AS visit FROM paused
    )
    SELECT customer_id, min(called_at) AS session_start, max(called_at) AS session_end,
           count(*) FILTER (op = 'bid') AS bid_calls, count(*) FILTER (op = 'history') AS history_calls,
           count(DISTINCT product_id) FILTER (op = 'bid') AS product_count
    FROM numbered
    GROUP BY customer_id, visit
"""

STREAM_CITY_RANKING_SQL = RANK_CITIES_SQL
