"""DuckDB reference queries over the input tables. Tests compare their results with the `auction_reports` jobs."""

from bidyard.plans.market_reports_sql import ADDRESSES_WITH_STATE
from bidyard.plans.procedures_sql import EXPIRE_AUCTIONS_SQL, SETTLE_BIDS_SQL

_FINISHED = "auction_status IN ('FINISHED by TIME', 'FINISHED by PRICE')"
_BID_ORDER = "PARTITION BY auction_id ORDER BY bid_date, bid_id"

_LATEST_ADDRESSES = """(
    SELECT customer_id, ship_address_id FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
)"""

AUDIT_INTEGRITY_SQL = f"""
    SELECT 'auctions' AS table_name, auction_id AS row_id, 'unknown_product' AS rule_name
    FROM auctions ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'auctions', auction_id, 'bad_status'
    FROM auctions WHERE NOT (auction_status IN ('Active', 'Cancelled') OR {_FINISHED})
    UNION ALL
    SELECT 'auctions', auction_id, 'several_active'
    FROM auctions WHERE auction_status = 'Active' QUALIFY count(*) OVER (PARTITION BY product_id) > 1
    UNION ALL
    SELECT 'bids', bid_id, 'unknown_auction' FROM bids ANTI JOIN auctions USING (auction_id)
    UNION ALL
    SELECT 'bids', bid_id, 'unknown_customer' FROM bids ANTI JOIN customer_accounts USING (customer_id)
    UNION ALL
    SELECT 'bids', bid_id, 'bad_status'
    FROM bids WHERE bid_status NOT IN ('Active', 'Inactive', 'Cancelled', 'Winner', 'Lost')
"""

AUDIT_BID_RACES_SQL = f"""
    SELECT bid_id, auction_id, bid_value, price_before,
           CASE WHEN bid_date > expire_date THEN 'after_expiry'
                WHEN bid_value > max_bid_price THEN 'above_cap'
                WHEN bid_value <= price_before THEN 'not_higher'
                WHEN bid_value < least(price_before + coalesce(min_bid_increment, 0.05), max_bid_price)
                    THEN 'small_step'
           END AS fault
    FROM (
        SELECT *, greatest(
            initial_bid_price, max(bid_value) OVER ({_BID_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ) AS price_before
        FROM bids JOIN auctions USING (auction_id)
    ) ASOF LEFT JOIN auction_config ON bid_date >= valid_from
    WHERE fault IS NOT NULL
"""

AUDIT_AUCTION_RESULTS_SQL = f"""
    SELECT auction_id, auction_status, last_bid_price, max(bid_value) AS top_bid,
           count(*) FILTER (bid_status = 'Active') AS leaders, count(*) FILTER (bid_status = 'Winner') AS winners,
           last_bid_price IS DISTINCT FROM top_bid AS price_wrong,
           leaders <> if(auction_status = 'Active', least(count(bid_id), 1), 0) AS leaders_wrong,
           winners <> if({_FINISHED}, least(count(bid_id), 1), 0) AS winners_wrong
    FROM auctions LEFT JOIN bids USING (auction_id)
    GROUP BY auction_id, auction_status, last_bid_price
    HAVING price_wrong OR leaders_wrong OR winners_wrong
"""

DISPATCH_LIST_SQL = f"""
    SELECT bid_id, auction_id, product_id, customer_id, bid_value AS price, previous_status = 'Active' AS newly_won,
           count(*) OVER (PARTITION BY auction_id) > 1 AS contested, ship_address_id
    FROM ({SETTLE_BIDS_SQL})
    JOIN ({EXPIRE_AUCTIONS_SQL}) USING (auction_id)
    LEFT JOIN {_LATEST_ADDRESSES} USING (customer_id)
    WHERE bid_status = 'Winner' AND {_FINISHED}
"""

LEAD_INTERVALS_SQL = f"""
    SELECT bid_id, auction_id, customer_id, bid_value, bid_date AS led_from,
           lead(bid_date) OVER ({_BID_ORDER}) AS led_until, lead(customer_id) OVER ({_BID_ORDER}) AS outbid_by
    FROM (SELECT * FROM bids QUALIFY bid_value = max(bid_value) OVER ({_BID_ORDER}))
"""

BIDDER_SUMMARY_SQL = """
    SELECT b.customer_id,
           CASE WHEN c.customer_id IS NULL THEN 'unknown' WHEN store_id IS NULL THEN 'individual' ELSE 'reseller' END
               AS customer_kind,
           count(*) AS bid_count, count(DISTINCT auction_id) AS auctions_entered,
           min(bid_date) AS first_bid_date, max(bid_date) AS last_bid_date,
           count(DISTINCT auction_id) FILTER (bid_status = 'Winner') AS auctions_won,
           sum(if(place = 1 AND bid_status = 'Winner', bid_value, 0)) AS amount_won,
           sum(if(place = 1 AND bid_status = 'Active', bid_value, 0)) AS amount_at_stake
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, auction_id, bid_status ORDER BY bid_value DESC) AS place
        FROM bids
    ) b LEFT JOIN customer_accounts c ON c.customer_id = b.customer_id
    GROUP BY ALL
"""

# Connected components by label propagation: each customer takes any lower label from its rivals until convergence.
RIVAL_BIDDER_GROUPS_SQL = f"""
    WITH RECURSIVE rivals AS (
        SELECT customer_id, rival_id
        FROM (
            SELECT auction_id, customer_id, unnest(neighbours) AS rival_id
            FROM (
                SELECT *, [lag(customer_id) OVER ({_BID_ORDER}), lead(customer_id) OVER ({_BID_ORDER})] AS neighbours
                FROM bids
            )
        )
        WHERE customer_id <> rival_id
        GROUP BY ALL
        HAVING count(DISTINCT auction_id) >= 2
    ),
    marks(customer_id, group_id) USING KEY (customer_id) AS (
        SELECT DISTINCT customer_id, customer_id FROM rivals
        UNION ALL
        SELECT r.rival_id, min(m.group_id)
        FROM marks m
        JOIN rivals r ON r.customer_id = m.customer_id
        JOIN recurring.marks known ON known.customer_id = r.rival_id AND m.group_id < known.group_id
        GROUP BY r.rival_id
    )
    SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, rival_count
    FROM marks JOIN (SELECT customer_id, count(*) AS rival_count FROM rivals GROUP BY ALL) USING (customer_id)
"""

AUCTION_DEMAND_BY_CITY_SQL = f"""
    SELECT city, state_name, count(DISTINCT customer_id) AS bidder_count, count(*) AS bid_count,
           count(*) FILTER (bid_status = 'Winner') AS winning_bids,
           sum(if(bid_status = 'Winner', bid_value, 0)) AS amount_won
    FROM bids
    JOIN customer_accounts USING (customer_id)
    JOIN {_LATEST_ADDRESSES} USING (customer_id)
    JOIN {ADDRESSES_WITH_STATE} ON address_id = ship_address_id
    WHERE store_id IS NULL AND country_code = 'US'
    GROUP BY ALL
"""

CLEARANCE_BY_CATEGORY_SQL = f"""
    SELECT year(start_date)::INT AS campaign_year, coalesce(category_name, 'Uncategorized') AS category_name,
           count(*) AS auction_count, count(sale) AS sold,
           count(sale) FILTER (auction_status = 'FINISHED by PRICE') AS sold_at_cap,
           count(*) FILTER ({_FINISHED} AND sale IS NULL) AS unsold,
           count(*) FILTER (auction_status = 'Cancelled') AS cancelled,
           coalesce(sum(sale), 0) AS revenue,
           (sum(sale) FILTER (list_price IS NOT NULL))::DOUBLE
               / nullif(sum(list_price) FILTER (sale IS NOT NULL), 0)::DOUBLE AS recovery_rate
    FROM (SELECT *, if({_FINISHED}, last_bid_price, NULL) AS sale FROM auctions)
    LEFT JOIN products USING (product_id)
    LEFT JOIN subcategories USING (subcategory_id)
    GROUP BY 1, 2
"""

RELISTING_CANDIDATES_SQL = """
    SELECT product_id, last(auction_id ORDER BY start_date, auction_id) AS last_auction_id,
           count(*) AS failed_in_a_row, min(start_date) AS failing_since, min(initial_bid_price) AS lowest_opening_price
    FROM (
        SELECT * FROM auctions
        QUALIFY bool_and(auction_status = 'Cancelled' OR auction_status = 'FINISHED by TIME' AND last_bid_price IS NULL)
            OVER (PARTITION BY product_id ORDER BY start_date DESC, auction_id DESC)
    )
    JOIN products USING (product_id)
    ANTI JOIN (SELECT product_id FROM auctions WHERE auction_status = 'Active') USING (product_id)
    WHERE coalesce(sell_end_date, discontinued_date) IS NULL
    GROUP BY product_id
"""

AUDIT_SETTINGS_SQL = """
WITH versions AS (
    SELECT (row_number() OVER in_order - 1)::INT AS version_no, valid_from,
           lead(valid_from) OVER in_order AS valid_until, fault
    FROM (
        SELECT valid_from, CASE
            WHEN min_bid_increment + max_bid_multiplier + make_flag0_multiplier + make_flag1_multiplier IS NULL
                THEN 'missing_value'
            WHEN min_bid_increment <= 0 THEN 'no_increment'
            WHEN make_flag0_multiplier >= max_bid_multiplier OR make_flag1_multiplier >= max_bid_multiplier
                THEN 'opens_at_cap'
        END AS fault
        FROM auction_config UNION ALL SELECT NULL, NULL
    )
    WINDOW in_order AS (ORDER BY valid_from NULLS FIRST)
)
SELECT versions.*, count(DISTINCT call_id) FILTER (op = 'list') AS listing_calls,
       count(DISTINCT call_id) FILTER (op = 'bid') AS bid_calls
FROM versions LEFT JOIN auction_calls
    ON coalesce(called_at >= valid_from, true) AND coalesce(called_at < valid_until, true)
GROUP BY ALL
"""

SELECT_CLEARANCE_PRODUCTS_SQL = """
SELECT product_id, launch_date, coalesce(category_name, 'Uncategorized') AS category_name, list_price,
       CASE WHEN listed THEN 50002 WHEN sell_end_date NOTNULL OR discontinued_date NOTNULL THEN 50003 END AS error_code,
       error_code IS NULL AS listable
FROM (
    SELECT product_id, min(launch_date) AS launch_date FROM product_launches
    WHERE launch_date BETWEEN TIMESTAMP '2024-11-18' AND TIMESTAMP '2024-12-02' GROUP BY product_id
) JOIN products USING (product_id) LEFT JOIN subcategories USING (subcategory_id)
LEFT JOIN (SELECT DISTINCT product_id, true AS listed FROM auctions WHERE auction_status = 'Active') USING (product_id)
"""
