"""What the jobs in `procedures` return, stated as DuckDB SQL over the input tables. Tests compare the two."""

# Each distinct call with the settings in force when it was made.
_CALLS_WITH_SETTINGS = """
    SELECT c.*, v.valid_from,
           coalesce(v.min_bid_increment, 0.05)::DECIMAL(19,4) AS min_bid_increment,
           coalesce(v.max_bid_multiplier, 1.00)::DECIMAL(5,2) AS max_bid_multiplier,
           coalesce(v.make_flag0_multiplier, 0.75)::DECIMAL(5,2) AS make_flag0_multiplier,
           coalesce(v.make_flag1_multiplier, 0.50)::DECIMAL(5,2) AS make_flag1_multiplier
    FROM (SELECT DISTINCT * FROM auction_calls) c
    ASOF LEFT JOIN auction_config v ON c.called_at >= v.valid_from
"""

ATTACH_RULES_SQL = f"""
    SELECT call_id, valid_from, min_bid_increment, max_bid_multiplier, make_flag0_multiplier, make_flag1_multiplier
    FROM ({_CALLS_WITH_SETTINGS})
"""

CHECK_LISTINGS_SQL = """
    SELECT DISTINCT c.call_id, c.product_id,
           CASE WHEN c.product_id IS NULL THEN 50000
                WHEN p.product_id IS NULL THEN 50001
                WHEN c.product_id IN (SELECT product_id FROM auctions WHERE auction_status = 'Active') THEN 50002
                WHEN coalesce(p.sell_end_date, p.discontinued_date) IS NOT NULL THEN 50003
           END AS error_code
    FROM auction_calls c LEFT JOIN products p ON p.product_id = c.product_id
    WHERE c.op = 'list'
"""

PRICE_LISTINGS_SQL = f"""
    SELECT call_id, product_id,
           coalesce(
               amount, round(list_price * if(make_flag IS FALSE, make_flag0_multiplier, make_flag1_multiplier), 4)
           )::DECIMAL(19,4) AS initial_bid_price,
           round(list_price * max_bid_multiplier, 4)::DECIMAL(19,4) AS max_bid_price,
           coalesce(expire_date, called_at + INTERVAL 7 DAY) AS expire_date
    FROM ({_CALLS_WITH_SETTINGS}) JOIN products USING (product_id)
    WHERE op = 'list'
"""

ADD_PRODUCTS_TO_AUCTION_SQL = f"""
    WITH judged AS (
        SELECT call_id, product_id, called_at,
               coalesce(
                   error_code,
                   CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY called_at, call_id) > 1 THEN 50002 END
               ) AS error_code
        FROM ({CHECK_LISTINGS_SQL}) JOIN (SELECT DISTINCT call_id, called_at FROM auction_calls) USING (call_id)
    )
    SELECT j.call_id, j.product_id, j.error_code, p.call_id AS auction_id,
           CASE WHEN j.error_code IS NULL THEN j.called_at END AS start_date,
           p.initial_bid_price, p.max_bid_price, p.expire_date
    FROM judged j LEFT JOIN ({PRICE_LISTINGS_SQL}) p ON p.call_id = if(j.error_code IS NULL, j.call_id, NULL)
"""

CURRENT_PRICES_SQL = """
    SELECT auction_id, product_id, coalesce(last_bid_price, initial_bid_price) AS current_price,
           (current_price + coalesce(step, 0.05))::DECIMAL(19,4) AS next_bid,
           next_bid <= max_bid_price AS next_bid_fits, max_bid_price, expire_date
    FROM (SELECT *, (SELECT arg_max(min_bid_increment, valid_from) FROM auction_config) AS step FROM auctions)
    WHERE auction_status = 'Active'
"""

CHECK_BIDS_SQL = f"""
    WITH board AS (
        SELECT *, coalesce(last_bid_price, initial_bid_price) AS price
        FROM auctions
        WHERE auction_status = 'Active'
        QUALIFY auction_id = max(auction_id) OVER (PARTITION BY product_id)
    ), judged AS (
        SELECT c.call_id, a.auction_id, coalesce(c.amount, a.price + c.min_bid_increment) AS offer,
               CASE WHEN c.product_id IS NULL OR c.customer_id IS NULL THEN 50010
                    WHEN c.customer_id NOT IN (SELECT customer_id FROM customer_accounts) THEN 50011
                    WHEN a.auction_id IS NULL THEN 50012
                    WHEN c.called_at > a.expire_date THEN 50013
                    WHEN offer > a.max_bid_price THEN 50014
                    WHEN offer <= a.price THEN 50015
                    WHEN offer < least(a.price + c.min_bid_increment, a.max_bid_price) THEN 50016
               END AS error_code
        FROM ({_CALLS_WITH_SETTINGS}) c LEFT JOIN board a ON a.product_id = c.product_id
        WHERE c.op = 'bid'
    )
    SELECT call_id, if(error_code <= 50012, NULL, auction_id) AS auction_id,
           if(error_code <= 50013, NULL, offer)::DECIMAL(19,4) AS bid_value, error_code
    FROM judged
"""

CANCEL_AUCTIONS_SQL = """
    WITH requests AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY called_at, call_id) AS turn
        FROM (SELECT DISTINCT call_id, called_at, product_id FROM auction_calls WHERE op = 'cancel')
    ), active AS (
        SELECT product_id, list(auction_id ORDER BY auction_id DESC) AS ids
        FROM auctions WHERE auction_status = 'Active' GROUP BY product_id
    ), judged AS (
        SELECT call_id, product_id, ids[turn] AS auction_id FROM requests LEFT JOIN active USING (product_id)
    )
    SELECT call_id, product_id,
           CASE WHEN product_id IS NULL THEN 50020 WHEN auction_id IS NULL THEN 50021 END AS error_code, auction_id,
           if(auction_id IS NULL, NULL, (SELECT count(*) FROM bids b WHERE b.auction_id = j.auction_id))
               AS bids_cancelled
    FROM judged j
"""

BID_HISTORY_SQL = """
    WITH requests AS (
        SELECT DISTINCT call_id, customer_id, start_time, end_time, active_only,
               CASE WHEN customer_id IS NULL THEN 50030
                    WHEN customer_id NOT IN (SELECT customer_id FROM customer_accounts) THEN 50031
                    WHEN start_time IS NULL OR end_time IS NULL THEN 50032
               END AS error_code
        FROM auction_calls
        WHERE op = 'history'
    )
    SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY bid_date DESC, bid_id DESC))::INT AS row_no,
           error_code, bid_id, auction_id, product_id, bid_value, bid_status, bid_date, auction_status
    FROM requests JOIN bids USING (customer_id) JOIN auctions USING (auction_id)
    WHERE error_code IS NULL AND start_time <= bid_date AND bid_date <= end_time
      AND (active_only IS FALSE OR auction_status = 'Active')
    UNION ALL BY NAME
    SELECT call_id, 0 AS row_no, error_code FROM requests WHERE error_code IS NOT NULL
"""

MARK_OUTBID_SQL = """
    SELECT bid_id, auction_id, bid_value,
           if(bid_status = 'Active' AND bid_value < best, 'Inactive', bid_status) AS bid_status,
           coalesce(best, last_bid_price) AS last_bid_price
    FROM (
        SELECT *, max(bid_value) FILTER (bid_status = 'Active') OVER (PARTITION BY auction_id) AS best
        FROM bids JOIN auctions USING (auction_id)
        WHERE auction_status = 'Active'
    )
"""

CLOSE_AT_CAP_SQL = """
    SELECT bid_id, auction_id, bid_value,
           CASE WHEN closes AND bid_value = max_bid_price THEN 'Winner'
                WHEN closes AND bid_status IN ('Active', 'Inactive') THEN 'Lost'
                ELSE bid_status
           END AS bid_status,
           if(closes, 'FINISHED by PRICE', 'Active') AS auction_status
    FROM (
        SELECT *, bool_or(bid_status = 'Active' AND bid_value = max_bid_price) OVER (PARTITION BY auction_id) AS closes
        FROM bids JOIN auctions USING (auction_id)
        WHERE auction_status = 'Active'
    )
"""

EXPIRE_AUCTIONS_SQL = """
    SELECT * REPLACE (
        if(auction_status = 'Active' AND expire_date < TIMESTAMP '2024-11-23', 'FINISHED by TIME', auction_status)
            AS auction_status
    )
    FROM auctions
"""

SETTLE_BIDS_SQL = f"""
    SELECT bid_id, auction_id, customer_id, bid_value,
           CASE WHEN auction_status IS DISTINCT FROM 'FINISHED by TIME' THEN b.bid_status
                WHEN b.bid_status = 'Active' AND bid_value = last_bid_price
                     AND rank() OVER (PARTITION BY auction_id, bid_value ORDER BY bid_date DESC) = 1 THEN 'Winner'
                WHEN b.bid_status IN ('Active', 'Inactive') THEN 'Lost'
                ELSE b.bid_status
           END AS bid_status,
           bid_date, b.bid_status AS previous_status
    FROM bids b LEFT JOIN ({EXPIRE_AUCTIONS_SQL}) USING (auction_id)
"""

UPDATE_AUCTION_STATUS_SQL = f"""
    SELECT auction_id, bid_id, auction_status, last_bid_price, bid_value, bid_status
    FROM ({EXPIRE_AUCTIONS_SQL}) LEFT JOIN ({SETTLE_BIDS_SQL}) USING (auction_id)
"""

# After `mark_outbid`, an auction's active bids are all at its last price.
REPAIR_OPEN_AUCTIONS_SQL = f"""
    WITH outbid AS (
        SELECT m.*, product_id, a.last_bid_price AS old_price, b.bid_status AS old_status,
               m.bid_value = max_bid_price AS at_cap,
               bool_or(m.bid_status = 'Active' AND at_cap) OVER (PARTITION BY m.auction_id) AS closes
        FROM ({MARK_OUTBID_SQL}) m JOIN auctions a USING (auction_id) JOIN bids b USING (bid_id)
    )
    SELECT auction_id, product_id, if(closes, 'FINISHED by PRICE', 'Active') AS auction_status, last_bid_price,
           'Active' AS previous_auction_status, old_price AS previous_last_bid_price,
           count(*) FILTER (
               bid_status <> old_status
               OR closes AND (old_status IN ('Active', 'Inactive') OR at_cap AND old_status <> 'Winner')
           ) AS bids_changed
    FROM outbid
    GROUP BY auction_id, product_id, closes, last_bid_price, old_price
    HAVING bids_changed > 0 OR last_bid_price IS DISTINCT FROM old_price
"""
