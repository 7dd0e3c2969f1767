"""DuckDB reference queries over the input tables, used to test `market_reports` job output."""

ADDRESSES_WITH_STATE = "(SELECT * FROM addresses JOIN state_provinces USING (state_id))"

# Consumer orders with their shipping location, for all countries or the US only.
CONSUMER_ORDERS = f"""(
    SELECT o.*, city, state_name, country_code
    FROM order_headers o
    JOIN customer_accounts USING (customer_id)
    JOIN {ADDRESSES_WITH_STATE} ON address_id = ship_address_id
    WHERE store_id IS NULL
)"""
US_ORDERS = f"(SELECT * FROM {CONSUMER_ORDERS} WHERE country_code = 'US')"

# Order lines for known products, with the category where available.
CATEGORIZED_LINES = """(
    SELECT order_id, line_total, category_name
    FROM order_details JOIN products USING (product_id) LEFT JOIN subcategories USING (subcategory_id)
)"""

CITY_GROWTH_SQL = f"""
    SELECT city, state_name,
           sum(if(years_ago = 2, total_due, 0)) AS revenue_first,
           sum(if(years_ago = 1, total_due, 0)) AS revenue_middle,
           sum(if(years_ago = 0, total_due, 0)) AS revenue_last,
           CASE sign(revenue_middle - revenue_first) + sign(revenue_last - revenue_middle)
               WHEN 2 THEN 'growing' WHEN -2 THEN 'declining' ELSE 'mixed'
           END AS trend,
           revenue_last::DOUBLE / nullif(revenue_first, 0)::DOUBLE AS growth_factor
    FROM (SELECT *, (SELECT year(max(order_date)) FROM order_headers) - year(order_date) AS years_ago FROM {US_ORDERS})
    GROUP BY city, state_name
"""

CITY_CUSTOMER_CONCENTRATION_SQL = f"""
    WITH spends AS (
        SELECT city, state_name, customer_id, sum(total_due) AS spend FROM {US_ORDERS} GROUP BY ALL
    ), ranked AS (
        SELECT *, count(*) OVER town AS customers, sum(spend) OVER town AS revenue,
               row_number() OVER best_first AS place, sum(spend) OVER best_first AS so_far
        FROM spends
        WINDOW town AS (PARTITION BY city, state_name),
               best_first AS (PARTITION BY city, state_name ORDER BY spend DESC, customer_id)
    )
    SELECT city, state_name, customers AS customer_count, revenue AS total_revenue,
           (max(spend) FILTER (revenue > 0))::DOUBLE / revenue::DOUBLE AS top_customer_share,
           (max(so_far) FILTER (revenue > 0 AND place = ceil(customers / 10)))::DOUBLE / revenue::DOUBLE
               AS top_tenth_share,
           min(place) FILTER (revenue > 0 AND so_far + so_far >= revenue) AS customers_for_half
    FROM ranked
    GROUP BY city, state_name, customers, revenue
"""

CITY_CROSS_SELLING_SQL = f"""
    SELECT city, state_name, count(*) AS bike_buyers,
           count(*) FILTER (list_contains(bought, 'Accessories')) AS with_accessories,
           count(*) FILTER (list_contains(bought, 'Clothing')) AS with_clothing,
           count(*) FILTER (list_has_all(bought, ['Accessories', 'Clothing'])) AS with_both,
           with_accessories / bike_buyers AS accessory_rate
    FROM (
        SELECT city, state_name, customer_id, list(category_name) AS bought
        FROM {US_ORDERS} JOIN {CATEGORIZED_LINES} USING (order_id)
        GROUP BY ALL
    )
    WHERE list_contains(bought, 'Bikes')
    GROUP BY city, state_name
"""

CITY_DEMAND_IGNORING_CASE_SQL = f"""
    SELECT lower(rtrim(city, ' ')) AS city_key, lower(rtrim(state_name, ' ')) AS state_key,
           sum(total_due) AS total_revenue, count(*) AS order_count,
           count(DISTINCT customer_id) AS customer_count, count(DISTINCT (city, state_name)) AS spellings
    FROM {US_ORDERS}
    GROUP BY ALL
"""

CHANNEL_CATEGORY_SALES_SQL = """
    WITH cells AS (
        SELECT unnest(['individual', 'reseller']) AS channel, category_name
        FROM (SELECT category_name FROM subcategories UNION SELECT 'Uncategorized')
    ), sold AS (
        SELECT if(store_id IS NULL, 'individual', 'reseller') AS channel,
               coalesce(category_name, 'Uncategorized') AS category_name, order_id, customer_id, line_total
        FROM order_details
        JOIN order_headers USING (order_id)
        JOIN customer_accounts USING (customer_id)
        LEFT JOIN products USING (product_id)
        LEFT JOIN subcategories USING (subcategory_id)
    )
    SELECT channel, category_name, count(order_id) AS line_count, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count, coalesce(sum(line_total), 0) AS line_revenue
    FROM cells LEFT JOIN sold USING (channel, category_name)
    GROUP BY ALL
"""

RECONCILE_CITY_REVENUE_SQL = f"""
    SELECT city, state_name, sum(total_due) AS order_revenue, sum(coalesce(line_sum, 0)) AS line_revenue,
           order_revenue::DECIMAL(38,6) - line_revenue AS difference,
           count(*) - count(line_sum) AS orders_without_lines,
           count(*) FILTER (total_due < coalesce(line_sum, 0)) AS orders_below_lines
    FROM (
        SELECT *, (SELECT sum(line_total) FROM order_details d WHERE d.order_id = o.order_id) AS line_sum
        FROM {US_ORDERS} o
    )
    GROUP BY city, state_name
"""
