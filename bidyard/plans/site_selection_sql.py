"""What the jobs in `site_selection` return, stated as DuckDB SQL over the input tables. Tests compare the two."""

from bidyard.plans.market_reports_sql import (
    CONSUMER_ORDERS,
    CATEGORIZED_LINES,
    ADDRESSES_WITH_STATE,
    US_ORDERS,
)

_US_STORE_LOCATIONS = f"(SELECT * FROM store_addresses JOIN {ADDRESSES_WITH_STATE} USING (address_id) WHERE country_code = 'US')"
_STORE_ORDERS = "(SELECT store_id, order_date, total_due FROM order_headers JOIN customer_accounts USING (customer_id))"
_CITY_RANK_ORDER = "total_revenue DESC, city, state_name"

_RANKED_STORES = f"""(
    SELECT *, revenue * us_addresses AS ranked_revenue,
           (row_number() OVER (ORDER BY revenue * us_addresses DESC, store_id))::INT AS weighted_rank,
           (row_number() OVER (ORDER BY revenue DESC, store_id))::INT AS plain_rank
    FROM (SELECT store_id, sum(total_due) AS revenue FROM {_STORE_ORDERS} GROUP BY store_id)
    JOIN (SELECT store_id, count(*) AS us_addresses FROM {_US_STORE_LOCATIONS} GROUP BY store_id) USING (store_id)
)"""

TOP_RESELLERS_SQL = f"""
    SELECT store_id, weighted_rank AS store_rank, us_addresses, ranked_revenue
    FROM {_RANKED_STORES} WHERE weighted_rank <= 30
"""

TOP_RESELLERS_COUNTED_ONCE_SQL = f"""
    SELECT store_id, plain_rank AS store_rank, revenue AS total_revenue, weighted_rank <= 30 AS in_weighted_top
    FROM {_RANKED_STORES} WHERE plain_rank <= 30
"""

RESELLER_REPORT_SQL = f"""
    SELECT (row_number() OVER (ORDER BY total_sales DESC, store_id, city, state_name, store_name))::INT AS row_no, *
    FROM (
        SELECT store_id, store_name, city, state_name, sum(total_due) AS total_sales
        FROM {_US_STORE_LOCATIONS} JOIN {_STORE_ORDERS} USING (store_id)
        GROUP BY ALL
    )
    QUALIFY row_no <= 30
"""

EXCLUDED_CITIES_SQL = f"""
    SELECT DISTINCT city, state_name FROM {_US_STORE_LOCATIONS} SEMI JOIN ({TOP_RESELLERS_SQL}) USING (store_id)
"""

# The average is worked out in whole ten-thousandths, because DuckDB divides decimals as doubles.
CITY_DEMAND_SQL = f"""
    SELECT city, state_name, sum(total_due) AS total_revenue, count(DISTINCT customer_id) AS customer_count,
           count(*) AS order_count,
           ((sign(total_revenue) * (((abs(total_revenue) * 20000)::HUGEINT + order_count) // (2 * order_count))
           )::DECIMAL(30,0) * 0.0001)::DECIMAL(19,4) AS avg_order_value
    FROM {US_ORDERS}
    GROUP BY city, state_name
"""

EXCLUSION_COSTS_SQL = f"""
    SELECT city, state_name, count(*) AS top_resellers, min(weighted_rank) AS best_store_rank,
           first(store_id ORDER BY weighted_rank) AS best_store_id, sum(revenue) AS reseller_revenue,
           coalesce(any_value(total_revenue), 0) AS individual_revenue
    FROM (SELECT DISTINCT store_id, city, state_name FROM {_US_STORE_LOCATIONS})
    JOIN {_RANKED_STORES} USING (store_id)
    LEFT JOIN ({CITY_DEMAND_SQL}) USING (city, state_name)
    WHERE weighted_rank <= 30
    GROUP BY city, state_name
"""

CITY_ZIP_PREFIX_SQL = f"""
    SELECT city, state_name, zip_prefix, count(zip_prefix) AS votes
    FROM (SELECT *, try_cast(regexp_extract(postal_code, '^[0-9]{{3}}') AS INT) AS zip_prefix FROM {ADDRESSES_WITH_STATE})
    GROUP BY city, state_name, zip_prefix
    QUALIFY row_number() OVER (PARTITION BY city, state_name ORDER BY votes DESC, zip_prefix) = 1
"""

CITY_CATEGORY_COVERAGE_SQL = f"""
    SELECT city, state_name, count(DISTINCT category_name) AS category_count
    FROM {CONSUMER_ORDERS} JOIN {CATEGORIZED_LINES} USING (order_id)
    GROUP BY ALL
"""

# Common table expressions from the cities with demand down to the two picks.
_SITE_SELECTION_CTES = f"""
    zips AS ({CITY_ZIP_PREFIX_SQL}),
    closed AS ({EXCLUDED_CITIES_SQL}),
    cities AS (
        SELECT * REPLACE (coalesce(category_count, 0) AS category_count)
        FROM ({CITY_DEMAND_SQL})
        JOIN zips USING (city, state_name)
        LEFT JOIN ({CITY_CATEGORY_COVERAGE_SQL}) USING (city, state_name)
    ),
    eligible AS (
        SELECT city, state_name, zip_prefix, total_revenue, customer_count, order_count, avg_order_value
        FROM cities ANTI JOIN closed USING (city, state_name)
        WHERE category_count >= 3
    ),
    picks AS (
        SELECT (row_number() OVER (ORDER BY {_CITY_RANK_ORDER}))::INT AS pick_no, *
        FROM (
            SELECT * FROM eligible
            WINDOW field AS (ORDER BY {_CITY_RANK_ORDER})
            QUALIFY row_number() OVER field = 1 OR abs(zip_prefix - first_value(zip_prefix) OVER field) > 20
        )
        QUALIFY pick_no <= 2
    )
"""

ELIGIBLE_CITIES_SQL = f"WITH {_SITE_SELECTION_CTES} SELECT * FROM eligible"

RECOMMEND_STORE_SITES_SQL = f"WITH {_SITE_SELECTION_CTES} SELECT * FROM picks"

RANK_CITIES_SQL = f"""
    WITH {_SITE_SELECTION_CTES}
    SELECT city, state_name, (rank() OVER (ORDER BY total_revenue DESC))::INT AS revenue_rank,
           * EXCLUDE (city, state_name)
    FROM eligible
    ORDER BY {_CITY_RANK_ORDER}
    LIMIT 20
"""

SITE_CATEGORY_BREAKDOWN_SQL = f"""
    WITH {_SITE_SELECTION_CTES}
    SELECT city, state_name,
           coalesce(sum(line_total) FILTER (category_name = 'Bikes'), 0) AS bikes,
           coalesce(sum(line_total) FILTER (category_name = 'Clothing'), 0) AS clothing,
           coalesce(sum(line_total) FILTER (category_name = 'Accessories'), 0) AS accessories
    FROM {CONSUMER_ORDERS} JOIN {CATEGORIZED_LINES} USING (order_id) SEMI JOIN picks USING (city, state_name)
    GROUP BY ALL
"""

SITE_YEARLY_TREND_SQL = f"""
    WITH {_SITE_SELECTION_CTES}
    SELECT city, state_name, year(order_date)::INT AS order_year, count(*) AS order_count,
           sum(total_due) AS yearly_revenue
    FROM {CONSUMER_ORDERS} SEMI JOIN picks USING (city, state_name)
    WHERE date_diff('year', order_date, (SELECT max(order_date) FROM order_headers)) < 3
    GROUP BY ALL
"""

CITY_SCREENING_SQL = f"""
    WITH {_SITE_SELECTION_CTES}
    SELECT city, state_name, c.total_revenue,
           CASE WHEN closed.city IS NOT NULL THEN 'reseller_city'
                WHEN category_count < 3 THEN 'too_few_categories'
                WHEN pick_no IS NOT NULL THEN 'pick_' || pick_no
                WHEN abs(c.zip_prefix - (SELECT zip_prefix FROM picks WHERE pick_no = 1)) <= 20 THEN 'too_close'
                WHEN abs(c.zip_prefix - (SELECT zip_prefix FROM picks WHERE pick_no = 1)) > 20 THEN 'outranked'
                ELSE 'no_prefix'
           END AS verdict,
           c.total_revenue - (SELECT total_revenue FROM picks WHERE pick_no = 2) AS revenue_over_pick_2
    FROM cities c LEFT JOIN closed USING (city, state_name) LEFT JOIN picks USING (city, state_name)
"""

# Each step keeps the cities that lie apart from the best one of the step before.
PICK_SPACED_SITES_SQL = f"""
    WITH RECURSIVE {_SITE_SELECTION_CTES},
    field AS (
        SELECT 1 AS pick_no, city, state_name, zip_prefix, total_revenue FROM eligible
        UNION ALL
        SELECT pick_no + 1, city, state_name, zip_prefix, total_revenue FROM field
        WHERE pick_no < 10
        QUALIFY abs(zip_prefix - first_value(zip_prefix) OVER (ORDER BY {_CITY_RANK_ORDER})) > 20
    )
    SELECT * FROM field QUALIFY row_number() OVER (PARTITION BY pick_no ORDER BY {_CITY_RANK_ORDER}) = 1
"""

SITE_CHOICE_SENSITIVITY_SQL = f"""
    WITH {_SITE_SELECTION_CTES},
    field AS (
        SELECT reseller_count, min_categories, min_zip_gap, city, state_name, zip_prefix, total_revenue
        FROM (
            SELECT *, unnest([10, 20, 50]) AS min_zip_gap
            FROM (
                SELECT *, unnest([2, 3, 4]) AS min_categories
                FROM (SELECT *, unnest([10, 30, 100]) AS reseller_count FROM cities)
            )
        ) c
        WHERE category_count >= min_categories AND NOT EXISTS (
            FROM {_US_STORE_LOCATIONS} p JOIN {_RANKED_STORES} USING (store_id)
            WHERE p.city = c.city AND p.state_name = c.state_name AND weighted_rank <= reseller_count
        )
        WINDOW scenario AS (PARTITION BY reseller_count, min_categories, min_zip_gap ORDER BY {_CITY_RANK_ORDER})
        QUALIFY row_number() OVER scenario = 1 OR abs(zip_prefix - first_value(zip_prefix) OVER scenario) > min_zip_gap
    )
    SELECT reseller_count, min_categories, min_zip_gap,
           (row_number() OVER (PARTITION BY reseller_count, min_categories, min_zip_gap ORDER BY {_CITY_RANK_ORDER}))::INT
               AS pick_no,
           city, state_name, zip_prefix, total_revenue
    FROM field
    QUALIFY pick_no <= 2
"""

SITE_CHOICE_BY_YEAR_SQL = f"""
    WITH years AS (SELECT DISTINCT year(order_date)::INT AS as_of_year FROM order_headers),
    best_stores AS (
        SELECT as_of_year, store_id
        FROM {_STORE_ORDERS} JOIN {_US_STORE_LOCATIONS} USING (store_id) JOIN years ON year(order_date) <= as_of_year
        GROUP BY as_of_year, store_id
        QUALIFY row_number() OVER (PARTITION BY as_of_year ORDER BY sum(total_due) DESC, store_id) <= 30
    ),
    varied AS (
        SELECT as_of_year, city, state_name
        FROM {CONSUMER_ORDERS} JOIN {CATEGORIZED_LINES} USING (order_id) JOIN years ON year(order_date) <= as_of_year
        GROUP BY ALL
        HAVING count(DISTINCT category_name) >= 3
    ),
    field AS (
        SELECT as_of_year, city, state_name, total_revenue
        FROM (
            SELECT as_of_year, city, state_name, sum(total_due) AS total_revenue
            FROM {US_ORDERS} JOIN years ON year(order_date) <= as_of_year
            GROUP BY ALL
        )
        JOIN ({CITY_ZIP_PREFIX_SQL}) USING (city, state_name)
        SEMI JOIN varied USING (as_of_year, city, state_name)
        ANTI JOIN (FROM best_stores JOIN {_US_STORE_LOCATIONS} USING (store_id)) USING (as_of_year, city, state_name)
        WINDOW that_year AS (PARTITION BY as_of_year ORDER BY {_CITY_RANK_ORDER})
        QUALIFY row_number() OVER that_year = 1 OR abs(zip_prefix - first_value(zip_prefix) OVER that_year) > 20
    )
    SELECT as_of_year, (row_number() OVER (PARTITION BY as_of_year ORDER BY {_CITY_RANK_ORDER}))::INT AS pick_no,
           city, state_name, total_revenue,
           CASE WHEN as_of_year < (SELECT max(as_of_year) FROM years) THEN (
               SELECT coalesce(sum(total_due), 0) FROM {US_ORDERS} o
               WHERE o.city = f.city AND o.state_name = f.state_name AND year(order_date) = f.as_of_year + 1
           ) END AS next_year_revenue
    FROM field f
    QUALIFY pick_no <= 2
"""

# Each step keeps the cities that the best one of the step before has not taken.
METRO_AREAS_SQL = f"""
    WITH RECURSIVE cities AS (
        SELECT city, state_name, zip_prefix, total_revenue
        FROM ({CITY_DEMAND_SQL}) JOIN ({CITY_ZIP_PREFIX_SQL}) USING (city, state_name)
    ),
    free AS (
        SELECT 1 AS step, * FROM cities WHERE zip_prefix IS NOT NULL
        UNION ALL
        SELECT step + 1, city, state_name, zip_prefix, total_revenue FROM free
        QUALIFY abs(zip_prefix - first_value(zip_prefix) OVER (ORDER BY {_CITY_RANK_ORDER})) > 20
    ),
    taken AS (
        SELECT city, state_name, zip_prefix, total_revenue,
               first_value(city) OVER field AS hub_city, first_value(state_name) OVER field AS hub_state_name
        FROM free
        WINDOW field AS (PARTITION BY step ORDER BY {_CITY_RANK_ORDER})
        QUALIFY abs(zip_prefix - first_value(zip_prefix) OVER field) <= 20
        UNION ALL
        SELECT *, city, state_name FROM cities WHERE zip_prefix IS NULL
    )
    SELECT * EXCLUDE (total_revenue), sum(total_revenue) OVER (PARTITION BY hub_city, hub_state_name) AS metro_revenue
    FROM taken
"""

METRO_CATCHMENT_SQL = f"""
    WITH {_SITE_SELECTION_CTES}
    SELECT e.city, e.state_name, e.zip_prefix, count(*) AS nearby_cities, sum(c.total_revenue) AS metro_revenue,
           sum(c.order_count)::BIGINT AS metro_orders,
           (SELECT count(*) FROM closed JOIN zips z USING (city, state_name)
            WHERE abs(z.zip_prefix - e.zip_prefix) <= 20) AS nearby_reseller_cities
    FROM eligible e JOIN cities c ON c.zip_prefix BETWEEN e.zip_prefix - 20 AND e.zip_prefix + 20
    GROUP BY e.city, e.state_name, e.zip_prefix
"""
