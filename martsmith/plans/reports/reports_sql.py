"""DuckDB reference queries that define the expected output of each report."""

from martsmith.functions.sql_forms import (
    keep_first_sql,
    month_label_sql,
    parse_timestamp_sql,
    sum_amount_sql,
    parse_quantity_sql,
    week_number_sql,
    pad_merchant_id_sql,
)
from martsmith.plans.mart.dimensions_sql import (
    CAMPAIGN_DIMENSION_SQL,
    MERCHANT_DIMENSION_SQL,
    STAFF_DIMENSION_SQL,
    USER_DIMENSION_SQL,
)
from martsmith.plans.mart.orders_sql import CATALOGUED_LINES_SQL, LINE_ITEMS_CLEAN_SQL

ORDER_LINES_WIDE_SQL = f"""
SELECT l.*, {parse_quantity_sql("quantity")} AS units,
       (product_price::DECIMAL(24, 2) * units)::DECIMAL(38, 2) AS amount,
       {parse_timestamp_sql("o.transaction_date")} AS order_time, user_id,
       {pad_merchant_id_sql("merchant_id")} AS merchant_id, staff_id,
       coalesce(campaign_id, 'CAMPAIGN00000') AS campaign_id,
       coalesce(availed = 1, false) AS availed
FROM (SELECT DISTINCT * EXCLUDE (billed_id, price) FROM ({CATALOGUED_LINES_SQL})) l
JOIN {keep_first_sql("order_data", "order_id")} o ON o.order_id = l.order_id
JOIN {keep_first_sql("order_merchants", "order_id")} m ON m.order_id = l.order_id
LEFT JOIN {keep_first_sql("campaign_transactions", "order_id")} c ON c.order_id = l.order_id
"""

ORDER_TOTALS_SQL = f"""
SELECT t.*, (SELECT coalesce(max(delay_in_days), 0) FROM order_delays d
             WHERE d.order_id = t.order_id) AS delay_days
FROM (
    SELECT order_id, order_time, user_id, merchant_id, staff_id, campaign_id, availed,
           count(*) AS line_count, coalesce(sum(units), 0)::BIGINT AS units,
           {sum_amount_sql("amount")} AS order_total
    FROM ({ORDER_LINES_WIDE_SQL}) GROUP BY 1, 2, 3, 4, 5, 6, 7
) t
"""

WEEKLY_REVENUE_SQL = f"""
SELECT year(order_time)::INT AS order_year, {week_number_sql("order_time")} AS order_week, product_type,
       count(*) AS line_count, {sum_amount_sql("product_price")} AS total_price,
       {sum_amount_sql("amount")} AS revenue
FROM ({ORDER_LINES_WIDE_SQL}) GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

REVENUE_CUBE_SQL = f"""
SELECT grouping(order_year, product_type, country)::INT AS rolled_up, order_year, product_type,
       country AS merchant_country, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, {sum_amount_sql("amount")} AS revenue
FROM (SELECT l.*, year(order_time)::INT AS order_year, merchant_country AS country
      FROM ({ORDER_LINES_WIDE_SQL}) l LEFT JOIN ({MERCHANT_DIMENSION_SQL}) USING (merchant_id))
GROUP BY CUBE (order_year, product_type, country) HAVING count(*) > 0
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH listed AS (
    SELECT campaign_id AS id,
           max(list_filter(regexp_extract_all(campaign_discount, '[0-9]+'),
                           lambda run: length(run) <= 3)[1]::INT) AS discount_percent
    FROM ({CAMPAIGN_DIMENSION_SQL}) WHERE campaign_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(o.campaign_id, id) AS campaign_id, discount_percent, count(order_id) AS order_count,
       count(*) FILTER (availed) AS availed_orders,
       availed_orders / nullif(order_count, 0) AS uptake_rate,
       {sum_amount_sql("order_total")} AS revenue,
       {sum_amount_sql("if(availed, order_total, 0)")} AS availed_revenue,
       (availed_revenue * discount_percent * 0.01)::DECIMAL(38, 4) AS discount_cost
FROM ({ORDER_TOTALS_SQL}) o FULL JOIN listed ON o.campaign_id = id GROUP BY 1, 2
"""

MERCHANT_DELAY_SCORECARD_SQL = f"""
SELECT merchant_id, count(*) AS order_count, count(delay) AS delayed_orders,
       delayed_orders / order_count AS delayed_share, sum(delay) / count(delay) AS mean_delay,
       list_sort(list(delay) FILTER (delay > 0))[(9 * count(delay) + 9) // 10] AS p90_delay,
       max(delay) AS max_delay
FROM (SELECT DISTINCT order_id, {pad_merchant_id_sql("merchant_id")} AS merchant_id FROM order_merchants
      WHERE order_id IS NOT NULL AND merchant_id IS NOT NULL)
LEFT JOIN (SELECT order_id, max(delay_in_days) AS delay FROM order_delays
           GROUP BY order_id HAVING delay > 0) USING (order_id)
GROUP BY merchant_id
"""

STAFF_REVENUE_RANKING_SQL = f"""
SELECT s.staff_id AS staff_id, s.staff_name AS staff_name, staff_job_level AS job_level,
       count(order_id) AS order_count, count(DISTINCT merchant_id) AS merchant_count,
       {sum_amount_sql("order_total")} AS revenue,
       rank() OVER (PARTITION BY staff_job_level ORDER BY revenue DESC) AS level_rank
FROM ({STAFF_DIMENSION_SQL}) s LEFT JOIN ({ORDER_TOTALS_SQL}) o ON o.staff_id = s.staff_id
WHERE s.staff_id IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT order_month, product_type,
       row_number() OVER (PARTITION BY order_month, product_type
                          ORDER BY revenue DESC, product_name)::INT AS product_rank,
       product_name, units, revenue
FROM (SELECT {month_label_sql("order_time")} AS order_month, product_type, product_name,
             coalesce(sum(units), 0)::BIGINT AS units, {sum_amount_sql("amount")} AS revenue
      FROM ({ORDER_LINES_WIDE_SQL}) WHERE order_time IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY product_rank <= 5
"""

MERCHANT_ROLLING_REVENUE_SQL = f"""
WITH days AS (
    SELECT merchant_id, order_time::DATE AS order_day, count(*) AS order_count,
           {sum_amount_sql("order_total")} AS revenue
    FROM ({ORDER_TOTALS_SQL}) GROUP BY 1, 2
)
SELECT d.*, sum(e.revenue) FILTER (d.order_day - e.order_day < 28) AS revenue_28_days,
       sum(e.revenue) AS revenue_to_date
FROM days d JOIN days e ON e.merchant_id = d.merchant_id AND e.order_day <= d.order_day
GROUP BY ALL
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
WITH buyers AS (
    SELECT user_id,
           (max(max(order_time::DATE)) OVER () - max(order_time::DATE))::INT AS recency_days,
           count(*) AS order_count, {sum_amount_sql("order_total")} AS spending
    FROM ({ORDER_TOTALS_SQL}) WHERE user_id IS NOT NULL AND order_time IS NOT NULL GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spending) - 1) // count(*) OVER ())::INT AS spending_score
FROM buyers
"""

CUSTOMER_GROUP_REVENUE_SQL = f"""
WITH buyers AS (
    FROM ({USER_DIMENSION_SQL})
    WHERE source_row_no IN (SELECT min(row_no) FROM user_data GROUP BY user_data.user_id)
), aged AS (
    SELECT o.user_id, order_total, b.user_type AS user_type, user_job_level AS job_level,
           year(order_time) - year(user_birthdate)
               - (strftime(order_time, '%m%d') < strftime(user_birthdate, '%m%d'))::INT AS age
    FROM ({ORDER_TOTALS_SQL}) o LEFT JOIN buyers b ON b.user_id = o.user_id
)
SELECT user_type, job_level, if(age >= 0, age // 10 * 10, NULL)::INT AS age_band,
       count(*) AS order_count, count(DISTINCT user_id) AS buyer_count,
       {sum_amount_sql("order_total")} AS revenue
FROM aged GROUP BY 1, 2, 3
"""

COHORT_RETENTION_SQL = f"""
WITH activity AS (
    SELECT DISTINCT user_id, date_trunc('month', {parse_timestamp_sql("transaction_date")}) AS active
    FROM order_data WHERE user_id IS NOT NULL AND active IS NOT NULL
), cohorts AS (
    SELECT user_id, min(active) AS cohort, count(*) OVER (PARTITION BY min(active)) AS cohort_size
    FROM activity GROUP BY user_id
)
SELECT {month_label_sql("cohort")} AS cohort_month,
       date_diff('month', cohort, active)::INT AS months_since,
       count(*) AS active_users, cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (user_id) GROUP BY cohort, active, cohort_size
"""

PRODUCT_BASKET_PAIRS_SQL = f"""
WITH members AS (
    SELECT order_id, product_name, count(*) OVER (PARTITION BY product_name) AS orders
    FROM ({LINE_ITEMS_CLEAN_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id, product_name
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.orders, b.orders HAVING count(*) >= 3
"""

DAILY_DELIVERY_BACKLOG_SQL = f"""
WITH journeys AS (
    SELECT ({parse_timestamp_sql("transaction_date")})::DATE - DATE '1970-01-01' AS placed,
           placed + try_cast(regexp_extract(estimated_arrival, '[0-9]+') AS INT) AS due,
           due + greatest(0, (SELECT max(delay_in_days) FROM order_delays d
                              WHERE d.order_id = o.order_id)) AS delivered
    FROM (FROM order_data WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no DESC) = 1) o
    WHERE delivered <= DATE '9999-12-31' - DATE '1970-01-01'
)
SELECT DATE '1970-01-01' + day::INT AS calendar_day,
       count(*) FILTER (placed = day) AS placed_orders,
       count(*) FILTER (due = day) AS due_orders,
       count(*) FILTER (delivered = day) AS delivered_orders,
       count(*) FILTER (delivered > day) AS open_orders,
       count(*) FILTER (delivered > day AND due <= day) AS overdue_orders
FROM (SELECT DISTINCT unnest([placed, due, delivered]) AS day FROM journeys)
JOIN journeys ON day BETWEEN placed AND delivered
GROUP BY day
"""
