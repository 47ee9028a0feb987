"""DuckDB reference queries for each stream's output after all available data is processed."""

from martsmith.functions.sql_forms import (
    availed_label_sql,
    keep_first_sql,
    to_price_sql,
    parse_timestamp_sql,
    sum_amount_sql,
    parse_quantity_sql,
    week_number_sql,
)
from martsmith.plans.mart.dimensions_sql import MERCHANT_RECORDS_SQL

STREAM_ORDER_DEDUP_SQL = """
SELECT DISTINCT order_id, user_id, estimated_arrival, transaction_date
FROM order_data WHERE order_id IS NOT NULL
"""

STREAM_WEEKLY_BILLED_REVENUE_SQL = f"""
SELECT year(placed)::INT AS order_year, {week_number_sql("placed")} AS order_week, count(*) AS line_count,
       {sum_amount_sql("billed")} AS total_price, {sum_amount_sql("billed::DECIMAL(24, 2) * units")} AS revenue
FROM (SELECT {parse_timestamp_sql("transaction_date")} AS placed, {to_price_sql("price")} AS billed,
             {parse_quantity_sql("quantity")} AS units
      FROM line_item_prices JOIN {keep_first_sql("order_data", "order_id")} USING (order_id))
WHERE placed IS NOT NULL GROUP BY 1, 2
"""

STREAM_ORDER_CAMPAIGN_MATCH_SQL = f"""
SELECT DISTINCT o.row_no AS order_row_no, c.row_no AS campaign_row_no, order_id, user_id,
       placed AS order_time, coalesce(campaign_id, 'CAMPAIGN00000') AS campaign_id,
       {availed_label_sql("availed")} AS availed
FROM (SELECT *, {parse_timestamp_sql("transaction_date")} AS placed FROM order_data) o
JOIN (SELECT *, {parse_timestamp_sql("transaction_date")} AS offered FROM campaign_transactions) c
    USING (order_id)
WHERE offered BETWEEN placed - INTERVAL 24 HOURS AND placed + INTERVAL 24 HOURS
"""

STREAM_MERCHANT_UPSERT_SQL = f"""
SELECT merchant_id, row_no AS source_row_no, count(*) OVER (PARTITION BY merchant_id) AS rows_seen,
       creation_date, name, street, state, city, country, contact_number
FROM ({MERCHANT_RECORDS_SQL}) QUALIFY row_no = min(row_no) OVER (PARTITION BY merchant_id)
"""

STREAM_DAILY_ORDER_ARRIVALS_SQL = f"""
SELECT placed::DATE AS order_day, count(*) AS row_count,
       count(*) FILTER (received_at > placed + INTERVAL 48 HOURS) AS late_rows,
       max(received_at) AS last_received_at
FROM (SELECT received_at, {parse_timestamp_sql("transaction_date")} AS placed FROM order_data) GROUP BY 1
"""
