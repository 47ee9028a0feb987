"""DuckDB reference queries for the line item, bridge, order and fact jobs."""

from martsmith.functions.sql_forms import (
    availed_label_sql,
    parse_timestamp_sql,
    title_case_sql,
    pad_merchant_id_sql,
)
from martsmith.plans.mart.dimensions_sql import PRODUCT_DIMENSION_SQL


def numbered_lines_sql(feed: str) -> str:
    return f"(SELECT row_number() OVER (ORDER BY row_no) - 1 AS line_no, * FROM {feed})"


LINE_ITEMS_PAIRED_SQL = f"""
SELECT line_no, a.order_id, product_name, product_id, price, quantity
FROM {numbered_lines_sql("line_item_products")} a JOIN {numbered_lines_sql("line_item_prices")} b USING (line_no)
"""

CATALOGUED_LINES_SQL = f"""
SELECT order_id, d."PRODUCT_NAME" AS product_name,
       regexp_replace(quantity, 'px|pieces|piece|pcs|PCs|PC', 'Pieces', 'g') AS quantity,
       d."PRODUCT_ID" AS product_id, d."PRODUCT_TYPE" AS product_type,
       d."PRODUCT_PRICE" AS product_price, l.product_id AS billed_id, price
FROM ({LINE_ITEMS_PAIRED_SQL}) l
JOIN ({PRODUCT_DIMENSION_SQL}) d ON {title_case_sql("l.product_name")} = d."PRODUCT_NAME"
"""

LINE_ITEMS_CLEAN_SQL = f"""
SELECT DISTINCT order_id, product_name, quantity, product_id, product_price
FROM ({CATALOGUED_LINES_SQL})
"""

ORDER_MERCHANT_BRIDGE_SQL = f"""
SELECT * REPLACE ({pad_merchant_id_sql("merchant_id")} AS merchant_id)
FROM (SELECT DISTINCT export_index, order_id, merchant_id, staff_id FROM order_merchants)
"""

ORDER_MERCHANT_SHARD_MERGE_SQL = f"""
SELECT order_id, {pad_merchant_id_sql("merchant_id")} AS merchant_id, staff_id,
       bool_or(shard = 1) AS in_shard_1, bool_or(shard = 2) AS in_shard_2,
       bool_or(shard = 3) AS in_shard_3
FROM order_merchants WHERE shard IN (1, 2, 3) GROUP BY 1, 2, 3
"""


def _orders_with_delays_sql(orders: str) -> str:
    return f"""
SELECT order_id, user_id, estimated_arrival, {parse_timestamp_sql("transaction_date")} AS transaction_date,
       coalesce(delay_in_days, 0) AS delay_in_days,
       CASE WHEN d.row_no IS NULL THEN 'orders' WHEN o.row_no IS NULL THEN 'delays'
            ELSE 'both' END AS found_in
FROM {orders} o FULL JOIN order_delays d USING (order_id)
"""


def order_dimension_sql(orders: str) -> str:
    return f"""
SELECT DISTINCT o.order_id AS "ORDER_ID", estimated_arrival AS "ORDER_ESTIMATED_ARRIVAL",
       o.transaction_date AS "ORDER_TRANSACTION_DATE", delay_in_days AS "ORDER_DELAYS_IN_DAYS",
       {availed_label_sql("availed")} AS "ORDER_AVAILED"
FROM ({_orders_with_delays_sql(orders)}) o
JOIN ({LINE_ITEMS_CLEAN_SQL}) l ON l.order_id = o.order_id
LEFT JOIN campaign_transactions c ON c.order_id = o.order_id
"""


def transaction_fact_sql(extra_columns: str = "", orders: str = "order_data") -> str:
    return f"""
SELECT l.order_id AS "ORDER_ID", product_id AS "PRODUCT_ID", product_name AS "PRODUCT_NAME",
       user_id AS "USER_ID", merchant_id AS "MERCHANT_ID", staff_id AS "STAFF_ID",
       coalesce(campaign_id, 'CAMPAIGN00000') AS "CAMPAIGN_ID", product_price AS "PRODUCT_PRICE",
       quantity AS "QUANTITY", {extra_columns}
FROM ({LINE_ITEMS_CLEAN_SQL}) l
JOIN ({ORDER_MERCHANT_BRIDGE_SQL}) b ON b.order_id = l.order_id
JOIN {orders} o ON o.order_id = l.order_id
LEFT JOIN campaign_transactions c ON c.order_id = l.order_id
"""


ORDERS_WITH_DELAYS_SQL = _orders_with_delays_sql("order_data")
ORDER_DIMENSION_SQL = order_dimension_sql("order_data")
TRANSACTION_FACT_SQL = transaction_fact_sql()
