"""DuckDB SQL reference queries for the data quality checks."""

from martsmith.functions.sql_forms import (
    normalize_country_sql,
    fold_accents_sql,
    to_price_sql,
    parse_timestamp_sql,
    is_timestamp_format_sql,
    sum_amount_sql,
)
from martsmith.plans.intake.records_sql import STAFF_HTML_INTAKE_SQL
from martsmith.plans.mart.dimensions_sql import (
    CAMPAIGN_RECORDS_SQL,
    MERCHANT_DIMENSION_SQL,
    STAFF_DIMENSION_SQL,
    UNCHANGED_USERS_SQL,
    USER_DIMENSION_SQL,
)
from martsmith.plans.mart.orders_sql import (
    CATALOGUED_LINES_SQL,
    LINE_ITEMS_CLEAN_SQL,
    LINE_ITEMS_PAIRED_SQL,
    ORDER_MERCHANT_BRIDGE_SQL,
    TRANSACTION_FACT_SQL,
    numbered_lines_sql,
)
from martsmith.plans.mart.refresh_sql import MART_TABLES


def _unpivot_sql(*columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, row_no,
                   {column} AS raw_value FROM {table}"""
        for table, column in (name.split(".") for name in columns)
    )


KEY_UNIQUENESS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
               count(*) - count({key}) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
               count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
               row_count - null_keys - distinct_keys AS surplus_rows,
               null_keys = 0 AND surplus_rows = 0 AS is_unique
        FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})"""
    for key, tables in {
        "product_id": ["product_list"],
        "user_id": ["user_data", "user_credit_card", "user_job"],
        "merchant_id": ["merchant_data"],
        "order_id": [
            "order_data",
            "order_delays",
            "campaign_transactions",
            "order_merchants",
        ],
    }.items()
    for table in tables
)

_CATEGORICAL_VALUES_SQL = _unpivot_sql(
    "product_list.product_type",
    "user_data.city",
    "user_data.country",
    "user_job.job_title",
    "user_job.job_level",
    "merchant_data.city",
    "merchant_data.country",
    "order_data.estimated_arrival",
    "line_item_prices.quantity",
)

DISTINCT_VALUE_CENSUS_SQL = f"""
SELECT table_name, column_name, raw_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share
FROM ({_CATEGORICAL_VALUES_SQL}) GROUP BY table_name, column_name, raw_value
"""

_TIMESTAMP_VALUES_SQL = _unpivot_sql(
    "user_data.creation_date",
    "user_data.birthdate",
    "merchant_data.creation_date",
    "order_data.transaction_date",
    "campaign_transactions.transaction_date",
)

TIME_TEXT_REJECTS_SQL = f"""
SELECT DISTINCT *, if({is_timestamp_format_sql("raw_value")}, 'range', 'format') AS reason
FROM ({_TIMESTAMP_VALUES_SQL}) WHERE raw_value IS NOT NULL AND {parse_timestamp_sql("raw_value")} IS NULL
"""

ORDER_FEED_COVERAGE_SQL = """
SELECT 1 IN feeds AS in_orders, 2 IN feeds AS in_products, 3 IN feeds AS in_prices,
       4 IN feeds AS in_merchants, 5 IN feeds AS in_delays, 6 IN feeds AS in_campaigns,
       count(*) AS order_count, min(order_id) AS smallest_order_id
FROM (
    SELECT order_id, list(feed) AS feeds
    FROM (SELECT order_id, 1 AS feed FROM order_data
          UNION SELECT order_id, 2 FROM line_item_products
          UNION SELECT order_id, 3 FROM line_item_prices
          UNION SELECT order_id, 4 FROM order_merchants
          UNION SELECT order_id, 5 FROM order_delays
          UNION SELECT order_id, 6 FROM campaign_transactions)
    WHERE order_id IS NOT NULL GROUP BY order_id
)
GROUP BY 1, 2, 3, 4, 5, 6
"""

LINE_PAIRING_AUDIT_SQL = f"""
WITH unsound AS (
    SELECT line_no, CASE WHEN b.row_no IS NULL THEN 'no_price'
                         WHEN a.row_no IS NULL THEN 'no_product'
                         WHEN a.order_id <> b.order_id THEN 'order_mismatch' END AS kind
    FROM {numbered_lines_sql("line_item_products")} a FULL JOIN {numbered_lines_sql("line_item_prices")} b
        USING (line_no)
    WHERE kind IS NOT NULL
)
SELECT min(line_no) AS first_line_no, max(line_no) AS last_line_no, kind, count(*) AS line_count
FROM (SELECT *, line_no - row_number() OVER (PARTITION BY kind ORDER BY line_no) AS run
      FROM unsound)
GROUP BY kind, run
"""

LINE_PRICE_DEVIATION_SQL = f"""
SELECT product_name, product_price AS catalog_price, count(*) AS line_count,
       count(*) FILTER (billed_id IS DISTINCT FROM product_id) AS other_id_lines,
       count(billed - product_price) AS compared_lines,
       count(*) FILTER (billed <> product_price) AS other_price_lines,
       {sum_amount_sql("billed - product_price")} AS net_difference
FROM (SELECT *, {to_price_sql("price")} AS billed FROM ({CATALOGUED_LINES_SQL}))
GROUP BY product_name, product_price
"""

FACT_ROW_FUNNEL_SQL = f"""
WITH lines AS ({LINE_ITEMS_CLEAN_SQL}),
handled AS (FROM lines JOIN ({ORDER_MERCHANT_BRIDGE_SQL}) USING (order_id)),
stages(stage_no, stage, row_count) AS (
    SELECT 1, 'raw', count(*) FROM line_item_products
    UNION ALL SELECT 2, 'paired', count(*) FROM ({LINE_ITEMS_PAIRED_SQL})
    UNION ALL SELECT 3, 'catalogued', count(*) FROM ({CATALOGUED_LINES_SQL})
    UNION ALL SELECT 4, 'distinct', count(*) FROM lines
    UNION ALL SELECT 5, 'with_merchant', count(*) FROM handled
    UNION ALL SELECT 6, 'with_order', count(*) FROM handled JOIN order_data USING (order_id)
    UNION ALL SELECT 7, 'with_campaign', count(*) FROM ({TRANSACTION_FACT_SQL})
)
SELECT *, row_count - lag(row_count) OVER (ORDER BY stage_no) AS row_change FROM stages
"""

FACT_FANOUT_AUDIT_SQL = f"""
WITH lines AS (
    SELECT order_id, count(*) AS line_count, {sum_amount_sql("product_price")} AS prices
    FROM ({LINE_ITEMS_CLEAN_SQL}) GROUP BY order_id
), fact AS (
    SELECT order_id, count(*) AS fact_rows, {sum_amount_sql("product_price")} AS prices
    FROM ({TRANSACTION_FACT_SQL}) GROUP BY order_id
), bridge AS ({ORDER_MERCHANT_BRIDGE_SQL})
SELECT l.order_id, line_count,
       (SELECT count(*) FROM bridge WHERE order_id = l.order_id) AS bridge_rows,
       (SELECT count(*) FROM order_data WHERE order_id = l.order_id) AS order_rows,
       (SELECT count(*) FROM campaign_transactions WHERE order_id = l.order_id) AS campaign_rows,
       fact_rows, f.prices - l.prices AS surplus_price
FROM lines l JOIN fact f ON f.order_id = l.order_id WHERE fact_rows > line_count
"""

_DIMENSION_SQL_BY_KEY = {
    key: UNCHANGED_USERS_SQL if key == "USER_ID" else query
    for table, (key, query) in MART_TABLES.items()
    if table.endswith("_dimension")
}

_REFERENCE_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_column, count(*) AS fact_rows, count(*) - count({key}) AS null_rows,
               count({key}) FILTER (copies IS NULL) AS orphan_rows,
               count(DISTINCT {key}) FILTER (copies IS NULL) AS orphan_keys,
               count(*) FILTER (copies > 1) AS ambiguous_rows
        FROM fact
        LEFT JOIN (SELECT {key} AS id, count(*) AS copies FROM ({query}) GROUP BY 1) ON {key} = id"""
    for key, query in _DIMENSION_SQL_BY_KEY.items()
)

FACT_REFERENCE_CHECK_SQL = (
    f"WITH fact AS MATERIALIZED ({TRANSACTION_FACT_SQL}) {_REFERENCE_CHECKS_SQL}"
)

DIMENSION_ROW_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{source}' AS source_name,
               (SELECT count(*) FROM {source_sql}) AS rows_before, count(*) AS rows_after,
               count(*) - (SELECT count(*) FROM {source_sql}) AS row_change
        FROM ({MART_TABLES[table][1]})"""
    for table, source, source_sql in [
        ("campaign_dimension", "campaign_records", f"({CAMPAIGN_RECORDS_SQL})"),
        ("product_dimension", "product_list", "product_list"),
        ("user_dimension", "user_data", "user_data"),
        ("merchant_dimension", "merchant_data", "merchant_data"),
        ("staff_dimension", "staff_records", f"({STAFF_HTML_INTAKE_SQL})"),
    ]
)

DECLARED_SCHEMA_ENFORCEMENT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (failing = []) AS accepted_rows,
               count(*) FILTER (failing <> []) AS rejected_rows,
               coalesce(sum(len(failing)), 0)::BIGINT AS too_long_values,
               coalesce(array_to_string(list_sort(list_distinct(flatten(list(failing)))), ','), '')
                   AS failing_columns
        FROM (SELECT list_filter(json_keys(member), lambda name: length(member ->> name) > 255)
                         AS failing
              FROM (SELECT to_json(d) AS member FROM ({query}) d))"""
    for table, (key, query) in MART_TABLES.items()
    if key != "ORDER_ID"
)

COUNTRY_CONFORMANCE_SQL = f"""
WITH spellings AS (
    SELECT spelling, {normalize_country_sql(fold_accents_sql("spelling"))} AS conformed_country,
           count(*) FILTER (source = 1) AS user_rows, count(*) FILTER (source = 2) AS merchant_rows,
           count(*) FILTER (source = 3) AS staff_rows
    FROM (SELECT user_country AS spelling, 1 AS source FROM ({USER_DIMENSION_SQL})
          UNION ALL SELECT merchant_country, 2 FROM ({MERCHANT_DIMENSION_SQL})
          UNION ALL SELECT staff_country, 3 FROM ({STAFF_DIMENSION_SQL}))
    WHERE spelling IS NOT NULL GROUP BY spelling
)
SELECT *, count(*) OVER (PARTITION BY conformed_country) AS spelling_count FROM spellings
"""
