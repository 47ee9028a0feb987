"""DuckDB reference queries for the incremental fact load, inferred member and versioning jobs."""

from martsmith.functions.sql_forms import (
    keep_first_sql,
    month_label_sql,
    parse_timestamp_sql,
)
from martsmith.plans.mart import dimensions_sql
from martsmith.plans.mart.orders_sql import (
    ORDER_DIMENSION_SQL,
    TRANSACTION_FACT_SQL,
    transaction_fact_sql,
    order_dimension_sql,
)

FACT_INCREMENTAL_LOAD_SQL = transaction_fact_sql(
    f"""{month_label_sql(parse_timestamp_sql("o.transaction_date"))} AS order_month,
        CASE WHEN received_at < '2023-01-01' THEN 1 WHEN received_at < '2023-07-01' THEN 2
             ELSE 3 END AS load_no"""
)

_MISSING_MEMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}_dimension' AS dimension_name, {name}_id AS member_id, count(*) AS fact_rows,
               count(DISTINCT order_id) AS order_count
        FROM fact ANTI JOIN ({query}) USING ({name}_id) WHERE {name}_id IS NOT NULL GROUP BY 2"""
    for name, query in {
        "user": dimensions_sql.UNCHANGED_USERS_SQL,
        "merchant": dimensions_sql.MERCHANT_DIMENSION_SQL,
        "staff": dimensions_sql.STAFF_DIMENSION_SQL,
        "campaign": dimensions_sql.CAMPAIGN_DIMENSION_SQL,
    }.items()
)

INFERRED_DIMENSION_MEMBERS_SQL = f"""
WITH fact AS MATERIALIZED ({TRANSACTION_FACT_SQL}) {_MISSING_MEMBERS_SQL}
"""

MERCHANT_HISTORY_SQL = f"""
WITH dated AS (
    SELECT *, [name, street, state, city, country, contact_number] AS details
    FROM ({dimensions_sql.MERCHANT_RECORDS_SQL})
    WHERE merchant_id IS NOT NULL AND creation_date IS NOT NULL
), openings AS (
    FROM {keep_first_sql("dated", "merchant_id, creation_date", "row_no DESC")}
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY merchant_id ORDER BY creation_date)
)
SELECT merchant_id, (row_number() OVER by_date)::INT AS version_no, creation_date AS valid_from,
       lead(creation_date) OVER by_date AS valid_to, valid_to IS NULL AS is_current,
       name, street, state, city, country, contact_number
FROM openings WINDOW by_date AS (PARTITION BY merchant_id ORDER BY creation_date)
"""

ORDER_DIMENSION_CHANGES_SQL = f"""
WITH earlier AS ({order_dimension_sql("(FROM order_data WHERE received_at < '2023-07-01')")}),
later AS ({ORDER_DIMENSION_SQL})
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""
