"""DuckDB reference queries for the refresh and publish jobs."""

from martsmith.plans.mart import dimensions_sql, orders_sql

# Maps each published table to its key column and query, in build order.
MART_TABLES = {
    "campaign_dimension": ("CAMPAIGN_ID", dimensions_sql.CAMPAIGN_DIMENSION_SQL),
    "product_dimension": ("PRODUCT_ID", dimensions_sql.PRODUCT_DIMENSION_SQL),
    "user_dimension": (
        "USER_ID",
        f"SELECT * EXCLUDE (source_row_no) FROM ({dimensions_sql.USER_DIMENSION_SQL})",
    ),
    "merchant_dimension": ("MERCHANT_ID", dimensions_sql.MERCHANT_DIMENSION_SQL),
    "staff_dimension": ("STAFF_ID", dimensions_sql.STAFF_DIMENSION_SQL),
    "order_dimension": ("ORDER_ID", orders_sql.ORDER_DIMENSION_SQL),
    "transaction_fact_table": ("ORDER_ID", orders_sql.TRANSACTION_FACT_SQL),
}

MART_FULL_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               count(DISTINCT "{key}") AS distinct_keys FROM ({query})"""
    for table, (key, query) in MART_TABLES.items()
)

MART_REFRESH_RESTART_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {2 if key == "ORDER_ID" else 1} AS built_in_run,
               count(*) AS row_count FROM ({query})"""
    for table, (key, query) in MART_TABLES.items()
)

MERCHANT_STAFF_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{name}_dimension' AS table_name, {run_order} AS run_order, count(*) AS row_count,
               count(*) - count({name}_id) AS null_keys,
               count(*) - count({name}_creation_date) AS undated_rows
        FROM ({MART_TABLES[f"{name}_dimension"][1]})"""
    for run_order, name in enumerate(["merchant", "staff"], 1)
)

WAREHOUSE_PUBLISH_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, unnest(measured)
        FROM (SELECT struct_pack(
                  row_count := count(*),
                  filled_count := count(COLUMNS(*)),
                  max_length := max(if(typeof(COLUMNS(*)) = 'VARCHAR',
                                       length(COLUMNS(*)::VARCHAR), NULL))::INT)
              FROM ({query}))
        UNPIVOT (measured FOR column_name IN (COLUMNS(*)))"""
    for table, (_, query) in MART_TABLES.items()
)
