"""DuckDB reference queries for the campaign, product, user, merchant and staff jobs."""

from martsmith.functions.sql_forms import (
    normalize_city_sql,
    normalize_country_sql,
    keep_first_sql,
    fold_accents_sql,
    normalize_phone_sql,
    to_price_sql,
    normalize_street_sql,
    parse_timestamp_sql,
    title_case_sql,
    repair_mojibake_sql,
    pad_merchant_id_sql,
)
from martsmith.plans.intake.records_sql import (
    STAFF_HTML_INTAKE_SQL,
    delimited_records_sql,
)

_CAMPAIGN_HEADERS = ["campaign_id", "campaign_name", "campaign_description", "discount"]

CAMPAIGN_RECORDS_SQL = delimited_records_sql(
    "campaign_data", "tsv", "\t", _CAMPAIGN_HEADERS
)

CAMPAIGN_DIMENSION_SQL = f"""
SELECT campaign_id AS "CAMPAIGN_ID", campaign_name AS "CAMPAIGN_NAME",
       campaign_description AS "CAMPAIGN_DESCRIPTION",
       replace(discount, 'pct', '%').replace('%%', if(contains(discount, '%%'), '%', '%%'))
           .replace('percent', '%') AS "CAMPAIGN_DISCOUNT"
FROM ({CAMPAIGN_RECORDS_SQL})
UNION ALL SELECT 'CAMPAIGN00000', 'No Campaign', 'No Campaign', '0%'
"""

FIRST_LISTINGS_SQL = f"""
WITH titled AS (SELECT * REPLACE ({title_case_sql("product_name")} AS product_name) FROM product_list)
FROM {keep_first_sql("titled", "product_name")}
"""

PRODUCT_DIMENSION_SQL = rf"""
SELECT CASE WHEN row_no > min(row_no) OVER (PARTITION BY product_id)
                 AND regexp_matches(product_id, '\d{{5}}$')
            THEN product_id[:-6] || printf('%05d', try_cast(product_id[-5:] AS INT) + 1)
            ELSE product_id END AS "PRODUCT_ID",
       product_name AS "PRODUCT_NAME",
       CASE WHEN product_type = 'cosmetic' THEN 'cosmetics'
            WHEN product_type = 'technology' THEN 'electronics and technology'
            WHEN product_type = 'toolss' THEN 'tools'
            WHEN product_type IN ('school supplies', 'stationary')
                THEN 'stationary and school supplies'
            ELSE coalesce(replace(product_type, '_', ' '), 'others') END AS "PRODUCT_TYPE",
       {to_price_sql("price")} AS "PRODUCT_PRICE"
FROM ({FIRST_LISTINGS_SQL})
"""

USER_PROFILES_CLEAN_SQL = f"""
SELECT * REPLACE ({parse_timestamp_sql("creation_date")} AS creation_date, {parse_timestamp_sql("birthdate")} AS birthdate,
                  {normalize_street_sql("street")} AS street, {normalize_city_sql("city")} AS city,
                  {normalize_country_sql(fold_accents_sql("country"))} AS country)
FROM user_data
"""


def rekeyed_ids_sql(feed: str) -> str:
    return f"""
WITH repeats AS (
    SELECT row_no, row_number() OVER (ORDER BY row_no) AS turn
    FROM (FROM {feed} WHERE user_id IS NOT NULL
          QUALIFY row_no > min(row_no) OVER (PARTITION BY user_id))
), free AS (
    SELECT n, row_number() OVER (ORDER BY n) AS turn
    FROM range(10000, 100000) numbers(n)
    ANTI JOIN {feed} ON n::VARCHAR = regexp_extract(user_id, '[0-9]+')
), granted AS (
    SELECT row_no, 'USER' || n AS new_id FROM repeats JOIN free USING (turn)
    WHERE (SELECT count(*) FROM repeats) <= (SELECT count(*) FROM free)
)
SELECT '{feed}' AS feed, row_no, user_id AS old_user_id,
       coalesce(new_id, user_id) AS new_user_id, new_id IS NOT NULL AS rekeyed
FROM {feed} LEFT JOIN granted USING (row_no)
"""


USER_CARDS_CLEAN_SQL = """
SELECT * REPLACE (printf('%010d', credit_card_number) AS credit_card_number) FROM user_credit_card
"""

USER_JOBS_CLEAN_SQL = """
SELECT * REPLACE (if(job_level IS NULL AND job_title = 'Student', 'Student', job_level)
                      AS job_level)
FROM user_job
"""


def _with_rekeyed_ids_sql(rows: str, feed: str) -> str:
    return f"""(SELECT * EXCLUDE (feed, old_user_id, rekeyed)
                FROM ({rows}) JOIN ({rekeyed_ids_sql(feed)}) USING (row_no))"""


def _user_dimension_sql(join_keys: str) -> str:
    cards = _with_rekeyed_ids_sql(USER_CARDS_CLEAN_SQL, "user_credit_card")
    jobs = _with_rekeyed_ids_sql(USER_JOBS_CLEAN_SQL, "user_job")
    return f"""
SELECT p.row_no AS source_row_no, p.new_user_id AS "USER_ID",
       creation_date AS "USER_CREATION_DATE", p.name AS "USER_NAME", street AS "USER_STREET",
       state AS "USER_STATE", city AS "USER_CITY", country AS "USER_COUNTRY",
       birthdate AS "USER_BIRTHDATE", gender AS "USER_GENDER",
       device_address AS "USER_DEVICE_ADDRESS", user_type AS "USER_TYPE",
       credit_card_number AS "USER_CREDIT_CARD_NUMBER", issuing_bank AS "USER_ISSUING_BANK",
       job_title AS "USER_JOB_TITLE", job_level AS "USER_JOB_LEVEL"
FROM {_with_rekeyed_ids_sql(USER_PROFILES_CLEAN_SQL, "user_data")} p
JOIN {keep_first_sql(cards, join_keys)} c USING ({join_keys})
JOIN {keep_first_sql(jobs, join_keys)} j USING ({join_keys})
"""


USER_DIMENSION_SQL = _user_dimension_sql("user_id, name")
USER_DIMENSION_BY_FEED_SQL = _user_dimension_sql("new_user_id, name")

UNCHANGED_USERS_SQL = f"""
SELECT d.* FROM ({USER_DIMENSION_SQL}) d
JOIN user_data u ON u.row_no = d.source_row_no AND u.user_id = d."USER_ID"
"""

MERCHANT_RECORDS_SQL = f"""
SELECT row_no, {pad_merchant_id_sql("merchant_id")} AS merchant_id, {parse_timestamp_sql("creation_date")} AS creation_date,
       replace(replace(name, '.com', ''), ', Inc', ' Inc') AS name, {normalize_street_sql("street")} AS street,
       state, {normalize_city_sql("city")} AS city,
       {normalize_country_sql(repair_mojibake_sql("country"), moldova="Moldova, Republic of")} AS country,
       {normalize_phone_sql("contact_number")} AS contact_number
FROM merchant_data
"""

MERCHANTS_CLEAN_SQL = f"""
SELECT * EXCLUDE (row_no) FROM {keep_first_sql(f"({MERCHANT_RECORDS_SQL})", "merchant_id")}
"""

MERCHANT_DIMENSION_SQL = f"""
SELECT merchant_id AS "MERCHANT_ID", creation_date AS "MERCHANT_CREATION_DATE",
       name AS "MERCHANT_NAME", street AS "MERCHANT_STREET", state AS "MERCHANT_STATE",
       city AS "MERCHANT_CITY", country AS "MERCHANT_COUNTRY",
       contact_number AS "MERCHANT_CONTACT_NUMBER"
FROM ({MERCHANTS_CLEAN_SQL})
WHERE merchant_id IN (SELECT {pad_merchant_id_sql("o.merchant_id")} FROM order_merchants o)
"""

STAFF_DIMENSION_SQL = f"""
SELECT staff_id AS "STAFF_ID", name AS "STAFF_NAME", job_level AS "STAFF_JOB_LEVEL",
       {normalize_street_sql("street")} AS "STAFF_STREET", state AS "STAFF_STATE",
       {normalize_city_sql("city")} AS "STAFF_CITY", {normalize_country_sql(repair_mojibake_sql("country"))} AS "STAFF_COUNTRY",
       {normalize_phone_sql("contact_number")} AS "STAFF_CONTACT_NUMBER",
       {parse_timestamp_sql("creation_date")} AS "STAFF_CREATION_DATE"
FROM {keep_first_sql(f"({STAFF_HTML_INTAKE_SQL})", "staff_id", "file_no, record_no")}
"""
