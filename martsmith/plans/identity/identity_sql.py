"""DuckDB reference queries for the identity jobs, using all-pairs comparison where simplest."""

from martsmith.functions.sql_forms import parse_timestamp_sql, title_case_sql
from martsmith.plans.mart.dimensions_sql import (
    FIRST_LISTINGS_SQL,
    MERCHANTS_CLEAN_SQL,
    rekeyed_ids_sql,
)
from martsmith.plans.mart.orders_sql import transaction_fact_sql

_USER_FEEDS = ["user_data", "user_credit_card", "user_job"]


def _user_id_digits_sql(feeds: list[str]) -> str:
    return " UNION ".join(
        f"SELECT regexp_extract(user_id, '[0-9]+') AS digits FROM {feed}"
        for feed in feeds
    )


def _edit_distance_sql(left: str, right: str) -> str:
    """Build edit distance SQL, mapping each code point to one byte because DuckDB counts bytes."""
    alphabet = f"list_distinct(regexp_extract_all({left} || {right}, '(?s).'))"
    encoded = [
        f"""coalesce(array_to_string(list_transform(regexp_extract_all({text}, '(?s).'),
                     lambda letter: chr(list_position(letters, letter))), ''), '')"""
        for text in (left, right)
    ]
    return f"list_transform([{alphabet}], lambda letters: levenshtein({', '.join(encoded)}))[1]"


def _edit_distance_lower_bound_sql(left: str, right: str) -> str:
    """Build SQL for a cheap edit distance lower bound, treating all non-ASCII characters as equal."""
    masked = [
        rf"regexp_replace({text}, '[^\x00-\x7f]', '?', 'g')" for text in (left, right)
    ]
    return f"levenshtein({', '.join(masked)})"


USER_IDS_REKEY_SQL = " UNION ALL ".join(
    f"FROM ({rekeyed_ids_sql(feed)})" for feed in _USER_FEEDS
)

USER_ID_CROSSWALK_SQL = f"""
WITH persons AS (
    SELECT min(row_no) AS first_row_no, user_id AS old_user_id, name
    FROM user_data WHERE user_id IS NOT NULL GROUP BY user_id, name
), movers AS (
    SELECT first_row_no, row_number() OVER (ORDER BY first_row_no) AS turn
    FROM (FROM persons QUALIFY first_row_no > min(first_row_no) OVER (PARTITION BY old_user_id))
), used AS (
    SELECT try_cast(digits AS BIGINT) AS n FROM ({_user_id_digits_sql([*_USER_FEEDS, "order_data"])})
), free AS (
    SELECT n, row_number() OVER (ORDER BY n) AS turn
    FROM (SELECT unnest(range(10000, 10000 + count(*) + (SELECT count(*) FROM movers))) AS n
          FROM used)
    ANTI JOIN used USING (n)
)
SELECT first_row_no, old_user_id, name, coalesce('USER' || n, old_user_id) AS new_user_id
FROM persons LEFT JOIN movers USING (first_row_no) LEFT JOIN free USING (turn)
"""

UNUSED_USER_ID_RANGES_SQL = f"""
WITH used AS (
    SELECT try_cast(digits AS BIGINT) AS n FROM ({_user_id_digits_sql(_USER_FEEDS)})
    WHERE length(digits) <= 18 AND n >= 10000
    UNION SELECT 9999
)
SELECT n + 1 AS range_start, lead(n, 1, 100000) OVER (ORDER BY n) - 1 AS range_end,
       range_end - n AS free_count
FROM used QUALIFY free_count > 0
"""

DUPLICATE_ORDER_FLAGS_SQL = """
SELECT row_no, order_id, row_number() OVER deliveries AS occurrence_no,
       count(*) OVER (PARTITION BY order_id) AS occurrences,
       occurrence_no > 1 AS has_earlier, occurrence_no < occurrences AS has_later,
       occurrences > 1 AS is_repeated,
       [user_id, estimated_arrival, transaction_date] IS DISTINCT FROM
           first_value([user_id, estimated_arrival, transaction_date]) OVER deliveries
           AS differs_from_first
FROM order_data WINDOW deliveries AS (PARTITION BY order_id ORDER BY row_no)
"""

ORDER_USER_RESOLUTION_SQL = f"""
WITH matched AS (
    SELECT o.row_no, o.order_id, o.user_id, count(u.row_no) AS candidate_count,
           min(u.row_no) AS earliest,
           first(u.row_no ORDER BY created DESC, u.row_no) FILTER (created <= placed) AS newest
    FROM (SELECT *, {parse_timestamp_sql("transaction_date")} AS placed FROM order_data) o
    LEFT JOIN (SELECT *, {parse_timestamp_sql("creation_date")} AS created FROM user_data) u
        ON u.user_id = o.user_id
    GROUP BY ALL
)
SELECT row_no, order_id, user_id, candidate_count, coalesce(newest, earliest) AS profile_row_no,
       CASE WHEN newest IS NOT NULL THEN 'as_of' WHEN earliest IS NOT NULL THEN 'first'
            ELSE 'none' END AS match_kind
FROM matched
"""

FACT_WITH_RESOLVED_USERS_SQL = transaction_fact_sql(
    orders=f"""(SELECT order_id, coalesce(new_user_id, user_id) AS user_id
                FROM ({ORDER_USER_RESOLUTION_SQL})
                LEFT JOIN ({rekeyed_ids_sql("user_data")}) ids ON ids.row_no = profile_row_no)"""
)

USER_FEED_MISMATCHES_SQL = """
WITH people AS (
    SELECT user_id, name, count(*) FILTER (feed = 1) AS profile_rows,
           count(*) FILTER (feed = 2) AS card_rows, count(*) FILTER (feed = 3) AS job_rows
    FROM (SELECT user_id, name, 1 AS feed FROM user_data
          UNION ALL SELECT user_id, name, 2 FROM user_credit_card
          UNION ALL SELECT user_id, name, 3 FROM user_job)
    GROUP BY ALL
)
SELECT *, EXISTS (FROM people o WHERE o.user_id IS NOT DISTINCT FROM p.user_id AND o.name <> p.name
                  AND trim(lower(o.name), ' ') = trim(lower(p.name), ' ')) AS has_other_spelling
FROM people p WHERE (profile_rows, card_rows, job_rows) <> (1, 1, 1)
"""

USER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE memberships AS (
    SELECT 'u' || user_id AS a, 'd' || device_address AS b FROM user_data
    UNION SELECT 'u' || user_id, 'c' || credit_card_number FROM user_credit_card
), edges AS (
    SELECT a, b FROM memberships UNION SELECT b, a FROM memberships
), reach(origin, node) AS (
    SELECT DISTINCT a, a FROM memberships WHERE a IS NOT NULL
    UNION SELECT origin, b FROM reach JOIN edges ON a = node
)
SELECT origin[2:] AS user_id, min(node[2:]) AS cluster_id, count(*) AS cluster_size
FROM reach WHERE node LIKE 'u%' GROUP BY origin
"""

MERCHANT_NEAR_DUPLICATES_SQL = f"""
WITH shops AS (
    SELECT merchant_id, city, name, lower(name) AS text FROM ({MERCHANTS_CLEAN_SQL})
), pairs AS MATERIALIZED (
    SELECT a.merchant_id AS merchant_id_a, b.merchant_id AS merchant_id_b, a.city,
           a.name AS name_a, b.name AS name_b, {_edit_distance_sql("a.text", "b.text")}::INT AS distance
    FROM shops a JOIN shops b ON a.city = b.city AND a.merchant_id < b.merchant_id
    WHERE {_edit_distance_lower_bound_sql("a.text", "b.text")} <= 1
)
FROM pairs WHERE distance <= 1
"""

UNMATCHED_PRODUCT_NAMES_SQL = f"""
WITH catalogue AS (
    SELECT product_name AS name, lower(product_name) AS text FROM ({FIRST_LISTINGS_SQL})
), unmatched AS (
    SELECT name, lower(name) AS text, count(*) AS line_count
    FROM (SELECT {title_case_sql("product_name")} AS name FROM line_item_products
          WHERE product_name IS NOT NULL)
    ANTI JOIN catalogue USING (name) GROUP BY name
), near AS MATERIALIZED (
    SELECT u.name, c.name AS suggested_name, {_edit_distance_sql("u.text", "c.text")}::INT AS distance
    FROM (SELECT *, length(text) + unnest([-2, -1, 0, 1, 2]) AS size FROM unmatched) u
    JOIN catalogue c ON length(c.text) = size
    WHERE {_edit_distance_lower_bound_sql("u.text", "c.text")} <= 2
)
SELECT u.name AS product_name, line_count, suggested_name, distance
FROM unmatched u LEFT JOIN near n ON n.name = u.name AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY u.name ORDER BY distance, suggested_name) = 1
"""
