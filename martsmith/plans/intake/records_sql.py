"""DuckDB reference queries for the text file ingestion jobs."""

_ORDER_HEADERS = ["order_id", "user_id", "estimated arrival", "transaction_date"]
_STAFF_HEADERS = [
    "staff_id",
    "name",
    "job_level",
    "street",
    "state",
    "city",
    "country",
    "contact_number",
    "creation_date",
]


def _select_by_header_sql(headers: list[str]) -> str:
    """Select columns by name from ``records(file_no, place, cells)``; ``place`` 1 is the header."""
    select_list = ", ".join(
        f"r.cells[list_position(h.cells, '{name}')] AS {name.replace(' ', '_')}"
        for name in headers
    )
    return f"""
SELECT r.file_no, r.place - 2 AS record_no, {select_list}
FROM records r JOIN records h ON h.file_no = r.file_no AND h.place = 1
WHERE r.place > 1 AND list_contains(h.cells, '{headers[0]}')"""


def delimited_records_sql(
    feed: str, file_format: str, sep: str, headers: list[str]
) -> str:
    field_pattern = rf'(?:"(?:[^"]|"")*"|[^"{sep}\r\n][^{sep}\r\n]*|)'
    record_pattern = rf"({field_pattern}(?:{sep}{field_pattern})*)\r?\n"
    return f"""
WITH files AS (
    SELECT file_no, ltrim(body, chr(65279)) || chr(10) AS body
    FROM feed_files WHERE feed = '{feed}' AND file_format = '{file_format}'
), split AS (
    SELECT file_no, list_filter(regexp_extract_all(body, '{record_pattern}', 1), lambda l: l <> '') AS lines
    FROM files WHERE regexp_full_match(body, '(?:{record_pattern})*')
), records AS (
    SELECT file_no, generate_subscripts(lines, 1) AS place,
           list_transform(
               regexp_extract_all('{sep}' || unnest(lines), '{sep}({field_pattern})', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS cells
    FROM split
)
{_select_by_header_sql(headers)} AND len(r.cells) <= len(h.cells)
"""


ORDER_CSV_INTAKE_SQL = delimited_records_sql("order_data", "csv", ",", _ORDER_HEADERS)

ORDER_JSON_INTAKE_SQL = """
WITH files AS MATERIALIZED (
    SELECT file_no, body FROM feed_files
    WHERE feed = 'order_data' AND file_format = 'json' AND json_valid(body)
), cells AS (
    SELECT file_no, if(json_type(body) = 'ARRAY', a.key, b.key)::BIGINT AS label,
           if(json_type(body) = 'ARRAY', b.key, a.key) AS heading, b.value ->> '$' AS text
    FROM files, json_each(body) a LEFT JOIN json_each(a.value) b ON true
)
SELECT file_no, row_number() OVER (PARTITION BY file_no ORDER BY label) - 1 AS record_no,
       max(text) FILTER (heading = 'order_id') AS order_id,
       max(text) FILTER (heading = 'user_id') AS user_id,
       max(text) FILTER (heading = 'estimated arrival') AS estimated_arrival,
       max(text) FILTER (heading = 'transaction_date') AS transaction_date
FROM cells
WHERE label IS NOT NULL AND file_no IN (SELECT file_no FROM cells WHERE heading = 'order_id')
GROUP BY file_no, label
"""

STAFF_HTML_INTAKE_SQL = rf"""
WITH split AS (
    SELECT file_no,
           regexp_extract_all(regexp_extract(body, '(?is)<table.*?</table>'), '(?is)<tr.*?</tr>')
               AS lines
    FROM feed_files WHERE feed = 'staff_data' AND file_format = 'html'
), records AS (
    SELECT file_no, generate_subscripts(lines, 1) AS place,
           regexp_extract_all(unnest(lines), '(?is)<t[dh].*?</t[dh]>')
               .list_transform(lambda c: regexp_replace(c, '<[^>]*>', '', 'g')
                   .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                   .replace('&#x27;', '''').replace('&amp;', '&')
                   .regexp_replace('\s+', ' ', 'g').trim(' '))
               .list_transform(lambda c: if(c IN ('', 'NaN', 'None'), NULL, c)) AS cells
    FROM split
)
{_select_by_header_sql(_STAFF_HEADERS)}
"""
