"""DuckDB expressions for the cleaning rules, used by the ``*_sql`` modules alongside the jobs.

Those modules provide the reference SQL that each job is tested against. They share no code or
constants with the Spark implementation, so a shared bug can't make the comparison pass.
"""

_WHITE_SPACE = r"[\t-\r \x{85}\p{Z}]"


def is_timestamp_format_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?"
    return f"regexp_full_match({text}, '{pattern}')"


def parse_timestamp_sql(text: str) -> str:
    return f"""CASE WHEN {is_timestamp_format_sql(text)} AND {text}[1:4] <> '0000' AND {text}[12:13] < '24'
                    AND {text}[18:19] < '60' THEN try_cast({text} AS TIMESTAMP) END"""


def month_label_sql(time: str) -> str:
    return f"coalesce(strftime({time}, '%Y-%m'), 'unknown')"


def week_number_sql(time: str) -> str:
    return f"""(CASE WHEN isoyear({time}) < year({time}) THEN 0
                     WHEN isoyear({time}) > year({time}) THEN 53 ELSE week({time}) END)::INT"""


def to_price_sql(value: str) -> str:
    return f"try_cast(round_even({value} * 100, 0) / 100 AS DECIMAL(12, 2))"


def sum_amount_sql(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"


def parse_quantity_sql(text: str) -> str:
    digits = f"regexp_extract({text}, '[0-9]+')"
    return f"CASE WHEN length({digits}) <= 9 THEN try_cast({digits} AS INT) END"


def title_case_sql(text: str) -> str:
    return rf"""array_to_string(list_transform(regexp_extract_all({text}, '\pL+|\PL+'),
                                lambda run: upper(run[1]) || lower(run[2:])), '')"""


def pad_merchant_id_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^MERCHANT(\d{{4}})$', 'MERCHANT0\1')"


def normalize_street_sql(text: str) -> str:
    return rf"""array_to_string(list_transform(
        list_filter(regexp_split_to_array({text}, '{_WHITE_SPACE}+'), lambda word: word <> ''),
        lambda word: CASE WHEN regexp_full_match(word, '\d+')
            THEN repeat('0', 5 - length(ltrim(word, '0'))) || ltrim(word, '0')
            ELSE upper(word[1]) || lower(word[2:]) END), ' ')"""


def normalize_city_sql(text: str) -> str:
    return f"CASE {text} WHEN 'Louisville/Jefferson' THEN 'Louisville' ELSE {text} END"


def normalize_phone_sql(text: str) -> str:
    return (
        rf"'+' || regexp_replace(regexp_replace({text}, '\P{{Nd}}', '', 'g'), '^1', '')"
    )


def availed_label_sql(flag: str) -> str:
    return f"CASE coalesce({flag}, 0) WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END"


def fold_accents_sql(text: str) -> str:
    unaccented = rf"""array_to_string(list_transform(
        regexp_extract_all({text}, '(?s)\p{{Latin}}\pM*|.'),
        lambda letter: CASE WHEN regexp_matches(letter, '\p{{Latin}}')
                            THEN strip_accents(letter) ELSE letter END), '')"""
    without_strokes = f"translate({unaccented}, 'øØłŁđĐħĦŧŦ', 'oOlLdDhHtT')"
    return (
        f"replace(replace(replace({without_strokes}, 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE')"
    )


def repair_mojibake_sql(text: str) -> str:
    latin1_bytes = f"""unhex(array_to_string(list_transform(regexp_extract_all({text}, '(?s).'),
                       lambda letter: printf('%02x', unicode(letter))), ''))"""
    return rf"""coalesce(CASE WHEN regexp_full_match({text}, '[\x00-\xff]*')
                              THEN try(decode({latin1_bytes})) END, {text})"""


def normalize_country_sql(text: str, moldova: str = "Republic of Moldova") -> str:
    return rf"""list_transform([regexp_replace({text}, '(?s){_WHITE_SPACE}*\(.*\)', '')],
        lambda bare: CASE bare
            WHEN 'Moldova, Republic of' THEN '{moldova}'
            WHEN 'Tanzania, United Republic of' THEN 'United Republic of Tanzania'
            WHEN 'Taiwan, Province of China' THEN 'Taiwan'
            WHEN 'Palestine, State of' THEN 'State of Palestine'
            WHEN 'Korea, Republic of' THEN 'Korea'
            WHEN 'Congo, Democratic Republic of the' THEN 'Congo'
            ELSE bare END)[1]"""


def keep_first_sql(table: str, keys: str, order_by: str = "row_no") -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"
