"""Tests comparing column functions with Python and pandas on edge cases and random values.

The garbled text, phone numbers and card numbers are synthetic test data.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martsmith.functions import money, standards, text, times
from tests import awkward
from tests.support import to_dicts, create_df


@pytest.fixture
def apply(spark) -> Callable:
    def evaluate(
        function: Callable, values: Sequence, data_type: str = "string"
    ) -> list:
        df = create_df(
            spark, f"place int, value {data_type}", enumerate(values)
        ).repartition(2)
        results = to_dicts(df.select("place", function(F.col("value")).alias("result")))
        return [row["result"] for row in sorted(results, key=lambda row: row["place"])]

    return evaluate


def generate_random_texts(tokens: Sequence[str], count: int = 2000) -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]


def test_title_case_matches_python(apply):
    names = generate_random_texts("aBzéÉßǆяЖ3' -_\t\n😀")
    assert apply(text.title_case, names) == [name.title() for name in names]


def test_title_keys_map_one_to_one_to_title_cased_values(apply):
    # Some of these letters map to ASCII characters during case conversion.
    names = generate_random_texts(
        ["s", "S", "ß", "ſ", "i", "İ", "ı", "\u0307", "é", " "]
    )
    titles = apply(text.title_case, names)
    keys = apply(text.title_key, names)
    assert len(set(titles)) == len(set(keys)) == len(set(zip(titles, keys)))
    assert apply(partial(text.title_key, is_titled=True), titles) == keys


def test_street_normalization_matches_python(apply):
    def normalize_word(word: str) -> str:
        return (
            word.lstrip("0").zfill(5)
            if re.fullmatch("[0-9]+", word)
            else word.capitalize()
        )

    streets = generate_random_texts([*"0007aBÉ-٣  \t\n\u00a0\u3000", "123456"])
    assert apply(standards.street, streets) == [
        " ".join(map(normalize_word, street.split())) for street in streets
    ]


def test_strip_parentheses_matches_python_and_preserves_long_unclosed_input(apply):
    names = generate_random_texts("ab(()) \n ")
    expected = [re.sub(r"(?s)\s*\(.*\)", "", name) for name in names]
    unclosed = " " * 300_000 + "x" * 300_000 + "(" * 300_000
    assert apply(text.strip_parentheses, [*names, unclosed]) == [*expected, unclosed]


def test_price_rounding_matches_pandas(apply):
    rng = Random(0)
    prices = [rng.randrange(1, 10**7) / 1000 for _ in range(5000)]
    prices += [0.125, 1.005, 2.675, -0.135]
    expected = [f"{price:.2f}" for price in pd.Series(prices).round(2)]
    assert (
        apply(lambda price: money.to_price(price).cast("string"), prices, "double")
        == expected
    )


def test_invalid_or_out_of_range_prices_become_null(apply):
    prices = [None, float("nan"), float("inf"), -1e308, 9999999999.996]
    assert apply(money.to_price, prices, "double") == [None] * len(prices)


@pytest.mark.parametrize(
    ("function", "spellings", "unit"),
    [
        (standards.discount, ["pct", "%%", "percent"], "%"),
        (standards.quantity, ["px", "pieces", "piece", "pcs", "PCs", "PC"], "Pieces"),
    ],
)
def test_unit_normalization_matches_pandas_replace(apply, function, spellings, unit):
    values = generate_random_texts([*spellings, unit, "5", " ", "s", "Pcs"])
    expected = pd.Series(values).replace(dict.fromkeys(spellings, unit), regex=True)
    assert apply(function, values) == list(expected)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            standards.user_country,
            {
                "São Ærø Łódź Groß": "Sao AEro Lodz Gross",
                "Vie\u0302\u0323t ǽ": "Viet ae",
                "Йемен Ελλάδα 한국": "Йемен Ελλάδα 한국",
                "Tamor\u00a0 (North) and (South) Isles": "Tamor Isles",
                "Móldova, Republic of (the)": "Republic of Moldova",
            },
        ),
        (
            standards.merchant_country,
            {
                "CÃ´te (x)": "Côte",
                "Côte": "Côte",
                "Łomvia Ã©": "Łomvia Ã©",
                "\xed\xa0\x80": "\xed\xa0\x80",
                "Moldova, Republic of": "Moldova, Republic of",
                "Korea, Republic of": "Korea",
            },
        ),
        (
            standards.staff_country,
            {"Moldova, Republic of": "Republic of Moldova", "TÃ¼r": "Tür"},
        ),
        (
            standards.phone,
            {
                "+1 (555) 01": "+55501",
                "11": "+1",
                "21": "+21",
                "１２": "+１２",
                "": "+",
            },
        ),
        (
            standards.merchant_name,
            {"a.com.com, Inc": "a Inc", "telecom, inc": "telecom, inc"},
        ),
        (
            standards.merchant_id,
            {"MERCHANT1234": "MERCHANT01234", "MERCHANT123\n": "MERCHANT123\n"},
        ),
        (
            standards.next_product_id,
            {"P00009": "P00010", "P99999": "P100000", "P-1234": "P-1234"},
        ),
        (
            standards.city,
            {"Louisville/Jefferson": "Louisville", "Louisville/J": "Louisville/J"},
        ),
        (
            standards.units,
            {"x12y3": 12, "999999999": 999999999, "0000000001 2": None, "few": None},
        ),
        (standards.discount_percent, {"2024: 15%": 15, "1000%": None, "007": 7}),
    ],
)
def test_standardization_rules(apply, function, cases):
    assert apply(function, [*cases, None]) == [*cases.values(), None]


def test_product_types_are_mapped_before_underscores_are_replaced(apply):
    assert apply(
        standards.product_type, ["school supplies", "school_supplies", None]
    ) == [
        "stationary and school supplies",
        "school supplies",
        "others",
    ]


def test_card_numbers_are_zero_padded_without_truncation(apply):
    numbers = [0, 42, -42, 12345678901, -(2**63)]
    expected = [str(number).zfill(10) for number in numbers]
    assert apply(standards.card_number, [*numbers, None], "long") == [*expected, None]


def test_availed_labels(apply):
    assert apply(standards.availed_label, [1, 0, None, 2], "int") == [
        "Yes",
        "No",
        "No",
        None,
    ]


def test_parses_only_valid_timestamps(apply):
    expected = [datetime.fromisoformat(value) for value in awkward.VALID_TIMESTAMPS]
    assert apply(times.parse_time, awkward.VALID_TIMESTAMPS) == expected
    assert set(apply(times.parse_time, awkward.INVALID_TIMESTAMPS)) == {None}


def test_iso_week_is_clamped_to_calendar_year(apply):
    def get_expected_week(day: date) -> int:
        iso_year, iso_week, _ = day.isocalendar()
        return {day.year - 1: 0, day.year: iso_week, day.year + 1: 53}[iso_year]

    days = [date(1995, 1, 1) + timedelta(offset) for offset in range(11000)]
    assert apply(times.week_in_year, days, "date") == list(map(get_expected_week, days))


def test_age_increments_on_birthday(apply):
    days = [date(2021, 2, 28), date(2021, 3, 1), date(2024, 2, 29), date(2000, 2, 28)]
    birth_date = F.lit(date(2000, 2, 29))
    assert apply(lambda day: times.age_in_years(birth_date, day), days, "date") == [
        20,
        21,
        24,
        -1,
    ]
