"""Tests that dictionary encoding round-trips column values losslessly."""

from __future__ import annotations

import pytest

from martsmith.operators import codes
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize(
    ("limit", "carried"), [(100, ["n", codes.CODE_COLUMN]), (2, ["n", "a", "b"])]
)
def test_round_trips_within_and_above_dictionary_size_limit(
    spark, monkeypatch, limit, carried
):
    monkeypatch.setattr(codes, "MAX_ENTRIES", limit)
    values = [
        ("x", None),
        (None, "x"),
        (None, None),
        ("", None),
        ("X", "x"),
        ("x ", "x"),
    ]
    rows = [(n % 4, *values[n % 6]) for n in range(30)]
    df = create_df(spark, "n int, a string, b string", rows)
    encoder = codes.DictionaryEncoder(df, ["a", "b"])
    assert encoder.encode(df).columns == carried
    assert_rows_equal(encoder.decode(encoder.encode(df)), rows)
