"""Tests for row numbering and positional joins, checked against ``enumerate`` and ``zip``."""

from __future__ import annotations

from random import Random

import pytest

from martsmith.operators import pieces
from martsmith.operators.numbering import (
    Numbering,
    merge_consecutive_runs,
    number_rows,
    positional_join,
)
from tests.support import (
    assert_rows_equal,
    to_dicts,
    create_df,
    get_physical_plan,
    settings,
)


def generate_sort_keys(size: int) -> list[int]:
    """Return shuffled distinct keys covering a dense range, sparse values and the int64 bounds."""
    rng = Random(size)
    pool = [
        2**63 - 1,
        -(2**63),
        *range(size // 2),
        *rng.sample(range(size, 10**15), size),
    ]
    return rng.sample(pool[:size], size)


@pytest.mark.parametrize("size", [0, 1, 300])
def test_rows_are_numbered_without_gaps(spark, size):
    numbered = number_rows(
        create_df(spark, "place long", zip(generate_sort_keys(size))), ["place"]
    )
    assert numbered.size == size
    assert_rows_equal(
        numbered.rows.select("position", "place"),
        enumerate(sorted(generate_sort_keys(size))),
    )


def test_nulls_sort_first(spark):
    numbered = number_rows(
        create_df(spark, "name string", zip(["b", None, ""])), ["name"]
    )
    assert_rows_equal(numbered.rows, [(None, 0), ("", 1), ("b", 2)])


def test_rows_from_returns_rows_at_or_after_position(spark):
    df = create_df(spark, "place long", zip(generate_sort_keys(300)))
    numbering = Numbering(df, ["place"])
    for position in {0, 1, 150, 299, 300, *numbering.starts}:
        assert_rows_equal(
            numbering.rows_from(df, position),
            zip(sorted(generate_sort_keys(300))[position:]),
        )


@pytest.mark.parametrize(
    ("left_size", "right_size"),
    [(0, 5), (5, 0), (1, 1), (3, 900), (900, 3), (700, 701)],
)
def test_positional_join_matches_zip_of_sorted_inputs(spark, left_size, right_size):
    left = generate_sort_keys(left_size)
    right = generate_sort_keys(right_size)
    joined = positional_join(
        create_df(spark, "n long, a long", zip(left, left)),
        create_df(spark, "n long, b long", zip(right, right)),
        ["n"],
    )
    assert_rows_equal(joined, zip(range(left_size), sorted(left), sorted(right)))


def test_positional_join_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(pieces, "MIN_TASKS", 150)
    left = generate_sort_keys(200)
    right = generate_sort_keys(120)
    with settings(spark, {"spark.sql.shuffle.partitions": "150"}):
        joined = positional_join(
            create_df(spark, "n long, a long", zip(left, left)),
            create_df(spark, "n long, b long", zip(right, right)),
            ["n"],
        )
        assert_rows_equal(joined, zip(range(200), sorted(left), sorted(right)))


def test_positional_join_prefers_left_columns_and_truncates_to_shorter_side(spark):
    left = create_df(spark, "n long, id string", [(9, "c"), (1, "a"), (5, "b")])
    right = create_df(
        spark, "n long, id string, price int", [(900, "x", 2), (9, "y", 1)]
    )
    assert to_dicts(positional_join(left, right, ["n"]).orderBy("position")) == [
        {"position": 0, "id": "a", "price": 1},
        {"position": 1, "id": "b", "price": 2},
    ]


def test_positional_join_shuffles_each_side_once(spark):
    plan = get_physical_plan(
        positional_join(spark.range(1000), spark.range(5, 2000, 2), ["id"])
    )
    assert plan.count("Exchange") == 2


def test_consecutive_runs_split_at_gaps_and_label_changes(spark):
    df = create_df(spark, "n long, kind string", zip([1, 2, 3, 4, 6, 7], "aabaaa"))
    expected = [("a", 1, 2), ("b", 3, 3), ("a", 4, 4), ("a", 6, 7)]
    assert_rows_equal(merge_consecutive_runs(df, "n", ["kind"]), expected)
