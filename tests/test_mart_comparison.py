"""Tests for comparing row occurrence counts between two tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from martsmith.plans.quality.mart_comparison import count_row_occurrences
from tests.support import assert_rows_equal, to_multiset, create_df, get_physical_plan


@pytest.mark.parametrize("is_hot", [False, True])
def test_counts_rows_in_one_shuffle_partitioned_by_key_unless_skewed(spark, is_hot):
    key = F.lit(None).cast("long") if is_hot else F.floor(F.col("id") / 4)
    left_df, right_df = (
        spark.range(start, 20_000).select(
            key.alias("key"), F.shiftright("id", 1).alias("item")
        )
        for start in (0, 5)
    )
    counts_df = count_row_occurrences(left_df, right_df, "key")
    left_counts = to_multiset(left_df)
    right_counts = to_multiset(right_df)
    _, pre_shuffle_plan = get_physical_plan(counts_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert ("item" in pre_shuffle_plan.splitlines()[0]) == is_hot
    assert_rows_equal(
        counts_df,
        [
            (*row, left_counts[row], right_counts[row])
            for row in left_counts | right_counts
        ],
    )


def test_low_cardinality_columns_are_compared_without_being_shuffled(spark):
    left_rows = [(1, "saw"), (1, "saw"), (1, None), (2, ""), (None, "axe")]
    right_rows = [(1, "saw"), (1, None), (2, None), (None, "Axe")]
    left_df, right_df = (
        create_df(spark, "key int, item string", rows)
        for rows in (left_rows, right_rows)
    )
    counts_df = count_row_occurrences(left_df, right_df, "key", ["item"])
    assert "item" not in "".join(
        re.findall(r"keys=\[.*?\]", get_physical_plan(counts_df))
    )
    assert_rows_equal(
        counts_df,
        [
            (*row, left_rows.count(row), right_rows.count(row))
            for row in {*left_rows, *right_rows}
        ],
    )
