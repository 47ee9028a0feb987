"""Approximate results stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from martsmith.functions.sql_forms import (
    month_label_sql,
    parse_timestamp_sql,
    pad_merchant_id_sql,
)
from martsmith.plans.reports.reports_sql import ORDER_TOTALS_SQL
from martsmith.plans.sketches import feed_profiles, sales_estimates
from martsmith.sources.feeds import FEED_SCHEMAS
from tests.support import assert_rows_equal, to_multiset, to_dicts, read_feed, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, data_dir, store):
    exact_sql = f"""
        SELECT merchant, order_year, count(DISTINCT user_id)
        FROM (SELECT {pad_merchant_id_sql("merchant_id")} AS merchant, user_id,
                     year({parse_timestamp_sql("transaction_date")}) AS order_year
              FROM order_data JOIN order_merchants USING (order_id))
        WHERE COLUMNS(*) IS NOT NULL GROUP BY merchant, ROLLUP (order_year)"""
    estimates = sales_estimates.approx_distinct_buyers(spark, data_dir, store.folder)
    assert {row[:2]: row[2] for row in to_multiset(estimates)} == pytest.approx(
        {row[:2]: row[2] for row in to_multiset(run_sql(exact_sql, data_dir))}, rel=0.05
    )

    sketches = store["buyer_sketches"].read()
    merged_twice = sales_estimates.estimate_distinct_buyers(sketches.union(sketches))
    assert {row[:2]: row[2] for row in to_multiset(merged_twice)} == pytest.approx(
        {row[:2]: row[2] for row in to_multiset(estimates)}, rel=0.02
    )


def test_order_value_quantiles(spark, data_dir):
    exact_sql = f"""SELECT {month_label_sql("order_time")}, list(order_total ORDER BY order_total)
                FROM ({ORDER_TOTALS_SQL}) GROUP BY 1"""
    totals_by_month = dict(to_multiset(run_sql(exact_sql, data_dir)).keys())
    estimates = to_dicts(sales_estimates.approx_order_value_quantiles(spark, data_dir))
    assert len(estimates) == len(totals_by_month)
    for row in estimates:
        totals = totals_by_month[row["order_month"]]
        assert row["order_count"] == len(totals)
        for name, quantile in sales_estimates.QUANTILES.items():
            ranks = range(
                bisect_left(totals, row[name]) + 1, bisect_right(totals, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(totals)) <= 0.005 * len(totals) + 1
                for rank in ranks
            )


def test_dominant_keys(spark, data_dir):
    estimates = to_dicts(feed_profiles.approx_dominant_keys(spark, data_dir))
    for feed, columns in feed_profiles.PROFILED_KEYS.items():
        for column in columns:
            exact_counts = Counter(
                row[column]
                for row in read_feed(data_dir, feed)
                if row[column] is not None
            )
            estimates_by_key = {
                row["key_value"]: row
                for row in estimates
                if row["key_column"] == column
            }
            dominant_keys = {
                key
                for key, count in exact_counts.items()
                if count >= 0.01 * exact_counts.total()
            }
            assert dominant_keys <= estimates_by_key.keys()
            for key, row in estimates_by_key.items():
                assert row["filled_rows"] == exact_counts.total()
                error = abs(row["estimated_rows"] - exact_counts[key])
                assert error <= 0.005 * exact_counts.total() <= exact_counts[key]


def test_feed_profile(spark, data_dir):
    expected, distinct_counts = [], {}
    for feed in FEED_SCHEMAS.keys() - {"feed_files"}:
        rows = read_feed(data_dir, feed)
        for column in (
            name for name, dtype in FEED_SCHEMAS[feed].items() if dtype == "string"
        ):
            value_counts = Counter(row[column] for row in rows)
            null_count = value_counts.pop(None, 0)
            expected.append(
                (
                    feed,
                    column,
                    len(rows),
                    null_count,
                    value_counts[""],
                    max(map(len, value_counts)),
                )
            )
            distinct_counts[feed, column] = len(value_counts)
    profile = feed_profiles.approx_feed_profile(spark, data_dir).toArrow()
    assert_rows_equal(profile.drop("distinct_values"), expected)
    assert {row[:2]: row[-1] for row in to_multiset(profile)} == pytest.approx(
        distinct_counts, rel=0.05
    )


def test_empty_feeds_still_have_a_profile(spark, empty_dir):
    profile = feed_profiles.approx_feed_profile(spark, empty_dir)
    assert_rows_equal(
        profile.drop("table_name", "column_name"), [(0, 0, 0, None, 0)] * 45
    )
