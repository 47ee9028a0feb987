"""Model tests: holdout accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest

from martsmith.operators import rate_model
from martsmith.plans.models import (
    forecast,
    outcomes,
    product_types,
    recommendations,
    segments,
)
from martsmith.plans.reports.reports_sql import (
    CUSTOMER_VALUE_SCORES_SQL,
    ORDER_LINES_WIDE_SQL,
)
from tests.support import assert_rows_equal, to_dicts, create_df, run_sql, write_feeds


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_delay_model_meets_holdout_auc_and_is_calibrated(spark, large_dir):
    scored = outcomes.order_delay_model(spark, large_dir).toPandas()
    assert scored.order_id.is_unique
    assert area_under_curve(scored.delayed, scored.delay_probability) >= 0.68
    assert abs(scored.delay_probability.mean() - scored.delayed.mean()) <= 0.03


def test_uptake_model_meets_holdout_auc(spark, large_dir):
    scored = outcomes.campaign_uptake_model(spark, large_dir).toPandas()
    assert scored.row_no.is_unique
    assert area_under_curve(scored.availed, scored.uptake_probability) >= 0.70


def test_delay_model_does_not_leak_holdout_labels(spark, tmp_path):
    orders = [
        {
            "order_id": f"o{n}",
            "estimated_arrival": f"{n % 3}days",
            "transaction_date": day,
        }
        for n, day in enumerate(
            ["2022-12-31"] * 30 + ["2023-01-01"] * 6 + ["soon", None]
        )
    ]
    train_delays = [{"order_id": f"o{n}", "delay_in_days": 2} for n in range(0, 30, 3)]
    holdout_delays = [
        {"order_id": "o31", "delay_in_days": days} for days in (-1, 5, None)
    ]
    baseline_df, labelled_df = (
        outcomes.order_delay_model(
            spark, write_feeds(tmp_path / name, order_data=orders, order_delays=delays)
        )
        for name, delays in [
            ("without", train_delays),
            ("with", train_delays + holdout_delays),
        ]
    )
    assert_rows_equal(baseline_df.drop("delayed"), labelled_df.drop("delayed"))
    assert_rows_equal(
        labelled_df.drop("delay_probability"),
        [(f"o{n}", n == 31) for n in range(30, 36)],
    )


def test_uptake_model_deduplicates_offers_and_predicts_half_when_untrained(
    spark, tmp_path
):
    offer = {"row_no": 1, "transaction_date": "2023-01-01", "availed": 1}
    invalid = [
        {**offer, "row_no": 2, "availed": 2},
        {**offer, "row_no": 3, "transaction_date": ""},
    ]
    feeds_dir = write_feeds(tmp_path, campaign_transactions=[offer, offer, *invalid])
    assert_rows_equal(
        outcomes.campaign_uptake_model(spark, feeds_dir), [(1, None, None, True, 0.5)]
    )


@pytest.mark.parametrize("late_shops", [(), ("a",), ("a", "b")])
def test_stored_rate_model_scores_new_rows(spark, store, late_shops):
    rows = [(n, shop, shop in late_shops) for n, shop in enumerate("ab" * 20)]
    rate_model.train_rate_model(
        create_df(spark, "id int, shop string, late boolean", rows),
        "id",
        ["shop"],
        "late",
        store["m"],
    )

    new_df = create_df(spark, "shop string", [("a",), ("b",), ("unseen",), (None,)])
    probabilities = {
        row["shop"]: row["p"]
        for row in to_dicts(rate_model.with_probability(new_df, "p", store["m"]))
    }
    assert all(0 < value < 1 for value in probabilities.values())
    assert [probabilities[shop] > 0.5 for shop in "ab"] == [
        shop in late_shops for shop in "ab"
    ]
    assert probabilities["unseen"] == probabilities[None]


def test_product_type_model_meets_holdout_accuracy(spark, sample_dir):
    holdout = product_types.product_type_model(spark, sample_dir).toPandas().dropna()
    assert (holdout.known_type == holdout.predicted_type).mean() >= 0.85


def test_product_type_model_predicts_only_training_labels(spark, tmp_path):
    untrained = [
        {
            "row_no": 5,
            "product_name": "odd one",
            "product_type": "secret",
            "price": -1.0,
        },
        {"row_no": 6, "product_name": "", "price": float("nan")},
        {"row_no": 7, "product_type": "nameless"},
    ]
    trained = [
        *untrained,
        {"row_no": 8, "product_name": "saw", "product_type": "toolss"},
    ]
    for name, products, expected in [
        ("untrained", untrained, None),
        ("trained", trained, "tools"),
    ]:
        result = product_types.product_type_model(
            spark, write_feeds(tmp_path / name, product_list=products)
        )
        assert_rows_equal(
            result, [("Odd One", "secret", expected), ("", None, expected)]
        )


def test_segments_are_compact_and_match_stored_centroids(spark, large_dir, store):
    result = segments.customer_segments(spark, large_dir, store.folder).toArrow()
    assert_rows_equal(
        result.drop("segment"),
        run_sql(CUSTOMER_VALUE_SCORES_SQL, large_dir).select(range(4)),
    )

    customers = result.to_pandas()
    log_features = np.log1p(
        customers[list(segments.RFM_COLUMNS)].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    sq_distances = ((points.values[:, None] - centroids.values[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[customers.index, customers.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.33 * (points.values**2).sum()
    for stored in to_dicts(store["segment_centres"].read()):
        assert stored["size"] == (customers.segment == stored["segment"]).sum()
        assert stored["mean_point"] == pytest.approx(
            centroids.loc[stored["segment"]].to_dict()
        )


def test_customers_with_identical_features_share_a_segment(spark):
    schema = (
        "user_id string, recency_days int, order_count long, spending decimal(38,2)"
    )
    customers = create_df(
        spark, schema, [(f"u{n}", 3, 1, Decimal(-n)) for n in range(7)]
    )
    assert (
        len({row["segment"] for row in to_dicts(segments.assign_segments(customers))})
        == 1
    )


@pytest.mark.parametrize("different", [1, 2, 4])
def test_fewer_distinct_customers_than_segments_get_one_segment_each(spark, different):
    schema = (
        "user_id string, recency_days int, order_count long, spending decimal(38,2)"
    )
    customers = create_df(
        spark, schema, [(f"u{n}", n, n + 1, Decimal(n)) for n in range(different)]
    )
    assert (
        len({row["segment"] for row in to_dicts(segments.assign_segments(customers))})
        == different
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    purchases = run_sql(
        f"""SELECT DISTINCT user_id, product_name, order_time < '2023-01-01' AS is_past
            FROM ({ORDER_LINES_WIDE_SQL}) WHERE user_id IS NOT NULL AND order_time IS NOT NULL""",
        large_dir,
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in to_dicts(purchases):
        (train if row["is_past"] else holdout)[row["user_id"]].add(row["product_name"])
    buyer_counts = Counter(name for names in train.values() for name in names)
    best_sellers = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                islice((name for name in best_sellers if name not in purchased), 10)
            )
        )
        for user, purchased in train.items()
    )

    recommended = to_dicts(recommendations.product_recommendations(spark, large_dir))
    assert len(recommended) == 10 * len(train)
    assert (
        sum(row["product_name"] in holdout[row["user_id"]] for row in recommended)
        >= 1.1 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(1)
    categories = {f"p{n:02}": f"type{n % 4}" for n in range(30)}
    purchases = {
        (f"u{rng.randrange(12)}", min(rng.sample(sorted(categories), 2)))
        for _ in range(120)
    }
    purchases |= {("collector", name) for name in list(categories)[2:]}
    lines = [(user, name, categories[name]) for user, name in purchases] * 2
    result = recommendations.recommend_products(
        create_df(
            spark, "user_id string, product_name string, product_type string", lines
        ),
        5,
    )

    buyer_counts = Counter(name for _, name in purchases)
    sales = Counter(categories[name] for _, name in purchases)
    user_sales = Counter((user, categories[name]) for user, name in purchases)
    prior = Fraction(recommendations.PRIOR_PURCHASES, len(purchases))
    expected = []
    for user in {user for user, _ in purchases}:
        affinity = {
            category: Fraction(user_sales[user, category], sales[category]) + prior
            for category in sales
        }
        ranked = sorted(
            (-buyer_counts[name] * affinity[categories[name]], name)
            for name in buyer_counts
            if (user, name) not in purchases
        )
        expected += [(user, rank, name) for rank, (_, name) in enumerate(ranked[:5], 1)]
    assert_rows_equal(result, expected)


def test_forecast_is_within_tolerance_of_actual_revenue(spark, large_dir):
    result = forecast.weekly_revenue_forecast(spark, large_dir).toArrow()
    actuals_sql = f"""
        SELECT product_type, date_trunc('week', order_time)::DATE AS monday, sum(amount)
        FROM ({ORDER_LINES_WIDE_SQL})
        WHERE monday BETWEEN '2023-07-03' AND '2023-12-18' GROUP BY ALL"""
    assert_rows_equal(result.drop("forecast_revenue"), run_sql(actuals_sql, large_dir))
    actual = result["actual_revenue"].cast("double").to_numpy()
    predicted = result["forecast_revenue"].to_numpy()
    assert np.abs(actual - predicted).sum() <= 0.25 * actual.sum()


def test_forecast_ignores_future_sales_and_types_without_history(spark):
    monday = date(2023, 7, 3)
    lines = [
        ("old", datetime(2023, 7, 2, 23, 59), Decimal(10)),
        ("old", datetime(2023, 7, 3), Decimal(5000)),
        ("old", None, Decimal(7)),
        ("new", datetime(2023, 7, 4), Decimal(1)),
        ("refunds", datetime(1, 1, 1), Decimal(-5)),
        ("refunds", datetime(2023, 1, 1), None),
    ]
    schema = "product_type string, order_time timestamp_ntz, amount decimal(38,2)"
    result = to_dicts(
        forecast.forecast_weekly_revenue(create_df(spark, schema, lines), monday, 2)
    )
    assert sorted(tuple(row.values()) for row in result) == [
        ("old", monday, 5000, pytest.approx(10)),
        ("old", monday + timedelta(7), 0, pytest.approx(10)),
        ("refunds", monday, 0, pytest.approx(0)),
        ("refunds", monday + timedelta(7), 0, pytest.approx(0)),
    ]


def test_forecast_follows_trend_and_seasonality_despite_outlier():
    weeks = np.arange(-160, 25)
    actual = (1000 + 3 * weeks) * (
        1 + 0.3 * np.sin(2 * np.pi * weeks / forecast.WEEKS_PER_YEAR)
    )
    history = actual[:160].copy()
    history[150] *= 50
    assert forecast.forecast_series(weeks[:160], history, 25) == pytest.approx(
        actual[160:], rel=0.02
    )


@pytest.mark.parametrize("length", [30, 180])
@pytest.mark.parametrize("stray_week", [-200, -440, -100_000])
def test_forecast_is_robust_to_old_outlier_date(length, stray_week):
    weeks = np.arange(-length, 0)
    revenue = np.random.default_rng(0).normal(1000, 50, length)
    with_outlier = forecast.forecast_series(
        np.append(weeks, stray_week), np.append(revenue, 900), 25
    )
    assert with_outlier == pytest.approx(
        forecast.forecast_series(weeks, revenue, 25), rel=0.05
    )
