"""Weekly revenue forecasting by product type."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.money import amount_or_zero, total
from martsmith.session import materialize
from martsmith.star.mart import Mart

WEEKS_PER_YEAR = 365.25 / 7

# Observation weights decay exponentially with age, halving over this many weeks.
HALF_LIFE_WEEKS = 3 * WEEKS_PER_YEAR
IRLS_ITERATIONS = 20

# Leading sales weeks (up to STRAY_SHARE of them) are outliers if followed by a gap longer than
# STRAY_PAUSE times the median gap.
STRAY_PAUSE, STRAY_SHARE = 4, 0.1


def find_first_regular_week(weeks: np.ndarray) -> int:
    """Return the first sales week after any leading outliers, such as those from mistyped years."""
    sorted_weeks = np.sort(weeks)
    gaps = np.diff(sorted_weeks)
    leading_gaps = gaps[: math.ceil(STRAY_SHARE * len(gaps))]
    long_gap_indices = (
        np.flatnonzero(leading_gaps > STRAY_PAUSE * np.median(gaps))
        if len(gaps)
        else []
    )
    return sorted_weeks[max(long_gap_indices, default=-1) + 1]


def forecast_series(weeks: np.ndarray, revenue: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast weeks 0 to ``horizon`` - 1 from a history whose ``weeks`` are negative offsets.

    The model has a linear trend, yearly seasonality and their interaction. Trend and seasonality
    require one year of history; the interaction requires two. Huber weights limit the influence of
    one-off bulk orders. Weeks without sales are zero-filled, but only after regular sales begin.
    """
    is_regular = weeks >= find_first_regular_week(weeks)
    weeks = weeks[is_regular]
    revenue = revenue[is_regular]
    train_weeks = np.arange(weeks.min(), 0)
    observed = np.zeros(len(train_weeks))
    observed[weeks - weeks.min()] = revenue

    years = np.arange(weeks.min(), horizon) / WEEKS_PER_YEAR
    seasonal_terms = [np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    terms = [np.ones_like(years)]
    if len(train_weeks) >= WEEKS_PER_YEAR:
        terms += [years, *seasonal_terms]
    if len(train_weeks) >= 2 * WEEKS_PER_YEAR:
        terms += [years * term for term in seasonal_terms]
    x_train, x_future = np.split(np.column_stack(terms), [len(train_weeks)])

    weights = recency_weights = 0.5 ** (-train_weeks / HALF_LIFE_WEEKS)
    for _ in range(IRLS_ITERATIONS):
        sqrt_weights = np.sqrt(weights)
        coefficients = np.linalg.lstsq(
            x_train * sqrt_weights[:, None], observed * sqrt_weights
        )[0]
        abs_errors = np.abs(observed - x_train @ coefficients)
        weighted_mae = np.average(abs_errors, weights=weights)
        if weighted_mae == 0:
            break
        weights = recency_weights * weighted_mae / np.maximum(abs_errors, weighted_mae)
    return np.maximum(x_future @ coefficients, 0.0)


def forecast_weekly_revenue(
    lines: DataFrame, first_monday: date, horizon: int
) -> DataFrame:
    """Return forecast and actual revenue per product type and week, starting at ``first_monday``.

    Spark aggregates the lines by week first, so each fit's input size is bounded by the date range.
    """
    start = F.lit(first_monday)
    week = F.floor(F.datediff(F.col("order_time").cast("date"), start) / 7).cast("int")
    weekly_revenue = materialize(
        lines.groupBy("product_type", week.alias("week")).agg(
            total("amount").alias("revenue")
        )
    )

    def forecast_group(key: tuple, history: pa.Table) -> pa.Table:
        forecast = forecast_series(
            history["week"].to_numpy(), history["revenue"].to_numpy(), horizon
        )
        return pa.table(
            {
                "product_type": pa.repeat(key[0], horizon),
                "week": np.arange(horizon, dtype=np.int32),
                "forecast_revenue": forecast,
            }
        )

    forecasts = (
        weekly_revenue.filter(F.col("week") < 0)
        .withColumn("revenue", F.col("revenue").cast("double"))
        .groupBy("product_type")
        .applyInArrow(
            forecast_group, "product_type string, week int, forecast_revenue double"
        )
    )
    return forecasts.join(weekly_revenue, ["product_type", "week"], "left").select(
        "product_type",
        F.date_add(start, F.col("week") * 7).alias("week_start"),
        amount_or_zero("revenue").alias("actual_revenue"),
        "forecast_revenue",
    )


def weekly_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    first_monday: str = "2023-07-03",
    horizon: int = 25,
) -> DataFrame:
    """Forecast weekly revenue per product type for ``horizon`` weeks, alongside the actuals.

    The model is trained only on sales before ``first_monday``, so comparing the two columns
    measures out-of-sample accuracy. Returns one row per product type and forecast week.
    """
    lines = Mart(spark, data_dir, mart_dir)["order_lines_wide"]
    return forecast_weekly_revenue(lines, date.fromisoformat(first_monday), horizon)
