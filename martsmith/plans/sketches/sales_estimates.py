"""Approximate distinct buyer counts and order value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.sketches import distinct_sketch
from martsmith.functions.times import month_label, parse_time
from martsmith.session import materialize
from martsmith.sinks.tables import Store
from martsmith.sources.feeds import Feeds
from martsmith.star.bridge import get_merchant_orders
from martsmith.star.mart import Mart

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the month's order count.
QUANTILE_ACCURACY = 2000


def sketch_buyers(orders: DataFrame, order_merchants: DataFrame) -> DataFrame:
    """Build a mergeable ``sketch`` of distinct buyers per merchant and year."""
    year = F.year(parse_time(F.col("transaction_date")).cast("date")).alias(
        "order_year"
    )
    # Both sides are deduplicated so that duplicate order records can't cause join fan-out.
    distinct_orders = orders.select("order_id", "user_id", year).dropna().distinct()
    return (
        distinct_orders.join(get_merchant_orders(order_merchants), "order_id")
        .groupBy("merchant_id", "order_year")
        .agg(distinct_sketch(F.col("user_id")).alias("sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each merchant's distinct buyers per year and across all years."""
    keys = ["merchant_id", "order_year"]
    return sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")
    )


def estimate_quantiles(orders: DataFrame) -> DataFrame:
    """Return the order count and approximate ``QUANTILES`` of order totals for each month.

    Spark's quantile summary stores doubles, so a second pass maps each estimate back to an exact
    order total from that month.
    """
    month = month_label(F.col("order_time")).alias("order_month")
    totals = materialize(orders.select(month, "order_total"))
    value = F.col("order_total").cast("double")
    estimates = totals.groupBy("order_month").agg(
        F.percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        )
    )
    quantile_cols = [
        F.min(F.when(value == F.col("estimates")[index], F.col("order_total"))).alias(
            name
        )
        for index, name in enumerate(QUANTILES)
    ]
    # The estimates have only one row per month, so they are safe to broadcast.
    return (
        totals.join(F.broadcast(estimates), "order_month")
        .groupBy("order_month")
        .agg(F.count("*").alias("order_count"), *quantile_cols)
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each merchant's distinct buyers per year and overall.

    One HyperLogLog sketch per merchant and year is stored as ``buyer_sketches``, so any set of
    years or merchants can be merged later without rescanning orders. A null year marks the total.
    """
    sketches = sketch_buyers(
        *Feeds(spark, data_dir).open("order_data", "order_merchants")
    )
    return estimate_distinct_buyers(
        Store(spark, output_dir)["buyer_sketches"].replace(sketches)
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Estimate the median and the upper percentiles of order value for each month.

    Unlike the mean, these are robust to outliers such as bulk orders. Each value is an actual
    order total, computed without a full sort.
    """
    return estimate_quantiles(Mart(spark, data_dir, mart_dir)["sold_orders"])
