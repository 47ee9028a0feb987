"""Merchant and staff performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.functions.money import amount_or_zero, total
from martsmith.operators.joins import lookup_join
from martsmith.operators.ranking import exact_percentile, with_descending_rank
from martsmith.session import materialize
from martsmith.sources.feeds import Feeds
from martsmith.star.bridge import get_merchant_orders
from martsmith.star.mart import Mart
from martsmith.star.sales import get_max_delays

TRAILING_DAYS = 28


def build_delay_scorecard(order_merchants: DataFrame, delays: DataFrame) -> DataFrame:
    """Compute delayed order counts and delay statistics per merchant."""
    merchant_orders = get_merchant_orders(order_merchants)
    max_delays = get_max_delays(delays.filter(F.col("delay_in_days") > 0))
    delay = F.col("delay_days")
    order_count = F.col("count")
    histogram = materialize(
        lookup_join(merchant_orders, max_delays, ["order_id"])
        .groupBy("merchant_id", delay)
        .count()
    )

    delayed_count = F.sum(F.when(delay.isNotNull(), order_count).otherwise(0))
    total_delay_days = F.sum(delay.cast("decimal(10,0)") * order_count).cast("double")
    scorecard = histogram.groupBy("merchant_id").agg(
        F.sum(order_count).alias("order_count"),
        delayed_count.alias("delayed_orders"),
        (delayed_count / F.sum(order_count)).alias("delayed_share"),
        F.try_divide(total_delay_days, delayed_count).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )
    p90 = exact_percentile(
        histogram.dropna(), "p90_delay", ["merchant_id"], "delay_days", 90
    )
    columns = [*scorecard.drop("max_delay").columns, "p90_delay", "max_delay"]
    return scorecard.join(p90, "merchant_id", "left").select(*columns)


def rank_staff(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Return each staff member's order count, revenue and revenue rank within their job level."""
    per_merchant = orders.groupBy("staff_id", "merchant_id").agg(
        F.count("*").alias("orders"), F.sum("order_total").alias("revenue")
    )
    per_staff = per_merchant.groupBy("staff_id").agg(
        F.sum("orders").alias("order_count"),
        F.count("merchant_id").alias("merchant_count"),
        F.sum("revenue").alias("revenue"),
    )
    staff_metrics = (
        staff.select("STAFF_ID", "STAFF_NAME", "STAFF_JOB_LEVEL")
        .toDF("staff_id", "staff_name", "job_level")
        .dropna(subset=["staff_id"])
        .join(per_staff, "staff_id", "left")
        .fillna({"order_count": 0, "merchant_count": 0})
        .withColumn("revenue", amount_or_zero("revenue"))
    )
    return with_descending_rank(
        materialize(staff_metrics), "level_rank", ["job_level"], "revenue"
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily revenue per merchant, with trailing 28-day and running totals.

    Each window partition has one row per day, so its size is bounded regardless of order volume.
    """
    daily_revenue = (
        orders.groupBy(
            "merchant_id", F.col("order_time").cast("date").alias("order_day")
        )
        .agg(F.count("*").alias("order_count"), total("order_total").alias("revenue"))
        .dropna(subset=["merchant_id", "order_day"])
    )
    window = Window.partitionBy("merchant_id").orderBy(F.unix_date("order_day"))
    return daily_revenue.withColumns(
        {
            "revenue_28_days": F.sum("revenue").over(
                window.rangeBetween(1 - TRAILING_DAYS, 0)
            ),
            "revenue_to_date": F.sum("revenue").over(window),
        }
    )


def merchant_delay_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of order delays for each merchant.

    An order's delay is the maximum reported. The mean, exact 90th percentile and maximum are
    computed over delayed orders only.
    """
    return build_delay_scorecard(
        *Feeds(spark, data_dir).open("order_merchants", "order_delays")
    )


def staff_revenue_ranking(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Rank staff within their job level by the revenue of the orders they handled.

    Everyone in the staff dimension has a row, with or without orders, and ties share a rank.
    """
    return rank_staff(
        *Mart(spark, data_dir, mart_dir).open("sold_orders", "staff_dimension")
    )


def merchant_rolling_revenue(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return each merchant's daily revenue with trailing 28-day and running totals.

    There is one row per merchant and day with orders. The trailing window spans calendar days,
    including days with no orders.
    """
    return compute_rolling_revenue(Mart(spark, data_dir, mart_dir)["sold_orders"])
