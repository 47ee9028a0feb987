"""Daily backlog of open and overdue orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.running import with_exclusive_running_sum
from martsmith.plans.maintenance.order_corrections import current_orders
from martsmith.session import materialize
from martsmith.sources.feeds import Feeds
from martsmith.star.sales import get_max_delays

MILESTONES = ("placed_orders", "due_orders", "delivered_orders")


def build_backlog(orders: DataFrame, delays: DataFrame) -> DataFrame:
    """Count the orders reaching each milestone per day, and those open or overdue at end of day.

    Each order emits three events, regardless of transit time. The backlog is their running balance.
    """
    placed_day = F.unix_date(F.col("transaction_date").cast("date")).cast("long")
    due_day = placed_day + F.regexp_extract("estimated_arrival", "[0-9]+", 0).try_cast(
        "int"
    )
    delivered_day = due_day + F.greatest("delay_days", F.lit(0))
    counts = [
        F.count_if(F.col("milestone") == i).alias(name)
        for i, name in enumerate(MILESTONES)
    ]
    daily_df = materialize(
        orders.join(get_max_delays(delays), "order_id", "left")
        .filter(delivered_day <= F.unix_date(F.lit(date.max)))
        .select(
            F.posexplode(F.array(placed_day, due_day, delivered_day)).alias(
                "milestone", "day"
            )
        )
        .groupBy("day", F.lit(0).alias("series"))
        .agg(*counts)
    )
    for name, inflow_col in (
        ("open_orders", "placed_orders"),
        ("overdue_orders", "due_orders"),
    ):
        net_change = F.col(inflow_col) - F.col("delivered_orders")
        daily_df = with_exclusive_running_sum(
            daily_df, name, net_change, ["series"], ["day"]
        )
        daily_df = materialize(daily_df.withColumn(name, F.col(name) + net_change))
    calendar_day = F.date_from_unix_date(F.col("day").cast("int")).alias("calendar_day")
    return daily_df.select(calendar_day, *MILESTONES, "open_orders", "overdue_orders")


def daily_delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of open and overdue orders per day.

    The due date is the order date plus the days in its latest estimate. The delivery date adds its
    longest reported delay. Orders without a valid date or a number in their estimate are excluded.
    Returns one row per day on which any order is placed, due or delivered.
    """
    order_data, delays = Feeds(spark, data_dir).open("order_data", "order_delays")
    return build_backlog(current_orders(order_data), delays)
