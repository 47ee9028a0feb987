"""Base tables for reports: deduplicated order lines and orders.

Unlike the fact table, these use only the first row per order from each order-level feed, so
duplicate deliveries don't inflate totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.money import AMOUNT_TYPE, total
from martsmith.operators.duplicates import keep_first
from martsmith.operators.joins import skew_join


def get_first_row_per_order(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and the given columns from each order's first row in a feed."""
    df = feed.select("row_no", "order_id", *columns).filter(
        F.col("order_id").isNotNull()
    )
    return keep_first(df, ["order_id"], ["row_no"]).drop("row_no")


def build_order_times(orders: DataFrame) -> DataFrame:
    """Return the ``order_time`` from each order's first row, dropping orders where it is null."""
    return (
        get_first_row_per_order(orders, "transaction_date")
        .toDF("order_id", "order_time")
        .dropna()
    )


def get_max_delays(delays: DataFrame) -> DataFrame:
    """Return the maximum reported delay for each order as ``delay_days``."""
    return delays.groupBy("order_id").agg(F.max("delay_in_days").alias("delay_days"))


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add ``units`` and the pre-discount ``amount`` to cleaned lines."""
    units = standards.units(F.col("quantity"))
    amount = (F.col("product_price") * F.col("units")).cast(AMOUNT_TYPE)
    return lines.withColumn("units", units).withColumn("amount", amount)


def build_headers(
    orders: DataFrame, order_merchants: DataFrame, campaign_use: DataFrame
) -> DataFrame:
    """Return the time and dimension keys of each order in both the order and assignment feeds."""
    return (
        get_first_row_per_order(orders, "user_id", "transaction_date")
        .join(
            get_first_row_per_order(order_merchants, "merchant_id", "staff_id"),
            "order_id",
        )
        .join(
            get_first_row_per_order(campaign_use, "campaign_id", "availed"),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            F.col("transaction_date").alias("order_time"),
            "user_id",
            standards.merchant_id(F.col("merchant_id")).alias("merchant_id"),
            "staff_id",
            standards.campaign_id(F.col("campaign_id")).alias("campaign_id"),
            F.col("availed").eqNullSafe(1).alias("availed"),
        )
    )


def build_wide_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add amounts to cleaned lines and inner join them to their order headers."""
    return skew_join(with_amounts(lines), headers, ["order_id"])


def build_sold_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per sold order, aggregating lines before the join to avoid skew."""
    order_totals = (
        with_amounts(lines)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            total("amount").alias("order_total"),
        )
    )
    return headers.join(order_totals, "order_id")


def build_order_totals(
    lines: DataFrame, headers: DataFrame, delays: DataFrame
) -> DataFrame:
    """Return sold orders with their maximum delay, defaulting to 0 if none was reported."""
    sold_orders = build_sold_orders(lines, headers)
    return sold_orders.join(get_max_delays(delays), "order_id", "left").fillna(
        {"delay_days": 0}
    )
