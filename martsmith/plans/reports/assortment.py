"""Top-selling products and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.functions.money import total
from martsmith.functions.times import month_label
from martsmith.operators.baskets import find_frequent_pairs
from martsmith.star.mart import LINES_TABLE, Mart

TOP_PRODUCTS = 5
MIN_SHARED_ORDERS = 3


def get_top_products(lines: DataFrame, places: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top products by revenue for each month and type, breaking ties by name."""
    group_keys = ["order_month", "product_type"]
    sales = (
        lines.filter(F.col("order_time").isNotNull())
        .withColumn("order_month", month_label(F.col("order_time")))
        .groupBy(*group_keys, "product_name")
        .agg(
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            total("amount").alias("revenue"),
        )
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue"), "product_name"
    )
    rank = F.row_number().over(rank_window).alias("product_rank")
    ranked = sales.select(*group_keys, rank, "product_name", "units", "revenue")
    return ranked.filter(F.col("product_rank") <= places)


def top_products_by_month(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    places: int = TOP_PRODUCTS,
) -> DataFrame:
    """List the five best-selling products of each product type in each month.

    Products are ranked by revenue and identified by name, because their ids can collide.
    """
    return get_top_products(Mart(spark, data_dir, mart_dir)["order_lines_wide"], places)


def product_basket_pairs(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    min_orders: int = MIN_SHARED_ORDERS,
) -> DataFrame:
    """Find product pairs that are frequently bought together, with their lift.

    Returns one row per pair that co-occurs in at least ``min_orders`` orders of any size. A
    ``lift`` well above 1 marks candidates for bundles and cross-selling.
    """
    lines = Mart(spark, data_dir, mart_dir)[LINES_TABLE]
    pairs = find_frequent_pairs(lines, "order_id", "product_name", min_orders)
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
