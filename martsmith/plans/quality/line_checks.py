"""Checks on two simplifications in building order lines: positional joins and catalogue prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.money import to_price, total
from martsmith.operators.joins import union_by_name
from martsmith.operators.numbering import PositionalJoinPlan, merge_consecutive_runs
from martsmith.session import materialize, create_single_row_df
from martsmith.sources.feeds import Feeds
from martsmith.star.lines import LINE_ITEM_FEEDS, catalogue_lines
from martsmith.star.mart import LINES_TABLE, Mart


def audit_pairing(products_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return the position ranges where the feeds' order ids differ or one feed has no row."""
    join_plan = PositionalJoinPlan(products_df, prices_df, ["row_no"])
    pairs = join_plan.join(
        products_df, prices_df.withColumnRenamed("order_id", "priced_order")
    )
    mismatches = pairs.filter(F.col("order_id") != F.col("priced_order"))
    runs = merge_consecutive_runs(
        materialize(mismatches.select("position").toDF("line_no")), "line_no"
    )

    # Unmatched rows can only occur at the end of the longer feed.
    product_count = join_plan.left.size
    price_count = join_plan.right.size
    unmatched_range = create_single_row_df(products_df.sparkSession).select(
        F.lit(join_plan.size).alias("first"),
        F.lit(max(product_count, price_count) - 1).alias("last"),
        F.lit("no_price" if product_count > price_count else "no_product").alias(
            "kind"
        ),
    )
    return (
        union_by_name(
            [runs.withColumn("kind", F.lit("order_mismatch")), unmatched_range]
        )
        .filter(F.col("first") <= F.col("last"))
        .select(
            F.col("first").alias("first_line_no"),
            F.col("last").alias("last_line_no"),
            "kind",
            (F.col("last") - F.col("first") + 1).alias("line_count"),
        )
    )


def measure_price_deviation(lines: DataFrame) -> DataFrame:
    """Compare the billed ids and prices of order lines with the catalogue's, per product."""
    difference = to_price(F.col("price")) - F.col("product_price")
    return lines.groupBy(
        "product_name", F.col("product_price").alias("catalog_price")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("billed_id").eqNullSafe(F.col("product_id"))).alias(
            "other_id_lines"
        ),
        F.count(difference).alias("compared_lines"),
        F.count_if(difference != 0).alias("other_price_lines"),
        total(difference).alias("net_difference"),
    )


def line_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the positional join pairs rows from different orders or leaves a row unmatched.

    One missing row shifts all later quantities to the wrong product, and no other check detects it.
    Returns one row per contiguous range of such lines, and no rows if the feeds are aligned.
    """
    return audit_pairing(*Feeds(spark, data_dir).open(*LINE_ITEM_FEEDS))


def line_price_deviation(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Measure the effect of replacing the billed id and price with the catalogue's.

    Returns one row per product sold, with counts of the lines billed with a different id or price
    and the sum of billed minus catalogue price.
    """
    lines = catalogue_lines(*Mart(spark, data_dir, mart_dir).inputs(LINES_TABLE))
    return measure_price_deviation(lines.with_products(lines.rows))
