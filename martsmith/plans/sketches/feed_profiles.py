"""Single-scan profiling of the raw feeds that shuffles only partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.sketches import distinct_sketch
from martsmith.operators.joins import union_by_name
from martsmith.sources.feeds import FEED_SCHEMAS, Feeds

PROFILED_KEYS = {
    "line_item_products": ["product_id"],
    "order_data": ["user_id"],
    "order_merchants": ["merchant_id", "staff_id"],
    "campaign_transactions": ["campaign_id"],
}

# This many counters keeps the estimation error below 0.2% of the row count, so the threshold
# includes every key with at least 1% of the rows and excludes every key with under 0.5%.
NUM_COUNTERS = 1500
HEAVY_HITTER_THRESHOLD = 0.0075

# Per-task sketches are merged into this many intermediate groups before the final merge.
NUM_MERGE_GROUPS = 64


def find_heavy_hitters(keys: DataFrame) -> DataFrame:
    """Return the values of each ``key_column`` whose estimated row share meets the threshold."""
    sketches = (
        keys.dropna(subset=["key_value"])
        .groupBy(
            "key_column",
            (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group"),
        )
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {NUM_COUNTERS})").alias(
                "sketch"
            ),
            F.count("*").alias("filled_rows"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {NUM_COUNTERS}), {NUM_COUNTERS})"
    )
    return (
        sketches.groupBy("key_column")
        .agg(top_k.alias("leaders"), F.sum("filled_rows").alias("filled_rows"))
        .select("key_column", F.inline("leaders"), "filled_rows")
        .toDF("key_column", "key_value", "estimated_rows", "filled_rows")
        .filter(
            F.col("estimated_rows") >= F.col("filled_rows") * HEAVY_HITTER_THRESHOLD
        )
    )


def profile_text(table: str, df: DataFrame) -> DataFrame:
    """Return row, null, empty and approximate distinct counts and max length per string column."""
    column_profiles = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.col(name) == "").alias("empty_count"),
            F.max(F.length(name)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                "distinct_values"
            ),
        )
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, user, merchant, staff and campaign ids with at least 1% of their feed's rows.

    These keys are often test accounts or default values, and they cause join skew. A
    frequent-items sketch finds them without counting every key.
    """
    feeds = Feeds(spark, data_dir).open(*PROFILED_KEYS)
    return find_heavy_hitters(
        union_by_name(
            feed.unpivot([], columns, "key_column", "key_value")
            for feed, columns in zip(feeds, PROFILED_KEYS.values())
        )
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the typed feeds before a load.

    Row, null and empty counts and max length are exact; distinct counts are approximate. A
    sudden change in any of them reveals a broken export before it reaches the mart.
    """
    tables = [table for table in FEED_SCHEMAS if table != "feed_files"]
    return union_by_name(
        map(profile_text, tables, Feeds(spark, data_dir).open(*tables))
    )
