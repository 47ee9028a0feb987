"""Per-customer product recommendations.

A customer is modelled as choosing a product type by preference, then a product of that type by
popularity. Preference is the customer's own distribution of types, smoothed with a global prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.functions.times import timestamp_ntz_literal
from martsmith.operators.joins import skew_join
from martsmith.operators.running import with_occurrence_number
from martsmith.operators.skew import repartition_by_row_count
from martsmith.session import concurrently, materialize
from martsmith.star.mart import Mart

NUM_RECOMMENDATIONS = 10

# The global prior has the same weight as this many of a customer's own purchases.
PRIOR_PURCHASES = 8


def rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by ``buyers`` within each ``shelf``, adding ``place`` and ``shelf_sales``."""
    popularity = materialize(
        purchases.groupBy("shelf", "product_name").agg(F.count("*").alias("buyers"))
    )
    with_sort_key = popularity.withColumn("rarity", -F.col("buyers"))
    ranked = with_occurrence_number(
        with_sort_key, "place", ["shelf"], ["rarity", "product_name"]
    )
    sales = popularity.groupBy("shelf").agg(F.sum("buyers").alias("shelf_sales"))
    return materialize(
        skew_join(ranked.drop("rarity"), sales, ["shelf"], null_safe=True)
    )


def recommend_products(lines: DataFrame, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each buyer's top ``count`` products, excluding those they have already purchased.

    Products are ranked by popularity within groups (``shelf``): one per type, plus a null group of
    all products. A buyer's best products are among the top unpurchased ones in the groups they have
    bought from, so scoring only those candidates gives the same result as scoring every product.

    Each product counts once per buyer, so the rows per buyer are bounded by the catalogue size.
    """
    purchases = materialize(
        lines.select("user_id", "product_name", "product_type").distinct()
    )
    product_group = F.explode(F.array("product_type", F.lit(None))).alias("shelf")
    exploded = purchases.select("user_id", "product_name", product_group)
    rankings, purchase_count = concurrently(
        lines.sparkSession,
        lambda: rank_products_by_popularity(exploded),
        purchases.count,
    )

    rank_range = F.sequence(F.lit(1), F.count("*") + count)
    candidate_ranks = F.slice(
        F.array_except(rank_range, F.collect_list("place")), 1, count
    )
    ranked_purchases = skew_join(
        exploded, rankings, ["shelf", "product_name"], null_safe=True
    )
    candidates = (
        # Each purchase appears twice: in its type's group and in the all-products group.
        repartition_by_row_count(ranked_purchases, ["user_id"], 2 * purchase_count)
        .groupBy("user_id", "shelf")
        .agg(F.count("shelf").alias("own_purchases"), candidate_ranks.alias("places"))
        .select("user_id", "shelf", "own_purchases", F.explode("places").alias("place"))
    )
    affinity = F.col("own_purchases") / F.col("shelf_sales") + PRIOR_PURCHASES / max(
        purchase_count, 1
    )
    scored = (
        skew_join(candidates, rankings, ["shelf", "place"], null_safe=True)
        .groupBy("user_id", "product_name")
        .agg(F.max(F.col("buyers") * affinity).alias("score"))
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_name")
    rank = F.row_number().over(rank_window).alias("product_rank")
    return scored.select("user_id", rank, "product_name").filter(
        F.col("product_rank") <= count
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Recommend ten products that each customer hasn't bought yet, ranked by score.

    Only purchases before ``cutoff`` are used for training, so later ones can be used to evaluate
    the recommendations.
    """
    lines = Mart(spark, data_dir, mart_dir)["order_lines_wide"]
    is_training = F.col("user_id").isNotNull() & (
        F.col("order_time") < timestamp_ntz_literal(cutoff)
    )
    return recommend_products(lines.filter(is_training))
