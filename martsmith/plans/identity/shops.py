"""Fuzzy matching to detect duplicate merchants with different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.joins import skew_join, union_by_name
from martsmith.operators.similarity import find_one_edit_pairs
from martsmith.session import materialize, get_shuffle_partitions
from martsmith.star.mart import Mart

MERCHANTS_PER_BLOCK = 100


def find_near_duplicates(merchants: DataFrame) -> DataFrame:
    """Return pairs of cleaned merchants in the same city with names within edit distance 1.

    Distinct names are matched first and then expanded to merchants, so only matching pairs are
    generated. To limit skew, merchants with the same name are hashed into blocks, and the block
    pairs are repartitioned across all tasks.
    """
    valid_merchants = materialize(
        merchants.dropna(subset=["merchant_id", "name", "city"]).select(
            "city",
            F.lower("name").alias("text"),
            F.struct("merchant_id", "name").alias("shop"),
        )
    )
    name_counts = valid_merchants.groupBy("city", "text").count()
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "city", F.col("text").alias("text_a"), F.col("text").alias("text_b")
    )
    block_id = F.pmod(F.xxhash64("shop"), F.ceil(F.col("count") / MERCHANTS_PER_BLOCK))
    blocks = materialize(
        skew_join(valid_merchants, name_counts, ["city", "text"])
        .groupBy("city", "text", block_id.alias("block"))
        .agg(F.collect_list("shop").alias("shops"))
    )
    a, b = (
        blocks.toDF("city", f"text_{side}", f"block_{side}", f"shops_{side}")
        for side in "ab"
    )
    names_differ = F.col("text_a") != F.col("text_b")
    pairs = (
        union_by_name(
            [exact_matches, find_one_edit_pairs(name_counts, "text", ["city"])]
        )
        .join(a.drop("shops_a"), ["city", "text_a"])
        .join(b.drop("shops_b"), ["city", "text_b"])
        .filter(names_differ | (F.col("block_a") <= F.col("block_b")))
        .join(a, ["city", "text_a", "block_a"])
        .join(b, ["city", "text_b", "block_b"])
        .repartition(get_shuffle_partitions(merchants.sparkSession))
        .withColumn("one", F.explode("shops_a"))
        .withColumn("other", F.explode("shops_b"))
        .filter(
            names_differ
            | (F.col("block_a") < F.col("block_b"))
            | (F.col("one") < F.col("other"))
        )
    )
    merchant_a = F.least("one", "other")
    merchant_b = F.greatest("one", "other")
    return pairs.select(
        merchant_a["merchant_id"].alias("merchant_id_a"),
        merchant_b["merchant_id"].alias("merchant_id_b"),
        "city",
        merchant_a["name"].alias("name_a"),
        merchant_b["name"].alias("name_b"),
        names_differ.cast("int").alias("distance"),
    )


def merchant_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate merchants listed under different ids.

    Deduplicating by id can't catch these. Returns one row per pair of merchants in the same city
    whose names have a case-insensitive edit distance of at most 1.
    """
    return find_near_duplicates(Mart(spark, data_dir)["merchants_clean"])
