"""Resolve product id collisions and find product names missing from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.text import first_number, title_case, zero_pad
from martsmith.operators.duplicates import with_first_occurrence
from martsmith.operators.joins import lookup_join
from martsmith.operators.rekeying import assign_by_linear_probing
from martsmith.operators.similarity import find_nearest_text
from martsmith.session import materialize
from martsmith.sources.feeds import Feeds
from martsmith.star.products import deduplicate_listings

PRODUCT_PREFIX = "PRODUCT"
MAX_EDIT_DISTANCE = 2


def make_ids_unique(product_list: DataFrame) -> DataFrame:
    """Increment each duplicate id to the next unused number, in catalogue order.

    The first occurrence keeps its id. Only ids of the form PRODUCT plus five digits are considered.
    """
    old_id = F.col("product_id")
    old_number = F.col("own")
    is_valid_id = old_id.rlike(rf"\A{PRODUCT_PREFIX}[0-9]{{5}}\z")
    listings = deduplicate_listings(product_list).select(
        "row_no", "product_id", F.when(is_valid_id, first_number(old_id)).alias("own")
    )
    listings = materialize(with_first_occurrence(listings, "holder", ["own"], "row_no"))
    valid_listings = listings.filter(old_number.isNotNull())
    requests = valid_listings.filter(F.col("holder").isNotNull()).select(
        F.col("row_no").alias("turn"), (old_number + 1).alias("number")
    )
    reserved = valid_listings.filter(F.col("holder").isNull()).select(
        old_number.alias("number")
    )
    assignments = assign_by_linear_probing(
        requests, reserved, limit=100_000
    ).withColumnRenamed("turn", "row_no")
    new_id = F.concat(F.lit(PRODUCT_PREFIX), zero_pad(F.col("number"), 5))
    return listings.join(assignments, "row_no", "left").select(
        "row_no",
        old_id.alias("old_product_id"),
        F.coalesce(new_id, old_id).alias("new_product_id"),
        F.coalesce(F.col("number") - old_number, F.lit(0)).alias("raised_by"),
    )


def find_unmatched_names(
    line_item_products: DataFrame, product_list: DataFrame
) -> DataFrame:
    """Return line item product names missing from the catalogue, each with its closest match."""
    name = F.col("product_name")
    normalized_name = title_case(name).alias("product_name")
    catalogue = product_list.filter(name.isNotNull()).select(normalized_name).distinct()
    # Materialize, or Spark would push the anti join below the aggregation and title-case every row.
    raw_name_counts = materialize(
        line_item_products.filter(name.isNotNull()).groupBy(name).count()
    )
    name_counts = raw_name_counts.groupBy(normalized_name).agg(
        F.sum("count").alias("line_count")
    )
    unmatched = materialize(
        name_counts.join(catalogue, "product_name", "left_anti").withColumn(
            "query", F.lower(name)
        )
    )
    suggestions = find_nearest_text(
        unmatched,
        catalogue.select(F.lower(name).alias("target"), name.alias("label")),
        MAX_EDIT_DISTANCE,
    )
    return lookup_join(unmatched, suggestions, ["query"]).select(
        "product_name", "line_count", F.col("label").alias("suggested_name"), "distance"
    )


def product_ids_made_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment duplicate product ids until no collisions remain.

    The dimension increments a duplicate id only once, which can collide with another product's id.
    This job returns the mapping that would make the id a unique key, one row per product.
    """
    return make_ids_unique(Feeds(spark, data_dir)["product_list"])


def unmatched_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product names whose line items the catalogue lookup drops, with suggested corrections.

    The suggestion is the closest catalogue name within an edit distance of 2, if there is one.
    """
    return find_unmatched_names(
        *Feeds(spark, data_dir).open("line_item_products", "product_list")
    )
