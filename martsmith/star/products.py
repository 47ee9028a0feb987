"""The product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.money import to_price
from martsmith.functions.text import title_case
from martsmith.operators.duplicates import keep_first, with_first_occurrence


def deduplicate_listings(product_list: DataFrame) -> DataFrame:
    """Keep the first catalogue row for each title-cased name, leaving other columns unchanged."""
    title_cased = product_list.withColumn(
        "product_name", title_case(F.col("product_name"))
    )
    return keep_first(title_cased, ["product_name"], ["row_no"])


def build_products(product_list: DataFrame) -> DataFrame:
    """Return one row per product name, with a standardised type and a price to the cent.

    Duplicate ids after the first are incremented. They can still collide, so the name is the key.
    """
    products = with_first_occurrence(
        deduplicate_listings(product_list), "first_holder", ["product_id"], "row_no"
    )
    original_id = F.col("product_id")
    product_id = F.when(F.isnull("first_holder"), original_id).otherwise(
        standards.next_product_id(original_id)
    )
    return products.select(
        product_id.alias("PRODUCT_ID"),
        F.col("product_name").alias("PRODUCT_NAME"),
        standards.product_type(F.col("product_type")).alias("PRODUCT_TYPE"),
        to_price(F.col("price")).alias("PRODUCT_PRICE"),
    )
