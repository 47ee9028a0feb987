"""Order lines: joined from the product and price feeds, matched to the catalogue and cleaned."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.text import title_key
from martsmith.operators.numbering import PositionalJoinPlan
from martsmith.operators.skew import repartition_by_row_count, profile_key
from martsmith.session import concurrently, materialize

LINE_ITEM_FEEDS = ("line_item_products", "line_item_prices")


class CataloguedLines(NamedTuple):
    """Order lines that match a product, including duplicates, and the product catalogue.

    The lines are by far the largest table, so to keep shuffles small they hold only a
    ``product_no`` alongside ``order_id``, ``quantity``, ``billed_id`` and ``price``.
    """

    rows: DataFrame
    catalogue: DataFrame
    pairing: PositionalJoinPlan
    has_huge_order: bool

    def with_products(self, df: DataFrame) -> DataFrame:
        """Replace ``product_no`` with the product's id, name, type and price."""
        return df.join(self.catalogue, "product_no").drop("product_no")


def catalogue_lines(
    product_half: DataFrame, price_half: DataFrame, products: DataFrame
) -> CataloguedLines:
    """Join the two feeds by position and keep lines whose title-cased name matches a product."""

    def plan_join() -> tuple[PositionalJoinPlan, bool]:
        row_count, is_skewed = profile_key(product_half, ["order_id"])
        return (
            PositionalJoinPlan(product_half, price_half, ["row_no"], row_count),
            is_skewed,
        )

    catalogue, (join_plan, has_order_skew) = concurrently(
        products.sparkSession, lambda: _numbered_catalogue(products), plan_join
    )
    name_key = title_key(F.col("product_name")).alias("name_key")
    billed_lines = product_half.select(
        "row_no", "order_id", F.col("product_id").alias("billed_id"), name_key
    )
    # Keep lines with unknown products until after the positional join to preserve alignment.
    encoded = billed_lines.join(
        catalogue.select("name_key", "product_no"), "name_key", "left"
    )
    matched_lines = (
        join_plan.join(encoded, price_half)
        .filter(F.col("product_no").isNotNull())
        .withColumn("quantity", standards.quantity(F.col("quantity")))
        .select("order_id", "product_no", "quantity", "billed_id", "price")
    )
    return CataloguedLines(
        matched_lines, catalogue.drop("name_key"), join_plan, has_order_skew
    )


def build_lines(
    product_half: DataFrame, price_half: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct (order, product, quantity) lines with catalogue ids and prices.

    Deduplication normally uses a shuffle on ``order_id``, which later per-order aggregations reuse.
    If a hot key would overload one task, the lines are repartitioned by all columns instead.
    """
    catalogued = catalogue_lines(product_half, price_half, products)
    lines = catalogued.rows.select("order_id", "product_no", "quantity")
    partition_columns = lines.columns if catalogued.has_huge_order else ["order_id"]
    deduped = repartition_by_row_count(
        lines, partition_columns, catalogued.pairing.size
    ).distinct()
    return catalogued.with_products(deduped).select(
        "order_id",
        "product_name",
        "quantity",
        "product_id",
        "product_type",
        "product_price",
    )


def _numbered_catalogue(products: DataFrame) -> DataFrame:
    """Add ``name_key`` and ``product_no``, materializing because the ids are nondeterministic."""
    return materialize(
        products.select(
            *(F.col(name).alias(name.lower()) for name in products.columns),
            title_key(F.col("PRODUCT_NAME"), is_titled=True).alias("name_key"),
            F.monotonically_increasing_id().alias("product_no"),
        )
    )
