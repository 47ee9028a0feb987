"""Fact table checks: dropped rows, join fan-out and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.arrays import string_array_literal
from martsmith.functions.money import amount_or_zero
from martsmith.operators.joins import union_by_name
from martsmith.session import concurrently, create_single_row_df
from martsmith.star.lines import CataloguedLines, catalogue_lines
from martsmith.star.mart import LINES_TABLE, Mart
from martsmith.star.schemas import (
    FACT_TABLE,
    MART_SCHEMAS,
    MASTER_DIMENSIONS,
    get_id_column,
)

ORDER_TABLES = ("order_merchant_bridge", "orders_clean", "campaign_use")


def compute_order_multiplicities(
    catalogued: CataloguedLines,
    bridge: DataFrame,
    orders: DataFrame,
    campaign_use: DataFrame,
) -> DataFrame:
    """Count each order's rows in every fact table input. Their product is its fact row count.

    Multiplying the counts measures join fan-out without materializing the joined rows.
    """
    line_counts = catalogued.rows.groupBy("order_id", "product_no", "quantity").count()
    sources = {
        "line_count": catalogued.with_products(line_counts).select(
            "order_id", "count", "product_price"
        ),
        "bridge_rows": bridge.select("order_id"),
        "order_rows": orders.select("order_id"),
        "campaign_rows": campaign_use.select("order_id"),
    }
    tagged = union_by_name(
        df.withColumn(name, F.lit(True)) for name, df in sources.items()
    )
    return tagged.groupBy("order_id").agg(
        *(F.count(name).alias(name) for name in sources),
        F.sum("count").alias("catalogued_lines"),
        F.sum("product_price").alias("line_prices"),
    )


def count_key_references(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count ``fact_rows`` and dimension rows (``member_rows``) per ``key_column`` and ``key``.

    ``dimensions`` maps each foreign key column to a dimension with a column of that name. The fact
    table is scanned once and partially aggregated before the shuffle, so hot keys don't cause skew.
    """
    fact_keys = fact.unpivot([], list(dimensions), "key_column", "key").withColumn(
        "in_fact", F.lit(True)
    )
    dimension_keys = [
        dimension.select(F.lit(column).alias("key_column"), F.col(column).alias("key"))
        for column, dimension in dimensions.items()
    ]
    return (
        union_by_name([fact_keys, *dimension_keys])
        .groupBy("key_column", "key")
        .agg(
            F.count("in_fact").alias("fact_rows"),
            F.count_if(F.isnull("in_fact")).alias("member_rows"),
        )
    )


def check_referential_integrity(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count, per foreign key, the fact rows with a null key, no dimension match or several."""
    fact_rows = F.col("fact_rows")
    key = F.col("key")
    dim_rows = F.col("member_rows")
    is_orphan = key.isNotNull() & (dim_rows == 0)
    is_ambiguous = key.isNotNull() & (dim_rows > 1)
    # Zero-count placeholder rows keep every key column in the result even if all tables are empty.
    placeholders = create_single_row_df(fact.sparkSession).select(
        F.explode(F.lit(list(dimensions))).alias("key_column"),
        F.lit(0).alias("fact_rows"),
    )
    return (
        union_by_name([count_key_references(fact, dimensions), placeholders])
        .groupBy("key_column")
        .agg(
            F.sum(fact_rows).alias("fact_rows"),
            F.sum(F.when(key.isNull(), fact_rows).otherwise(0)).alias("null_rows"),
            F.sum(F.when(is_orphan, fact_rows).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.sum(F.when(is_ambiguous, fact_rows).otherwise(0)).alias("ambiguous_rows"),
        )
    )


def count_rows_by_stage(
    multiplicities: DataFrame, raw_count: int, paired_count: int
) -> DataFrame:
    """Return the row count and its change at each stage from the raw lines to the fact table."""
    line_count = F.col("line_count")
    with_merchant = F.when(
        F.col("order_id").isNotNull(), line_count * F.col("bridge_rows")
    )
    with_order = with_merchant * F.col("order_rows")
    stage_counts = {
        "raw": F.lit(raw_count),
        "paired": F.lit(paired_count),
        "catalogued": F.sum("catalogued_lines"),
        "distinct": F.sum(line_count),
        "with_merchant": F.sum(with_merchant),
        "with_order": F.sum(with_order),
        "with_campaign": F.sum(with_order * F.greatest("campaign_rows", F.lit(1))),
    }
    counts = F.array(*(F.coalesce(count, F.lit(0)) for count in stage_counts.values()))
    stage_index = F.col("place")
    return (
        multiplicities.agg(counts.alias("counts"))
        .select("counts", F.posexplode("counts").alias("place", "row_count"))
        .select(
            (stage_index + 1).alias("stage_no"),
            string_array_literal(list(stage_counts))[stage_index].alias("stage"),
            "row_count",
            (F.col("row_count") - F.get("counts", stage_index - 1)).alias("row_change"),
        )
    )


def fact_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each stage from the raw lines to the fact table drops or adds.

    Pairing, the catalogue lookup and the joins silently drop and duplicate rows. The seven output
    rows show where, which explains why the fact table's row count differs from the feed's.
    """
    mart = Mart(spark, data_dir)
    lines = catalogue_lines(*mart.inputs(LINES_TABLE))
    multiplicities = compute_order_multiplicities(lines, *mart.open(*ORDER_TABLES))
    return count_rows_by_stage(
        multiplicities, lines.pairing.left.size, lines.pairing.size
    )


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose lines fan out in the fact table, and how much that inflates price sums.

    An order is listed if it has multiple order records, merchant assignments or campaign rows.
    """
    mart = Mart(spark, data_dir)
    lines = catalogue_lines(*mart.inputs(LINES_TABLE))
    fanout = (
        F.col("bridge_rows")
        * F.col("order_rows")
        * F.greatest("campaign_rows", F.lit(1))
    )
    return (
        compute_order_multiplicities(lines, *mart.open(*ORDER_TABLES))
        .filter(
            F.col("order_id").isNotNull() & (F.col("line_count") > 0) & (fanout > 1)
        )
        .select(
            "order_id",
            "line_count",
            "bridge_rows",
            "order_rows",
            "campaign_rows",
            (F.col("line_count") * fanout).alias("fact_rows"),
            amount_or_zero(F.col("line_prices") * (fanout - 1)).alias("surplus_price"),
        )
    )


def fact_reference_check(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Count the fact rows whose foreign keys are null, orphaned or duplicated in their dimension.

    Joining to the dimension drops the first two kinds and fans out the third. Returns one row per
    key column. Ids generated by re-keying don't count as matches, because no order can refer to
    them.
    """
    mart = Mart(spark, data_dir, mart_dir)
    tables_by_key = {
        get_id_column(table): table for table in MART_SCHEMAS if table != FACT_TABLE
    }
    tables_by_key["USER_ID"] = "users_with_own_ids"
    concurrently(
        spark, lambda: mart.pin(LINES_TABLE), lambda: mart.open(*MASTER_DIMENSIONS)
    )
    fact, *dimensions = mart.open(FACT_TABLE, *tables_by_key.values())
    return check_referential_integrity(fact, dict(zip(tables_by_key, dimensions)))
