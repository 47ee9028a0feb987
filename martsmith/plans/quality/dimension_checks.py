"""Dimension checks: row counts, string lengths and country name consistency."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.operators.columns import Schema, with_failing_columns
from martsmith.operators.counting import count_by_source, compare_row_counts
from martsmith.operators.joins import lookup_join, union_by_name
from martsmith.operators.transliteration import with_transliteration
from martsmith.session import concurrently, materialize
from martsmith.sinks.quarantine import write_with_quarantine
from martsmith.sinks.tables import Store, Table
from martsmith.sinks.warehouse import VARCHAR_LENGTH
from martsmith.sources.feeds import Feeds
from martsmith.star.mart import Mart
from martsmith.star.schemas import MART_SCHEMAS, MASTER_DIMENSIONS

# The source table of each master dimension.
DIMENSION_SOURCES = {
    "campaign_dimension": "campaign_records",
    "product_dimension": "product_list",
    "user_dimension": "user_data",
    "merchant_dimension": "merchant_data",
    "staff_dimension": "staff_records",
}


def enforce_schema(
    df: DataFrame, schema: Schema, table: Table, max_length: int = VARCHAR_LENGTH
) -> DataFrame:
    """Write the rows that conform to ``schema``, quarantine the rest, and return one row of counts.

    An invalid row is quarantined in full, and its ``reason`` lists the failing columns.
    """
    validated = with_failing_columns(df, schema, max_length)
    typed_cols = [
        F.col(name).try_cast(dtype).alias(name) for name, dtype in schema.items()
    ]
    reason = F.nullif(F.array_join("failing_columns", ","), F.lit(""))
    written = write_with_quarantine(
        validated.select(*typed_cols, reason.alias("reason")), table
    )

    failing_cols = F.split("reason", ",")
    distinct_failing_cols = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(failing_cols)))
    )
    return written.agg(
        F.count_if(F.isnull("reason")).alias("accepted_rows"),
        F.count("reason").alias("rejected_rows"),
        F.coalesce(F.sum(F.array_size(failing_cols)), F.lit(0)).alias(
            "too_long_values"
        ),
        F.array_join(distinct_failing_cols, ",").alias("failing_columns"),
    )


def conform_countries(
    users: DataFrame, merchants: DataFrame, staff: DataFrame
) -> DataFrame:
    """Map each country ``spelling`` in the three dimensions to its canonical name."""
    sources = {
        "user_rows": users.withColumnRenamed("USER_COUNTRY", "spelling"),
        "merchant_rows": merchants.withColumnRenamed("MERCHANT_COUNTRY", "spelling"),
        "staff_rows": staff.withColumnRenamed("STAFF_COUNTRY", "spelling"),
    }
    spelling = F.col("spelling")
    spellings = (
        materialize(count_by_source(sources, ["spelling"]))
        .filter(spelling.isNotNull())
        .select(
            spelling,
            standards.user_country(spelling).alias("conformed_country"),
            *sources,
        )
    )
    variant_counts = spellings.groupBy("conformed_country").agg(
        F.count("*").alias("spelling_count")
    )
    return lookup_join(spellings, variant_counts, ["conformed_country"])


def declared_schema_enforcement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Enforce the warehouse's VARCHAR length on five dimensions, quarantining rows that exceed it.

    A database would truncate such values or reject the whole load. Each dimension is written to
    ``<name>_enforced`` with its quarantine. Returns accepted and rejected counts per dimension.
    """
    mart = Mart(spark, data_dir, mart_dir)
    store = Store(spark, output_dir)

    def enforce(table: str) -> DataFrame:
        counts = enforce_schema(
            mart[table], MART_SCHEMAS[table], store[f"{table}_enforced"]
        )
        return counts.select(F.lit(table).alias("table_name"), "*")

    return union_by_name(
        concurrently(spark, *(partial(enforce, table) for table in MASTER_DIMENSIONS))
    )


def dimension_row_changes(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compare the row count of each master dimension with that of its source.

    Dropping duplicates, users without a card or job, and merchants without orders silently shrinks
    a dimension. An unusual change in row count suggests a bad source delivery.
    """
    mart = Mart(spark, data_dir, mart_dir)

    def compare(table: str, source: str) -> DataFrame:
        source_df, dimension_df = mart.open(source, table)
        if "reason" in source_df.columns:
            source_df = source_df.filter(F.isnull("reason"))
        name_cols = [
            F.lit(table).alias("table_name"),
            F.lit(source).alias("source_name"),
        ]
        return compare_row_counts(source_df, dimension_df).select(*name_cols, "*")

    return union_by_name(
        concurrently(
            spark, *(partial(compare, *pair) for pair in DIMENSION_SOURCES.items())
        )
    )


def country_conformance(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Report country spelling differences across the user, merchant and staff dimensions.

    Each department has its own rule for accents and short names, so a report that groups by
    country across dimensions needs this mapping from each spelling to a canonical name.
    """
    mart = Mart(spark, data_dir, mart_dir)
    return conform_countries(
        *mart.open("user_details", "merchant_dimension", "staff_dimension")
    )


def country_ascii_transliteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate each customer's country from any script to ASCII and standardise it.

    The user dimension only folds Latin accents. This output is for ASCII-only systems, such as
    carriers' label printers. Returns one row per profile.
    """
    profiles = Feeds(spark, data_dir)["user_data"].select(
        "row_no", "user_id", "country"
    )
    transliterated = with_transliteration(profiles, "ascii_country", "country")
    return transliterated.withColumn(
        "ascii_country", standards.user_country(F.col("ascii_country"))
    )
