"""Compare two stored marts, for example before switching to a different load strategy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.money import PRICE_TYPE, total
from martsmith.operators.codes import DictionaryEncoder
from martsmith.operators.joins import union_by_name
from martsmith.operators.skew import repartition_by_row_count, profile_key
from martsmith.session import concurrently, create_single_row_df
from martsmith.sinks.tables import Store
from martsmith.star.schemas import FACT_TABLE, MART_SCHEMAS, get_id_column

# Columns of the large tables that have few distinct value combinations.
LOW_CARDINALITY_COLUMNS = {
    "order_dimension": (
        "ORDER_ESTIMATED_ARRIVAL",
        "ORDER_DELAYS_IN_DAYS",
        "ORDER_AVAILED",
    ),
    FACT_TABLE: ("PRODUCT_ID", "PRODUCT_NAME", "PRODUCT_PRICE"),
}


def compare_marts(store: Store, other: Store) -> DataFrame:
    """Profile each published column of ``store``: row, non-null and distinct counts, and a total.

    Strings add their length to the total and timestamps add zero. ``differing_rows`` counts the
    rows of the column's table, duplicates included, that appear in only one of the two marts.
    """
    group_keys = ["table_name", "column_name"]
    occurrences = F.col("uses")
    is_populated = F.isnotnull("value") & (occurrences > 0)
    tasks = (
        partial(_unpivot_row_diffs, name, store[name].read(), other[name].read())
        for name in MART_SCHEMAS
    )
    return (
        union_by_name(concurrently(store.spark, *tasks))
        .groupBy(*group_keys, "value", "size")
        .agg(F.sum("own").alias("uses"), F.sum("unmatched").alias("unmatched"))
        .groupBy(*group_keys)
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(is_populated, occurrences).otherwise(0)).alias("filled_count"),
            F.count_if(is_populated).alias("distinct_count"),
            total(F.col("size") * occurrences).alias("value_total"),
            F.sum("unmatched").alias("differing_rows"),
        )
    )


def count_row_occurrences(
    rows: DataFrame,
    other_rows: DataFrame,
    key: str,
    low_cardinality_cols: Sequence[str] = (),
) -> DataFrame:
    """Count each distinct row's occurrences in ``rows`` (``own``) and ``other_rows`` (``other``).

    Duplicates within a table are rare, so map-side aggregation would only fill memory and spill.
    Unless ``key`` is skewed, rows are partitioned by it so that their shared values compress well.
    The ``low_cardinality_cols`` are dictionary-encoded as a single number for the shuffle.
    """
    sides = (rows, True), (other_rows.select(*rows.columns), False)
    combined = union_by_name(
        df.withColumn("_is_own", F.lit(is_own)) for df, is_own in sides
    )
    row_count, is_skewed = profile_key(combined, [key])
    encoder = DictionaryEncoder(combined, low_cardinality_cols)
    encoded = encoder.encode(combined)
    value_cols = encoded.drop("_is_own").columns
    counts = (
        repartition_by_row_count(encoded, value_cols if is_skewed else [key], row_count)
        .groupBy(*value_cols)
        .agg(
            F.count_if("_is_own").alias("own"),
            F.count_if(~F.col("_is_own")).alias("other"),
        )
    )
    return encoder.decode(counts).select(*rows.columns, "own", "other")


def _unpivot_row_diffs(table: str, rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    """Unpivot each distinct row into cells, with its count in ``rows`` and its unmatched count."""

    def build_cell(name: str, dtype: str) -> Column:
        size = {"string": F.length(name), "timestamp_ntz": F.lit(0)}.get(
            dtype, F.col(name)
        )
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("value"),
            size.cast(PRICE_TYPE).alias("size"),
        )

    # A zero-count placeholder row ensures that an empty table still appears in the result.
    placeholder = create_single_row_df(rows.sparkSession).select(
        F.lit(0).alias("own"), F.lit(0).alias("other")
    )
    low_cardinality_cols = LOW_CARDINALITY_COLUMNS.get(table, ())
    counts = union_by_name(
        [
            count_row_occurrences(
                rows, other_rows, get_id_column(table), low_cardinality_cols
            ),
            placeholder,
        ]
    )
    unmatched = F.abs(F.col("own") - F.col("other")).alias("unmatched")
    return counts.select(
        "own", unmatched, F.inline(F.array(*starmap(build_cell, rows.dtypes)))
    )
