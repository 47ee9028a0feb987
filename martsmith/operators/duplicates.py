"""Deduplicate or flag rows that share a key.

Null keys form one group. Groups are partially aggregated before the shuffle, so a hot key costs no
more than any other. Rows in a group that tie on ``order_by`` must be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup_join
from martsmith.operators.running import with_occurrence_number


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, preserving all its values, including nulls."""
    return _deduplicate(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order_by``, preserving all its values, including nulls."""
    return _deduplicate(df, keys, order_by, F.max_by)


def with_first_occurrence(
    df: DataFrame, output_col: str, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add each key's first ``order_by`` value as ``output_col``; null on the first row itself."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(order_by).alias(output_col), F.max(order_by).alias("_last"))
        .filter(F.col(output_col) < F.col("_last"))
        .drop("_last")
    )
    joined = lookup_join(df, duplicate_keys, keys, null_safe=True)
    return joined.withColumn(
        output_col, F.when(F.col(output_col) < F.col(order_by), F.col(output_col))
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Number the rows within each key and flag duplicates.

    Adds ``occurrence_no``, ``occurrences``, ``has_earlier``, ``has_later``, ``is_repeated`` and
    ``differs_from_first``, which compares only ``compare_cols``.
    """
    values = F.struct(*compare_cols)
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"), F.min_by(values, order_by).alias("_first"))
        .filter(F.col("_size") > 1)
    )
    numbered = with_occurrence_number(df, "occurrence_no", keys, [order_by])
    occurrence_no = F.col("occurrence_no")
    group_size = F.coalesce("_size", F.lit(1))
    return lookup_join(numbered, duplicate_keys, keys, null_safe=True).select(
        *df.columns,
        occurrence_no,
        group_size.alias("occurrences"),
        (occurrence_no > 1).alias("has_earlier"),
        (occurrence_no < group_size).alias("has_later"),
        (group_size > 1).alias("is_repeated"),
        F.coalesce(values != F.col("_first"), F.lit(False)).alias("differs_from_first"),
    )


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately, not as one struct, so Spark can prune unused columns.
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    aggs = [
        agg_func(column, sort_key).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)
