"""Ranks and percentiles for groups of any size, computed on histograms.

A histogram has one row per group and distinct value, with the value's frequency in ``count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup_join
from martsmith.operators.running import with_exclusive_running_sum
from martsmith.session import materialize


def count_rows_below(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with ``rows_below``, its count of rows with a lower value."""
    histogram = materialize(df.groupBy(*group_cols, value_col).count())
    return with_exclusive_running_sum(
        histogram, "rows_below", F.col("count"), group_cols, [value_col]
    ).drop("count")


def with_descending_rank(
    df: DataFrame, output_col: str, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the SQL ``RANK`` within each group, by ``value_col`` descending. Reads ``df`` twice."""
    negated = df.withColumn("_negated", -F.col(value_col))
    higher_counts = count_rows_below(negated, group_cols, "_negated")
    ranked = lookup_join(
        negated, higher_counts, [*group_cols, "_negated"], null_safe=True
    )
    return ranked.select(*df.columns, (F.col("rows_below") + 1).alias(output_col))


def exact_percentile(
    histogram: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    value_col: str,
    percent: int,
) -> DataFrame:
    """Return each group's smallest value with at least ``percent`` percent of rows at or below it."""
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("count").alias("_size"))
    cumulative = with_exclusive_running_sum(
        histogram, "_below", F.col("count"), group_cols, [value_col]
    )
    meets_threshold = (F.col("_below") + F.col("count")) * 100 >= F.col(
        "_size"
    ) * percent
    candidates = lookup_join(
        cumulative, group_sizes, group_cols, null_safe=True
    ).filter(meets_threshold)
    return candidates.groupBy(*group_cols).agg(F.min(value_col).alias(output_col))
