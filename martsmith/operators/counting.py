"""Row count reconciliation and key uniqueness checks that avoid joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import union_by_name


def count_by_source(sources: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key found in any source, with a row count column for each source.

    Uses a single aggregation, so keys duplicated in several sources cause no join fan-out.
    """
    tagged = union_by_name(
        df.select(*keys, F.lit(index).alias("_source"))
        for index, df in enumerate(sources.values())
    )
    source = F.col("_source")
    counts = [
        F.count_if(source == index).alias(name) for index, name in enumerate(sources)
    ]
    return tagged.groupBy(*keys).agg(*counts)


def compare_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_after`` and their difference, ``row_change``."""
    counts = count_by_source({"rows_before": before, "rows_after": after}, [])
    return counts.withColumn("row_change", F.col("rows_after") - F.col("rows_before"))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return one row of completeness and uniqueness metrics for ``key``."""
    occurrences = F.col("count")
    is_null = F.col(key).isNull()
    row_count = F.coalesce(F.sum(occurrences), F.lit(0))
    null_count = F.coalesce(F.sum(F.when(is_null, occurrences)), F.lit(0))
    return (
        df.groupBy(key)
        .count()
        .agg(
            row_count.alias("row_count"),
            null_count.alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            F.count_if(~is_null & (occurrences > 1)).alias("repeated_keys"),
            (row_count - null_count - F.count(key)).alias("surplus_rows"),
            (row_count == F.count(key)).alias("is_unique"),
        )
    )
