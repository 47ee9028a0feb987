"""Month partitioning helpers, so that an update reads and writes only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import month_label

MONTH_COLUMN = "order_month"


def partition_by_month(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add the month partition column from ``timestamp`` and rebalance on it for writing.

    Rebalancing coalesces small months and splits large ones, avoiding tiny or oversized files.
    """
    return df.withColumn(MONTH_COLUMN, month_label(timestamp)).hint(
        "rebalance", MONTH_COLUMN
    )


def distinct_months(df: DataFrame, *month_cols: Column) -> list[str]:
    """Collect the distinct non-null months. The result stays small regardless of the row count."""
    months = df.select(F.explode(F.array(*month_cols))).dropna().distinct()
    return [month for (month,) in months.collect()]
