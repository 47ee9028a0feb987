"""Duplicate detection for the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.duplicates import flag_duplicates
from martsmith.sources.feeds import Feeds


def duplicate_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each occurrence of an order id and flag earlier, later and conflicting duplicates.

    No rows are dropped. A duplicate that differs from the first occurrence is a correction; any
    other is an exact copy that would only fan out the fact table.
    """
    value_columns = ["user_id", "estimated_arrival", "transaction_date"]
    orders = Feeds(spark, data_dir)["order_data"].select(
        "row_no", "order_id", *value_columns
    )
    return flag_duplicates(orders, ["order_id"], "row_no", value_columns).drop(
        *value_columns
    )
