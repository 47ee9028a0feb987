"""Jobs that write the two base tables used by the other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.sinks.tables import Store
from martsmith.star.mart import Mart


def order_lines_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Write the line-level reporting table with order time, product type, amount and order keys.

    It holds the fact table's lines, deduplicated: if an order has multiple order, merchant or
    campaign records, only the first of each is used. Sums therefore don't double-count revenue.
    """
    return Mart(spark, data_dir, mart_dir).rebuild(
        "order_lines_wide", Store(spark, output_dir)
    )


def order_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Write the order-level reporting table with each sold order's keys, size, total and delay.

    Totals reconcile with the amounts in ``order_lines_wide``. The delay is the maximum reported.
    """
    return Mart(spark, data_dir, mart_dir).rebuild(
        "order_totals", Store(spark, output_dir)
    )
