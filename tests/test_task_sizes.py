"""Task count scales with row count to bound task size, even with few shuffle partitions configured."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators import skew
from martsmith.plans.models.recommendations import recommend_products
from martsmith.session import materialize
from martsmith.star.lines import build_lines
from tests.support import create_df

TASK_ROWS = 1000


@pytest.fixture
def numbers(spark, monkeypatch) -> DataFrame:
    """Return a range with enough rows for three full tasks per core."""
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS, raising=False)
    return spark.range(3 * TASK_ROWS * spark.sparkContext.defaultParallelism)


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@pytest.mark.parametrize("lines_per_order", [3, 10**9])
def test_build_lines_bounds_partition_size(spark, numbers, lines_per_order):
    columns = {
        "row_no": F.col("id"),
        "order_id": F.floor(F.col("id") / lines_per_order).cast("string"),
        "product_id": F.lit("P"),
        "product_name": F.lit("saw"),
        "quantity": F.format_string("%dpcs", "id"),
        "price": F.lit(1.0),
    }
    raw_lines = materialize(numbers.withColumns(columns).drop("id"))
    schema = (
        "PRODUCT_ID string, PRODUCT_NAME string, PRODUCT_TYPE string, PRODUCT_PRICE int"
    )
    lines = build_lines(
        raw_lines, raw_lines, create_df(spark, schema, [("P", "Saw", "tools", 1)])
    )
    assert lines.count() == raw_lines.count()
    assert get_max_partition_rows(lines) < 1.5 * TASK_ROWS


def test_recommend_products_bounds_partition_size(numbers):
    purchases = numbers.select(
        F.col("id").cast("string").alias("user_id"),
        (F.col("id") % 7).cast("string").alias("product_name"),
        F.lit("tools").alias("product_type"),
    )
    recommendations = recommend_products(purchases, count=2)
    assert recommendations.count() == 2 * purchases.count()
    assert get_max_partition_rows(recommendations) < 1.5 * TASK_ROWS
