"""Tests for refreshing and publishing the mart: reruns, failures, restarts and warehouse loads."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from martsmith.plans.mart.dimensions import product_dimension
from martsmith.plans.quality.mart_comparison import compare_marts
from martsmith.session import materialize
from martsmith.sinks.tables import Store
from martsmith.sinks.warehouse import (
    RowCountMismatchError,
    Warehouse,
    embedded_warehouse,
)
from martsmith.star.mart import TABLE_DEFINITIONS
from martsmith.star.schemas import MART_SCHEMAS
from tests.support import assert_rows_equal, create_df


def inject_table_failures(monkeypatch, table: str, num_failures: int) -> Counter:
    """Make the first ``num_failures`` attempts to build a table fail, and count all attempts."""
    definition = TABLE_DEFINITIONS[table]
    attempts = Counter()

    def build(*inputs):
        attempts[table] += 1
        if attempts[table] <= num_failures:
            raise OSError("storage is away")
        return definition.build(*inputs)

    monkeypatch.setitem(TABLE_DEFINITIONS, table, definition._replace(build=build))
    return attempts


def test_publishing_is_idempotent(spark, awkward_dir):
    with embedded_warehouse(spark) as warehouse:
        product_dimension(spark, awkward_dir, warehouse=warehouse)
        products = product_dimension(spark, awkward_dir, warehouse=warehouse)
        loaded = warehouse.read(
            spark, "product_dimension", products.select("PRODUCT_ID")
        )
        assert_rows_equal(loaded, products)
        assert 1 < loaded.rdd.getNumPartitions() <= warehouse.connections


def test_mart_comparison_counts_duplicate_rows(spark, store, tmp_path):
    other_store = Store(spark, str(tmp_path / "other"))
    saw_row = ("P1", "Saw", None, Decimal("2.50"))
    for mart, products in (
        (store, [saw_row] * 3),
        (other_store, [saw_row, ("P2", "Tea", "grocery", None)]),
    ):
        for table, columns in MART_SCHEMAS.items():
            schema = ", ".join(map(" ".join, columns.items()))
            mart[table].replace(
                create_df(spark, schema, products * (table == "product_dimension"))
            )
    report = materialize(compare_marts(store, other_store))
    assert report.count() == sum(map(len, MART_SCHEMAS.values()))
    assert_rows_equal(
        report.filter("row_count + differing_rows > 0").drop("table_name"),
        [
            ("PRODUCT_ID", 3, 3, 1, 6, 3),
            ("PRODUCT_NAME", 3, 3, 1, 9, 3),
            ("PRODUCT_TYPE", 3, 0, 0, 0, 3),
            ("PRODUCT_PRICE", 3, 3, 1, Decimal("7.50"), 3),
        ],
    )


def test_load_retries_then_raises_on_row_count_mismatch(spark, monkeypatch):
    row_counts = iter([2, 1, 2, 2])
    monkeypatch.setattr(Warehouse, "row_count", lambda *_: next(row_counts))
    with embedded_warehouse(spark) as warehouse:
        warehouse.replace("t", create_df(spark, "n int", [(1,)]))
        with pytest.raises(RowCountMismatchError):
            warehouse.replace("t", create_df(spark, "n int", [(1,)]))


def test_warehouse_repr_omits_credentials():
    # Dummy password used only in this test.
    assert "hunter2" not in repr(
        Warehouse("jdbc:x://h?password=hunter2", {"password": "hunter2"})
    )
