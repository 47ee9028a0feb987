"""Propagate order corrections to the stored order dimension and fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.columns import conform_to_schema
from martsmith.operators.joins import union_by_name
from martsmith.operators.key_sets import KeySet
from martsmith.plans.maintenance.order_corrections import (
    ChangeSet,
    pending_changes,
    receive_order_files,
)
from martsmith.plans.mart.refresh import SALES_TABLES, refresh
from martsmith.plans.quality.mart_comparison import count_row_occurrences
from martsmith.session import concurrently, materialize
from martsmith.sinks.runs import exclusive_run
from martsmith.sinks.tables import Store
from martsmith.sources.feeds import Feeds
from martsmith.star.mart import TABLE_DEFINITIONS, Mart
from martsmith.star.schemas import FACT_TABLE, MART_SCHEMAS

RESTATED_TABLES = ("order_dimension", FACT_TABLE)


def get_pending_corrections(store: Store) -> dict[str, tuple[ChangeSet, KeySet]]:
    """Return each table's pending changes and their order IDs; these differ only after a failure."""
    watermarks = {
        name: store[name].notes().get("newest_file") for name in RESTATED_TABLES
    }
    pending_by_watermark = {}
    for name, watermark in watermarks.items():
        if watermark not in pending_by_watermark:
            changes = pending_changes(store, store[name])
            pending_by_watermark[watermark] = changes, KeySet(
                changes.rows, ["order_id"]
            )
    return {
        name: pending_by_watermark[watermark] for name, watermark in watermarks.items()
    }


def restate(
    mart: Mart, store: Store, name: str, changes: ChangeSet, corrected: KeySet
) -> DataFrame:
    """Recompute the rows of corrected orders and count the added and removed rows per order.

    The table is rewritten only if there are differences. Rows of unaffected orders are then
    copied, nearly all without a shuffle.
    """
    table = store[name]
    definition = TABLE_DEFINITIONS[name]
    filtered_inputs = {
        source: corrected.rows_inside(mart[source]) for source in definition.inputs
    }
    inputs = (filtered_inputs | {"orders_clean": changes.rows}).values()
    after = materialize(
        conform_to_schema(definition.build(*inputs), MART_SCHEMAS[name])
    )
    before, unaffected = corrected.split(table.read())

    count_delta = F.col("own") - F.col("other")
    differences = materialize(
        count_row_occurrences(after, before, "ORDER_ID")
        .groupBy(F.lit(name).alias("table_name"), F.col("ORDER_ID").alias("order_id"))
        .agg(
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("removed_rows"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("added_rows"),
            F.sum("own").alias("rows_after"),
        )
        .filter(F.col("removed_rows") + F.col("added_rows") > 0)
    )
    if not differences.isEmpty():
        table.replace(
            union_by_name([unaffected, after]), notes=table.notes() | changes.notes
        )
    return differences


def mart_order_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order corrections to the stored order dimension and fact table.

    An order's latest record supersedes all its rows in the order feed. If either table is missing,
    both are built first. Returns one row per table and changed order, with the removed, added and
    current row counts. Each table tracks its own file watermark, so a failed run is safe to retry.
    A full refresh rebuilds from the original order feed.
    """
    feeds = Feeds(spark, data_dir)
    store = Store(spark, output_dir)

    def build_if_missing() -> None:
        if not all(store[name].exists() for name in RESTATED_TABLES):
            refresh(store, data_dir, SALES_TABLES)

    concurrently(spark, build_if_missing, partial(receive_order_files, feeds, store))
    mart = Mart(spark, data_dir, store.folder)
    with exclusive_run(store, resume=True):
        pending = get_pending_corrections(store)
        tasks = (
            partial(restate, mart, store, name, *pending[name])
            for name in RESTATED_TABLES
        )
        return union_by_name(concurrently(spark, *tasks))
