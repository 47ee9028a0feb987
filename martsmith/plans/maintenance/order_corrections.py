"""Incremental merge of new orders and corrections into the current orders table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import month_label
from martsmith.operators.duplicates import keep_last
from martsmith.operators.increments import rows_after
from martsmith.operators.joins import semi_join
from martsmith.operators.merging import upsert
from martsmith.operators.months import MONTH_COLUMN, partition_by_month, distinct_months
from martsmith.plans.intake.records import parse_order_records
from martsmith.session import concurrently, materialize
from martsmith.sinks.quarantine import get_accepted_rows, write_with_quarantine
from martsmith.sinks.tables import Store, Table
from martsmith.sources.feeds import Feeds
from martsmith.star.orders import with_parsed_date

ORDER_VALUE_COLUMNS = ["user_id", "estimated_arrival", "transaction_date"]


def current_orders(order_data: DataFrame) -> DataFrame:
    """Return the most recently received row for each order, with its date parsed."""
    latest = keep_last(order_data.dropna(subset=["order_id"]), ["order_id"], ["row_no"])
    return with_parsed_date(latest.select("order_id", *ORDER_VALUE_COLUMNS))


def initialize_orders(feeds: Feeds, store: Store) -> DataFrame:
    """Return the feed's latest orders and write rows with a null ID to ``orders_without_id``."""
    order_data = feeds["order_data"]
    store["orders_without_id"].replace(order_data.filter(F.isnull("order_id")))
    return current_orders(order_data)


class ChangeSet(NamedTuple):
    """One row per changed order, plus the table metadata that holds the file watermark."""

    rows: DataFrame
    notes: dict


def receive_order_files(feeds: Feeds, store: Store) -> None:
    """Append records from new files to ``order_changes``, ingesting each file only once.

    Rejected records and records without an order ID are quarantined.
    """
    files = feeds["feed_files"]
    change_log = store["order_changes"]
    metadata = {"newest_file": files.agg(F.max("file_no")).first()[0]}
    if change_log.notes() != metadata:
        records = parse_order_records(
            rows_after(files, "file_no", change_log.notes().get("newest_file"))
        )
        reason = F.coalesce("reason", F.when(F.isnull("order_id"), "no order id"))
        write_with_quarantine(
            records.withColumn("reason", reason), change_log, metadata, append=True
        )


def pending_changes(store: Store, table: Table) -> ChangeSet:
    """Return the latest record per order from ingested files not yet applied to ``table``."""
    change_log = store["order_changes"]
    watermark = table.notes().get("newest_file")
    records = rows_after(get_accepted_rows(change_log.read()), "file_no", watermark)
    latest = keep_last(records, ["order_id"], ["file_no", "record_no"])
    rows = latest.select("order_id", *ORDER_VALUE_COLUMNS)
    metadata = change_log.notes()
    return ChangeSet(
        rows.limit(0) if metadata["newest_file"] == watermark else materialize(rows),
        metadata,
    )


def classify_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each change's ``merge_action`` and a ``before`` struct of the target's current values."""
    existing = semi_join(target, changes, ["order_id"]).select(
        "order_id", F.struct(*ORDER_VALUE_COLUMNS).alias("before")
    )
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == F.struct(*ORDER_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return changes.join(existing, "order_id", "left").withColumn("merge_action", action)


class MergeResult(NamedTuple):
    """The ``merge_action`` of each changed order, and the month partitions that were rewritten."""

    actions: DataFrame
    months: list[str]


def merge_orders(table: Table, changes: ChangeSet) -> MergeResult:
    """Upsert ``changes`` into a month-partitioned table, overwriting only affected partitions."""
    classified = classify_changes(table.read(), changes.rows)
    affected_months = []
    if not changes.rows.isEmpty():
        classified = materialize(classified)
        upserts = classified.filter(F.col("merge_action") != "unchanged")
        old_month = F.when(
            F.col("before").isNotNull(), month_label(F.col("before.transaction_date"))
        )
        affected_months = distinct_months(
            upserts, month_label(F.col("transaction_date")), old_month
        )
        existing = (
            table.read()
            .filter(F.col(MONTH_COLUMN).isin(affected_months))
            .drop(MONTH_COLUMN)
        )
        merged = _partition_by_order_month(upsert(existing, upserts, ["order_id"]))
        table.replace_partitions(merged, MONTH_COLUMN, affected_months, changes.notes)
    return MergeResult(classified.select("order_id", "merge_action"), affected_months)


def _partition_by_order_month(orders: DataFrame) -> DataFrame:
    return partition_by_month(orders, F.col("transaction_date"))


def _prepare(feeds: Feeds, store: Store, table_name: str) -> tuple[Table, ChangeSet]:
    """Return the orders table, initialised from the feed if missing, and its pending changes."""
    table = store[table_name]
    concurrently(
        store.spark,
        lambda: table.read_or_create(
            lambda: _partition_by_order_month(initialize_orders(feeds, store)),
            MONTH_COLUMN,
        ),
        lambda: receive_order_files(feeds, store),
    )
    return table, pending_changes(store, table)


def order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert order files into ``current_orders``, which is initialised from the order feed.

    The latest record for each order takes precedence. Returns the merged table with each order's
    merge action: inserted, updated, unchanged or kept. A failed merge leaves the table intact.
    Subsequent runs read only new files and overwrite only the affected month partitions.
    """
    table, changes = _prepare(
        Feeds(spark, data_dir), Store(spark, output_dir), "current_orders"
    )
    actions = merge_orders(table, changes).actions
    merged = table.read().drop(MONTH_COLUMN).join(actions, "order_id", "left")
    return merged.fillna({"merge_action": "kept"})


def order_month_rewrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge order files into ``orders_by_month``, overwriting only the affected partitions.

    Corrections cluster in recent months, so most partitions are untouched. Returns one row per
    month with its row count before and after the merge, and whether it was rewritten.
    """
    table, changes = _prepare(
        Feeds(spark, data_dir), Store(spark, output_dir), "orders_by_month"
    )

    def count_rows_by_month(count_column: str) -> DataFrame:
        return materialize(
            table.read().groupBy(MONTH_COLUMN).agg(F.count("*").alias(count_column))
        )

    counts_before = count_rows_by_month("rows_before")
    affected_months = merge_orders(table, changes).months
    counts = counts_before.join(
        count_rows_by_month("rows_after"), MONTH_COLUMN, "full"
    ).fillna(0)
    return counts.withColumn("rewritten", F.col(MONTH_COLUMN).isin(affected_months))
