"""Order streams: file ingestion, deduplication and fact table loading."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import month_label, parse_time
from martsmith.operators.joins import skew_join
from martsmith.operators.months import MONTH_COLUMN, partition_by_month, distinct_months
from martsmith.plans.intake.records import parse_order_records
from martsmith.sinks.quarantine import OUTCOME_COLUMN, get_accepted_rows, with_outcome
from martsmith.sinks.tables import Store
from martsmith.sources.feeds import Feeds
from martsmith.star.fact import join_orders
from martsmith.star.mart import Mart
from martsmith.streaming.runner import append_batch, process_available_batches


def stream_order_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest order files of all formats as they arrive and quarantine rejected records.

    Each file's records are appended to ``streamed_order_records`` exactly once, and a malformed
    file doesn't fail the stream.
    """
    table = Store(spark, output_dir)["streamed_order_records"]
    files = Feeds(spark, data_dir).stream("feed_files", files_per_batch)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            table, with_outcome(parse_order_records(batch_df)), batch_id, OUTCOME_COLUMN
        )

    return get_accepted_rows(process_available_batches(files, table, ingest_batch))


def stream_order_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Drop exact duplicates from the order stream, however late they arrive, and keep corrections.

    The output table serves as the deduplication state. Unlike a state store, this allows map-side
    deduplication before the shuffle, and a batch reads only the month partitions of its own rows.
    """
    table = Store(spark, output_dir)["distinct_orders"]
    orders = (
        Feeds(spark, data_dir)
        .stream("order_data", files_per_batch)
        .select("order_id", "user_id", "estimated_arrival", "transaction_date")
        .dropna(subset=["order_id"])
    )
    order_time = parse_time(F.col("transaction_date"))

    def append_new_orders(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = batch_df.distinct()
        if table.exists():
            existing = table.read().filter(
                F.col(MONTH_COLUMN).isin(
                    distinct_months(batch_df, month_label(order_time))
                )
            )
            duplicates = skew_join(
                existing.drop(MONTH_COLUMN),
                new_orders,
                batch_df.columns,
                "left_semi",
                null_safe=True,
            )
            new_orders = skew_join(
                new_orders, duplicates, batch_df.columns, "left_anti", null_safe=True
            )
        append_batch(
            table, partition_by_month(new_orders, order_time), batch_id, MONTH_COLUMN
        )

    return process_available_batches(orders, table, append_new_orders).drop(
        MONTH_COLUMN
    )


def stream_transaction_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Append fact rows to ``streamed_fact`` as orders arrive, in place of the hourly rebuild.

    Line items, merchants and campaigns must already be complete. They are pre-joined, persisted
    and refreshed only when their feeds change, so each batch needs a single join.
    """
    mart = Mart(spark, data_dir, mart_dir)
    store = Store(spark, output_dir)
    get_prejoined_facts = cache(partial(mart.keep_current, "unclaimed_fact", store))
    table = store["streamed_fact"]

    def append_facts(orders: DataFrame, batch_id: int) -> None:
        append_batch(table, join_orders(get_prejoined_facts(), orders), batch_id)

    return process_available_batches(
        mart.feeds.stream("order_data", files_per_batch), table, append_facts
    )
