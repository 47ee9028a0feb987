"""Tables maintained by streaming aggregations: weekly revenue, daily arrivals and merchants."""

from __future__ import annotations

from datetime import timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.money import to_price
from martsmith.functions.times import parse_time
from martsmith.plans.reports.revenue import sum_by_week
from martsmith.sinks.tables import Store
from martsmith.sources.feeds import Feeds
from martsmith.star.mart import Mart
from martsmith.star.merchants import clean_merchant_details, pad_merchant_ids
from martsmith.streaming.runner import (
    process_available_batches,
    has_batch,
    upsert_stream,
)

LATENESS_THRESHOLD = timedelta(hours=48)


def stream_weekly_billed_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update weekly billed revenue as line item prices arrive.

    Each micro-batch is aggregated as a batch query, so Spark can split skewed orders, then added to
    the stored weekly totals. Order timestamps are persisted and recomputed only after a change.
    """
    mart = Mart(spark, data_dir)
    store = Store(spark, output_dir)
    table = store["weekly_billed_revenue"]
    get_order_times = cache(partial(mart.keep_current, "order_times", store))
    price = to_price(F.col("price"))
    line_items = mart.feeds.stream("line_item_prices", files_per_batch).select(
        "order_id",
        price.alias("product_price"),
        (price * standards.units(F.col("quantity"))).alias("amount"),
    )

    def update_weekly_totals(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            return
        weekly_totals = sum_by_week(batch_df.join(get_order_times(), "order_id"))
        if table.exists():
            sum_exprs = [
                F.sum(name).alias(name)
                for name in ("line_count", "total_price", "revenue")
            ]
            weekly_totals = (
                weekly_totals.unionByName(table.read())
                .groupBy("order_year", "order_week")
                .agg(*sum_exprs)
            )
        table.replace(weekly_totals, notes={"batch": batch_id})

    return process_available_batches(line_items, table, update_weekly_totals)


def stream_daily_order_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count the rows received per order day, and those that arrived over 48 hours late.

    ``daily_order_arrivals`` shows when a day's counts have stabilized. Rows without a valid date
    are grouped under a null day.
    """
    order_time = parse_time(F.col("transaction_date"))
    daily_counts = (
        Feeds(spark, data_dir)
        .stream("order_data", files_per_batch)
        .groupBy(order_time.cast("date").alias("order_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("received_at") > order_time + LATENESS_THRESHOLD).alias(
                "late_rows"
            ),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return upsert_stream(
        daily_counts, Store(spark, output_dir)["daily_order_arrivals"], ["order_day"]
    )


def stream_merchant_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert cleaned merchant records as they arrive, in any order.

    ``current_merchants`` keeps the record with the lowest ``row_no`` for each id, so it converges
    to ``merchants_clean``. It also counts the records seen per merchant.
    """
    records = pad_merchant_ids(
        Feeds(spark, data_dir).stream("merchant_data", files_per_batch)
    )
    detail_columns = [
        column for column in records.columns if column not in ("row_no", "merchant_id")
    ]
    first_records = records.groupBy("merchant_id").agg(
        F.min("row_no").alias("source_row_no"),
        F.count("*").alias("rows_seen"),
        *(F.min_by(column, "row_no").alias(column) for column in detail_columns),
    )
    table = Store(spark, output_dir)["current_merchants"]
    return upsert_stream(
        clean_merchant_details(first_records), table, ["merchant_id"], large_state=True
    )
