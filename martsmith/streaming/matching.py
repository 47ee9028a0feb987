"""Stream-stream joins that retain unmatched rows indefinitely.

Unmatched rows are buffered in persisted tables. Unlike a state store, these use no executor
resources between batches, and a hot key can be split across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.times import month_label, parse_time
from martsmith.operators.joins import semi_join, union_by_name
from martsmith.operators.months import MONTH_COLUMN, partition_by_month, distinct_months
from martsmith.operators.numbering import PositionalJoinPlan
from martsmith.session import materialized
from martsmith.sinks.tables import Store
from martsmith.sources.feeds import Feeds
from martsmith.star.lines import LINE_ITEM_FEEDS
from martsmith.streaming.runner import (
    append_batch,
    process_available_batches,
    has_batch,
)

MATCH_WINDOW = timedelta(hours=24)


class OutOfOrderError(ValueError):
    """Raised when a line item feed delivers a row at or below its high-water mark."""


def pair_batch(store: Store, halves: DataFrame, batch_id: int) -> None:
    """Join buffered and new product and price rows by position, and buffer the unmatched rows.

    The buffer table is written last. If the job fails before then, the batch is replayed from the
    same buffered rows, and pairs that were already appended are not appended again.
    """
    buffer_table = store["waiting_line_halves"]
    if has_batch(buffer_table, batch_id):
        return
    metadata = buffer_table.notes()
    line_offset = metadata.get("paired", 0)
    high_water_marks = _check_high_water_marks(halves, metadata.get("newest_rows", {}))
    pending = (
        union_by_name([halves, buffer_table.read()])
        if buffer_table.exists()
        else halves
    )
    products, prices = (
        pending.filter(F.col("feed") == feed) for feed in LINE_ITEM_FEEDS
    )
    join_plan = PositionalJoinPlan(products, prices, ["row_no"])
    pairs = join_plan.join(products.drop("price", "quantity"), prices, "line_no").drop(
        "feed"
    )
    numbered_pairs = pairs.withColumn("line_no", F.col("line_no") + line_offset)
    append_batch(store["streamed_line_pairs"], numbered_pairs, batch_id)

    if join_plan.left.size > join_plan.size:
        unmatched = join_plan.left.rows_from(products, join_plan.size)
    else:
        unmatched = join_plan.right.rows_from(prices, join_plan.size)
    pair_count = line_offset + join_plan.size
    buffer_table.replace(
        unmatched,
        notes={
            "batch": batch_id,
            "paired": pair_count,
            "newest_rows": high_water_marks,
        },
    )


def _check_high_water_marks(
    halves: DataFrame, high_water_marks: Mapping[str, int]
) -> dict[str, int]:
    """Return each feed's max ``row_no``. Raise on out-of-order rows, which would shift later pairs."""
    row_ranges = halves.groupBy("feed").agg(F.min("row_no"), F.max("row_no")).collect()
    for feed, min_row_no, _ in row_ranges:
        if feed in high_water_marks and min_row_no <= high_water_marks[feed]:
            raise OutOfOrderError(
                f"row {min_row_no} of {feed} has arrived after row {high_water_marks[feed]}"
            )
    return {
        **high_water_marks,
        **{feed: max_row_no for feed, _, max_row_no in row_ranges},
    }


def match_batch(store: Store, arrivals: DataFrame, batch_id: int) -> None:
    """Append a batch's new order-campaign matches, then add its rows to the history table."""
    history = store["order_campaign_history"]
    if has_batch(history, batch_id):
        return
    is_order = F.col("is_order")
    event_time = F.col("time")
    candidates = arrivals.limit(0)
    if history.exists():
        window_months = [
            month_label(event_time - MATCH_WINDOW),
            month_label(event_time + MATCH_WINDOW),
        ]
        candidates = history.read().filter(
            F.col(MONTH_COLUMN).isin(distinct_months(arrivals, *window_months))
        )

    with materialized(semi_join(candidates, arrivals, ["order_id"])) as prior_rows:
        new_orders = arrivals.filter(is_order)
        prior_campaigns = prior_rows.filter(~is_order)
        new_campaigns = (
            arrivals.filter(~is_order)
            .distinct()
            .join(prior_campaigns, "row_no", "left_anti")
        )
        matches = [
            _join_within_window(
                new_orders, union_by_name([new_campaigns, prior_campaigns])
            ),
            _join_within_window(prior_rows.filter(is_order), new_campaigns),
        ]
        append_batch(store["order_campaign_matches"], union_by_name(matches), batch_id)
        append_batch(
            history,
            partition_by_month(union_by_name([new_orders, new_campaigns]), event_time),
            batch_id,
            MONTH_COLUMN,
        )


def _join_within_window(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Range join on order id within ``MATCH_WINDOW``, binned by day to limit comparisons."""
    day = F.unix_date(F.col("time").cast("date"))
    binned_orders = orders.select(
        F.col("row_no").alias("order_row_no"),
        "order_id",
        "user_id",
        F.col("time").alias("order_time"),
        day.alias("day"),
    )
    binned_campaigns = campaigns.select(
        F.col("row_no").alias("campaign_row_no"),
        "order_id",
        "time",
        "campaign_id",
        "availed",
        F.explode(F.sequence(day - MATCH_WINDOW.days, day + MATCH_WINDOW.days)).alias(
            "day"
        ),
    )
    order_time = F.col("order_time")
    return (
        binned_orders.join(binned_campaigns, ["order_id", "day"])
        .filter(
            F.col("time").between(order_time - MATCH_WINDOW, order_time + MATCH_WINDOW)
        )
        .select(
            "order_row_no",
            "campaign_row_no",
            "order_id",
            "user_id",
            "order_time",
            standards.campaign_id(F.col("campaign_id")).alias("campaign_id"),
            standards.availed_label(F.col("availed")).alias("availed"),
        )
    )


def stream_line_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the line item product and price streams by position, each in ascending ``row_no``.

    Pairs are appended to ``streamed_line_pairs``. Unmatched rows are buffered in
    ``waiting_line_halves``, so the result doesn't depend on batch boundaries. An out-of-order row
    fails the stream.
    """
    feeds = Feeds(spark, data_dir)
    store = Store(spark, output_dir)
    products = feeds.stream("line_item_products", files_per_batch)
    prices = feeds.stream("line_item_prices", files_per_batch).drop("order_id")
    line_items = union_by_name(
        _with_literal_column(stream, "feed", feed)
        for stream, feed in zip((products, prices), LINE_ITEM_FEEDS)
    )
    return process_available_batches(
        line_items, store["streamed_line_pairs"], partial(pair_batch, store)
    )


def stream_order_campaign_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join orders to campaign rows dated within 24 hours, regardless of arrival order.

    Each pair of rows with the same order id is appended to ``order_campaign_matches`` once both
    have arrived. A batch reads only the monthly history partitions that overlap its match window.
    """
    feeds = Feeds(spark, data_dir)
    store = Store(spark, output_dir)
    orders = feeds.stream("order_data", files_per_batch).drop(
        "estimated_arrival", "received_at"
    )
    campaigns = feeds.stream("campaign_transactions", files_per_batch)
    arrivals = (
        union_by_name(
            [
                _with_literal_column(orders, "is_order", True),
                _with_literal_column(campaigns, "is_order", False),
            ]
        )
        .withColumn("time", parse_time(F.col("transaction_date")))
        .drop("transaction_date")
        .dropna(subset=["order_id", "time"])
    )
    return process_available_batches(
        arrivals, store["order_campaign_matches"], partial(match_batch, store)
    )


def _with_literal_column(
    stream: DataFrame, column: str, value: bool | str
) -> DataFrame:
    return stream.withColumn(column, F.lit(value))
