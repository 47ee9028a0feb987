"""Orders with their delays, and the order dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.times import parse_time
from martsmith.operators.joins import full_outer_join, skew_join
from martsmith.operators.skew import has_hot_key


def with_parsed_date(rows: DataFrame) -> DataFrame:
    """Parse ``transaction_date`` in order or campaign rows as a timestamp, or null if invalid."""
    return rows.withColumn("transaction_date", parse_time(F.col("transaction_date")))


def join_delays(
    orders: DataFrame, delays: DataFrame, is_skewed: bool | None = None
) -> DataFrame:
    """Full outer join orders to delay reports, recording each row's source in ``found_in``."""
    joined = full_outer_join(
        orders.withColumn("is_ordered", F.lit(True)),
        delays.select("order_id", "delay_in_days", F.lit(True).alias("is_reported")),
        ["order_id"],
        is_skewed,
    )
    found_in = (
        F.when(F.col("is_reported").isNull(), "orders")
        .when(F.col("is_ordered").isNull(), "delays")
        .otherwise("both")
    )
    delay = F.coalesce("delay_in_days", F.lit(0)).alias("delay_in_days")
    return joined.select(*orders.columns, delay, found_in.alias("found_in"))


def build_orders(
    lines: DataFrame, orders: DataFrame, delays: DataFrame, campaign_use: DataFrame
) -> DataFrame:
    """Return each sold order's distinct combinations of arrival, time, delay and campaign use.

    ``orders`` must have parsed dates. Every input is deduplicated before the joins, so duplicates
    never fan out and the result needs no further deduplication. Unless there is a hot key, all
    steps reuse one shuffle on ``order_id``.
    """
    headers = orders.select("order_id", "estimated_arrival", "transaction_date")
    reports = delays.select("order_id", "delay_in_days").fillna({"delay_in_days": 0})
    sold_orders = _collect_availed_labels(lines, campaign_use)
    if has_hot_key([orders, delays], ["order_id"]):
        with_delays = join_delays(
            headers.distinct(), reports.distinct(), is_skewed=True
        )
        joined = skew_join(with_delays, sold_orders, ["order_id"])
    else:
        headers, reports = (
            df.repartition("order_id").distinct() for df in (headers, reports)
        )
        # Do the full outer join last, as Spark would reshuffle its output for another join.
        with_headers = sold_orders.join(
            headers.withColumn("has_header", F.lit(True)), "order_id", "left"
        )
        is_matched = F.col("has_header") | (F.col("found_in") == "both")
        joined = join_delays(with_headers, reports, is_skewed=False).filter(is_matched)
    return joined.select(
        F.col("order_id").alias("ORDER_ID"),
        F.col("estimated_arrival").alias("ORDER_ESTIMATED_ARRIVAL"),
        F.col("transaction_date").alias("ORDER_TRANSACTION_DATE"),
        F.col("delay_in_days").alias("ORDER_DELAYS_IN_DAYS"),
        F.explode_outer("labels").alias("ORDER_AVAILED"),
    )


def _collect_availed_labels(lines: DataFrame, campaign_use: DataFrame) -> DataFrame:
    """Collect the distinct ``labels`` (at most Yes, No and null) for each order that has lines."""
    # Wrap the label in a struct so that collect_set keeps nulls.
    label_struct = F.struct(standards.availed_label(F.col("availed")).alias("label"))
    order_labels = campaign_use.groupBy("order_id").agg(
        F.collect_set(label_struct)["label"].alias("labels")
    )
    default_labels = F.array(F.lit(standards.AVAILED_LABELS[0]))
    sold_orders = (
        lines.select("order_id").distinct().join(order_labels, "order_id", "left")
    )
    return sold_orders.withColumn("labels", F.coalesce("labels", default_labels))
