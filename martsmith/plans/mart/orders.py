"""Jobs that transform the order feeds into the order dimension and the transaction fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.numbering import positional_join
from martsmith.session import concurrently
from martsmith.sinks.tables import Store
from martsmith.sinks.warehouse import Warehouse
from martsmith.sources.feeds import Feeds
from martsmith.star.bridge import merge_shards
from martsmith.star.lines import LINE_ITEM_FEEDS
from martsmith.star.mart import LINES_TABLE, Mart
from martsmith.star.orders import join_delays
from martsmith.star.schemas import FACT_TABLE

# Cleaned input tables shared by the order dimension and the fact table.
SHARED_INPUTS = (LINES_TABLE, "orders_clean", "campaign_use")


def line_items_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the line item product and price feeds by row position.

    The feeds have no line-level join key, so rows are matched on their position, returned as
    ``line_no``. Trailing rows of the longer feed have no match yet and are excluded.
    """
    return positional_join(
        *Feeds(spark, data_dir).open(*LINE_ITEM_FEEDS), ["row_no"], "line_no"
    )


def line_items_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned order lines shared by the order dimension, fact table and reports.

    There is one row per order, product and quantity. IDs and prices come from the catalogue; lines
    with no matching product name are dropped. The stored table also includes the product type.
    """
    mart = Mart(spark, data_dir, mart_dir)
    return mart.rebuild(LINES_TABLE, Store(spark, output_dir)).drop("product_type")


def order_merchant_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bridge table that maps orders to merchants and staff for the fact table.

    The shards are unioned, exact duplicates are dropped, and then merchant IDs are padded.
    """
    return Mart(spark, data_dir).rebuild(
        "order_merchant_bridge", Store(spark, output_dir)
    )


def order_merchant_shard_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order-to-merchant shards, flagging which shards contain each assignment.

    There is one row per order, merchant and staff member, which exposes overlaps between shards.
    """
    return merge_shards(Feeds(spark, data_dir)["order_merchants"])


def orders_with_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders with their delay reports.

    An order without a report has a delay of 0. ``found_in`` indicates which side a row comes from.
    """
    orders, delays = Mart(spark, data_dir).open("orders_clean", "order_delays")
    return join_delays(orders.drop("row_no", "received_at"), delays)


def order_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build and publish the order dimension for orders that have line items.

    It holds the estimated arrival, transaction time, delay and campaign use. An order with
    conflicting source records has one row per combination. The cleaned lines, orders and campaign
    use are also written, for ``transaction_fact`` to read.
    """
    mart = Mart(spark, data_dir)
    store = Store(spark, output_dir)
    mart.check_feeds(["order_dimension"])
    concurrently(
        spark, *(partial(mart.rebuild, table, store) for table in SHARED_INPUTS)
    )
    return mart.rebuild("order_dimension", store, warehouse)


def transaction_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build and publish the fact table: order lines with foreign keys to all six dimensions.

    Lines are inner joined to the order feed and the bridge; a missing campaign defaults to the
    'No Campaign' member. Duplicate join keys cause fan-out, which ``fact_fanout_audit`` measures.
    """
    return Mart(spark, data_dir, mart_dir).rebuild(
        FACT_TABLE, Store(spark, output_dir), warehouse
    )
