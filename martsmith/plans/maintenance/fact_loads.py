"""Incremental fact table loads and inferred dimension members for unmatched foreign keys."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.text import map_or_null
from martsmith.functions.times import timestamp_ntz_literal
from martsmith.operators.increments import rows_after
from martsmith.operators.joins import anti_join, union_by_name
from martsmith.operators.members import build_inferred_members
from martsmith.operators.months import MONTH_COLUMN, partition_by_month
from martsmith.session import concurrently, materialize
from martsmith.sinks.tables import Store, Table
from martsmith.star.fact import join_orders
from martsmith.star.mart import Mart, publish
from martsmith.star.schemas import FACT_TABLE, get_id_column
from martsmith.star.users import users_with_own_ids

log = logging.getLogger(__name__)

# Start date, by received_at, of each order load after the first.
LOAD_START_DATES = ("2023-01-01", "2023-07-01")

INFERRED_MEMBER_DIMENSIONS = (
    "user_dimension",
    "merchant_dimension",
    "staff_dimension",
    "campaign_dimension",
)


def append_fact_load(
    table: Table,
    get_staged_fact: Callable[[], DataFrame],
    orders: DataFrame,
    load_no: int,
    watermark: int | None,
) -> None:
    """Append the fact rows for one load of orders, skipping the load if it is already committed.

    Loads must run in ascending order. The rows are committed atomically with the load number and
    ``watermark`` (the feed's highest row number), so an interrupted load is safe to retry.
    """
    if table.notes().get("load_no", 0) >= load_no:
        log.info("load %d is already in %s", load_no, table.path)
        return
    fact = join_orders(get_staged_fact(), orders, carried=["transaction_date"])
    partitioned = partition_by_month(fact, F.col("transaction_date")).drop(
        "transaction_date"
    )
    metadata = {"load_no": load_no, "newest_row": watermark}
    table.append(
        partitioned.withColumn("load_no", F.lit(load_no)), MONTH_COLUMN, metadata
    )


def filter_received_between(
    orders: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Return the order rows received in ``[start, end)``. Either bound may be None."""
    if start:
        orders = orders.filter(F.col("received_at") >= timestamp_ntz_literal(start))
    return (
        orders.filter(F.col("received_at") < timestamp_ntz_literal(end))
        if end
        else orders
    )


def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
    load_starts: Sequence[str] = LOAD_START_DATES,
) -> DataFrame:
    """Incrementally load orders, including late-arriving ones, into ``fact_by_month``.

    The first run splits the order feed into loads at ``load_starts``, by ``received_at``, and
    submits the last load twice, as a retry would after a crash with an unknown commit status. Each
    later run appends new rows as one more load. Late orders go to their transaction month.

    The join of line items, merchants and campaigns is persisted once and recomputed only when their
    feeds change. A run without new orders writes nothing.
    """
    mart = Mart(spark, data_dir, mart_dir)
    store = Store(spark, output_dir)
    orders = mart.derive("orders_clean")
    table = store["fact_by_month"]
    get_staged_fact = cache(partial(mart.keep_current, "unclaimed_fact", store))
    (watermark,) = orders.agg(F.max("row_no")).first()
    loads = list(enumerate(pairwise([None, *load_starts, None]), 1))
    for load_no, period in [*loads, loads[-1]]:
        append_fact_load(
            table,
            get_staged_fact,
            filter_received_between(orders, *period),
            load_no,
            watermark,
        )

    last_commit = table.notes()
    if last_commit["newest_row"] != watermark:
        new_orders = rows_after(orders, "row_no", last_commit["newest_row"])
        append_fact_load(
            table, get_staged_fact, new_orders, last_commit["load_no"] + 1, watermark
        )
    return table.read()


def find_missing_members(
    fact: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys missing from their dimension, with fact row and order counts.

    ``dimensions`` maps dimension names to DataFrames containing the dimension's id column.
    """
    dimension_by_key = {get_id_column(name): name for name in dimensions}
    join_keys = ["key_column", "member_id"]
    # Line items of an order share the same foreign keys, so aggregate before unpivoting.
    line_counts = fact.groupBy("ORDER_ID", *dimension_by_key).count()
    fact_keys = line_counts.unpivot(
        ["ORDER_ID", "count"], list(dimension_by_key), *join_keys
    ).dropna(subset=join_keys)
    dimension_keys = union_by_name(
        dimensions[name].select(F.lit(column), column).toDF(*join_keys)
        for column, name in dimension_by_key.items()
    )
    return (
        anti_join(fact_keys, dimension_keys, join_keys)
        .groupBy(
            map_or_null(F.col("key_column"), dimension_by_key).alias("dimension_name"),
            "member_id",
        )
        .agg(
            F.sum("count").alias("fact_rows"),
            F.count_distinct("ORDER_ID").alias("order_count"),
        )
    )


def insert_placeholders(store: Store, dimension: str, missing: DataFrame) -> None:
    """Append a placeholder row for each missing member that is not already in the dimension."""
    key = get_id_column(dimension)
    table = store[dimension]
    ids = missing.filter(F.col("dimension_name") == dimension).withColumnRenamed(
        "member_id", key
    )
    table.append(build_inferred_members(table.read(), ids, key), notes=table.notes())


def inferred_dimension_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Write four dimensions and add inferred members for the fact table's unmatched foreign keys.

    An inferred member is a placeholder with only an id, so inner joins don't drop its fact rows.
    Returns one row per missing member, with the number of fact rows and orders that reference it.
    """
    mart = Mart(spark, data_dir, mart_dir)
    store = Store(spark, output_dir)

    def publish_dimension(name: str) -> DataFrame:
        return publish(name, mart[name], store)

    fact, *published = concurrently(
        spark,
        lambda: mart[FACT_TABLE],
        *(partial(publish_dimension, name) for name in INFERRED_MEMBER_DIMENSIONS),
    )
    dimensions = dict(zip(INFERRED_MEMBER_DIMENSIONS, published))
    dimensions["user_dimension"] = users_with_own_ids(
        dimensions["user_dimension"], mart["user_data"]
    )
    missing = materialize(find_missing_members(fact, dimensions))
    concurrently(
        spark,
        *(partial(insert_placeholders, store, name, missing) for name in dimensions),
    )
    return missing
