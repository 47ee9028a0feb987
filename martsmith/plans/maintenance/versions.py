"""Dimension change tracking: SCD Type 2 merchant history and an order dimension change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import timestamp_ntz_literal
from martsmith.operators.duplicates import keep_last
from martsmith.operators.joins import semi_join
from martsmith.operators.merging import apply_row_changes, diff_rows
from martsmith.operators.running import with_occurrence_number, with_previous
from martsmith.session import materialize
from martsmith.sinks.quarantine import get_accepted_rows, write_with_quarantine
from martsmith.sinks.tables import Store
from martsmith.sources.feeds import Feeds
from martsmith.star.mart import Mart
from martsmith.star.merchants import clean_merchant_details, pad_merchant_ids
from martsmith.star.orders import build_orders

MERCHANT_TRACKED_COLUMNS = [
    "name",
    "street",
    "state",
    "city",
    "country",
    "contact_number",
]


def build_history(records: DataFrame) -> DataFrame:
    """Build merchant versions with contiguous validity periods from cleaned, dated records."""
    keys, order_by = ["merchant_id"], ["valid_from"]
    deduplicated = keep_last(records, [*keys, "creation_date"], ["row_no"]).select(
        *keys,
        F.col("creation_date").alias("valid_from"),
        F.struct(*MERCHANT_TRACKED_COLUMNS).alias("values"),
    )
    lagged = with_previous(
        materialize(deduplicated), "before", F.col("values"), keys, order_by
    )
    changes = lagged.filter(~F.col("values").eqNullSafe(F.col("before"))).drop("before")
    versions = with_occurrence_number(
        materialize(changes), "version_no", keys, order_by
    )
    end_dates = versions.select(*keys, F.col("version_no") - 1, "valid_from").toDF(
        *keys, "version_no", "valid_to"
    )
    return versions.join(end_dates, [*keys, "version_no"], "left").select(
        *keys,
        F.col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "values.*",
    )


def find_order_changes(
    snapshot: DataFrame, new_orders: DataFrame, *inputs: DataFrame
) -> DataFrame:
    """Return the rows that ``new_orders`` add to or remove from the order dimension ``snapshot``.

    Only those orders are rebuilt, from the dimension's complete ``inputs``.
    """
    order_ids = materialize(new_orders.select("order_id").distinct())
    before = semi_join(snapshot, order_ids.toDF("ORDER_ID"), ["ORDER_ID"])
    after = build_orders(*(semi_join(df, order_ids, ["order_id"]) for df in inputs))
    return diff_rows(before, after)


def merchant_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each merchant's SCD Type 2 history; the dimension keeps only the first record.

    A record that differs from the previous one by date starts a new version, valid until the next
    one starts. Records without an ID or a date are quarantined in ``merchant_records``.
    """
    store = Store(spark, output_dir)
    records = clean_merchant_details(
        pad_merchant_ids(Feeds(spark, data_dir)["merchant_data"])
    )
    reason = F.when(F.isnull("merchant_id"), "no id").when(
        F.isnull("creation_date"), "no date"
    )
    stored = write_with_quarantine(
        records.withColumn("reason", reason), store["merchant_records"]
    )
    return store["merchant_history"].replace(build_history(get_accepted_rows(stored)))


def order_dimension_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
    last_refresh: str = "2023-07-01",
) -> DataFrame:
    """Publish and apply the order dimension's row-level changes since its previous snapshot.

    Consumers can then read the added and removed rows instead of the whole table. The previous
    snapshot is read from ``output_dir``. If there is none, it is first built from the orders
    received before ``last_refresh``.
    """
    store = Store(spark, output_dir)
    lines, orders, *other_inputs = Mart(spark, data_dir, mart_dir).inputs(
        "order_dimension"
    )
    table = store["order_dimension"]
    if table.exists():
        snapshot = table.read()
        changes = diff_rows(snapshot, build_orders(lines, orders, *other_inputs))
    else:
        line_order_ids = materialize(lines.select("order_id").distinct())
        is_before_refresh = F.col("received_at") < timestamp_ntz_literal(last_refresh)
        snapshot = table.replace(
            build_orders(
                line_order_ids, orders.filter(is_before_refresh), *other_inputs
            )
        )
        changes = find_order_changes(
            snapshot,
            orders.filter(~is_before_refresh),
            line_order_ids,
            orders,
            *other_inputs,
        )

    published = store["order_dimension_changes"].replace(changes)
    table.replace(apply_row_changes(snapshot, published))
    return published
