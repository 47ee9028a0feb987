"""Mart table definitions and dependencies, with lookup of feeds and tables by name."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.columns import conform_to_schema
from martsmith.operators.increments import hash_file_listing
from martsmith.session import concurrently, materialize
from martsmith.sinks.quarantine import write_with_quarantine
from martsmith.sinks.tables import Store
from martsmith.sinks.warehouse import Warehouse
from martsmith.sources.feeds import FEED_SCHEMAS, Feeds
from martsmith.star import (
    bridge,
    campaigns,
    fact,
    lines,
    merchants,
    orders,
    products,
    sales,
    staff,
    users,
)
from martsmith.star.schemas import FACT_TABLE, MART_SCHEMAS

log = logging.getLogger(__name__)

LINES_TABLE = "line_items_clean"


class TableDefinition(NamedTuple):
    """A table's build function and its input feeds and tables, in argument order."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


TABLE_DEFINITIONS = {
    # Cleaned inputs.
    "campaign_records": TableDefinition(campaigns.campaign_records, ("feed_files",)),
    "staff_records": TableDefinition(staff.staff_records, ("feed_files",)),
    "merchants_clean": TableDefinition(merchants.clean_merchants, ("merchant_data",)),
    "orders_clean": TableDefinition(orders.with_parsed_date, ("order_data",)),
    "campaign_use": TableDefinition(
        orders.with_parsed_date, ("campaign_transactions",)
    ),
    "order_merchant_bridge": TableDefinition(bridge.build_bridge, ("order_merchants",)),
    LINES_TABLE: TableDefinition(
        lines.build_lines, (*lines.LINE_ITEM_FEEDS, "product_dimension")
    ),
    # The published star schema.
    "campaign_dimension": TableDefinition(
        campaigns.build_campaigns, ("campaign_records",)
    ),
    "product_dimension": TableDefinition(products.build_products, ("product_list",)),
    "user_dimension": TableDefinition(users.build_users, users.USER_FEEDS),
    "merchant_dimension": TableDefinition(
        merchants.build_merchants, ("merchants_clean", "order_merchants")
    ),
    "staff_dimension": TableDefinition(staff.build_staff, ("staff_records",)),
    "order_dimension": TableDefinition(
        orders.build_orders,
        (LINES_TABLE, "orders_clean", "order_delays", "campaign_use"),
    ),
    FACT_TABLE: TableDefinition(
        fact.build_fact,
        (LINES_TABLE, "order_merchant_bridge", "orders_clean", "campaign_use"),
    ),
    # Base tables for incremental loads, checks and reports.
    "unclaimed_fact": TableDefinition(
        fact.build_unclaimed_fact,
        (LINES_TABLE, "order_merchant_bridge", "campaign_use"),
    ),
    "order_times": TableDefinition(sales.build_order_times, ("orders_clean",)),
    "user_details": TableDefinition(users.user_details, users.USER_FEEDS),
    "first_holders": TableDefinition(users.first_holders, users.USER_FEEDS),
    "users_with_own_ids": TableDefinition(
        users.users_with_own_ids, ("user_dimension", "user_data")
    ),
    "order_headers": TableDefinition(
        sales.build_headers, ("orders_clean", "order_merchants", "campaign_use")
    ),
    "order_lines_wide": TableDefinition(
        sales.build_wide_lines, (LINES_TABLE, "order_headers")
    ),
    "sold_orders": TableDefinition(
        sales.build_sold_orders, (LINES_TABLE, "order_headers")
    ),
    "order_totals": TableDefinition(
        sales.build_order_totals, (LINES_TABLE, "order_headers", "order_delays")
    ),
}

# Maps a table to a wider one with all its rows and columns, which is read instead if stored.
CONTAINED_IN = {"sold_orders": "order_totals", "user_details": "user_dimension"}


def get_lineage(names: Iterable[str]) -> set[str]:
    """Return the given feeds and tables plus all their upstream dependencies."""
    lineage = set(names)
    for table in lineage & TABLE_DEFINITIONS.keys():
        lineage |= get_lineage(TABLE_DEFINITIONS[table].inputs)
    return lineage


def publish(
    table: str,
    df: DataFrame,
    store: Store,
    warehouse: Warehouse | None = None,
    notes: Mapping | None = None,
) -> DataFrame:
    """Overwrite a table in the store, and in the warehouse if given, and return the stored rows.

    Star schema tables are conformed to their declared schema. Rows with a ``reason`` are written
    to the table's quarantine.
    """
    if table in MART_SCHEMAS:
        df = conform_to_schema(df, MART_SCHEMAS[table], table)
    if "reason" in df.columns:
        stored = write_with_quarantine(df, store[table], notes)
    else:
        stored = store[table].replace(df, notes=notes)
    if warehouse:
        warehouse.replace(table, stored)
    return stored


class Mart:
    """Provides the feeds in ``data_dir`` and the tables derived from them, by name.

    Tables stored in ``mart_dir`` are read from there, so reports reuse the output of a refresh.
    Any other table is derived from its inputs, so every job can also run on raw feeds alone.
    """

    def __init__(self, spark: SparkSession, data_dir: str, mart_dir: str | None = None):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self._source = Store(spark, mart_dir, read_only=True) if mart_dir else None
        if self._source and not self._source.tables():
            raise FileNotFoundError(f"no tables are stored in {mart_dir}")
        self._ready: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in (*FEED_SCHEMAS, *TABLE_DEFINITIONS)}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a feed or table, loading it only once even under concurrent access."""
        with self._locks[name]:
            if name not in self._ready:
                self._ready[name] = (
                    self._provide(name)
                    if name in TABLE_DEFINITIONS
                    else self.feeds[name]
                )
            return self._ready[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Load several feeds and tables concurrently."""
        pending = [name for name in names if name not in self._ready]
        concurrently(self.spark, *(partial(self.__getitem__, name) for name in pending))
        return [self[name] for name in names]

    def check_feeds(self, tables: Iterable[str]) -> None:
        """Raise if any feed upstream of ``tables`` is missing its declared columns."""
        self.open(*(get_lineage(tables) & FEED_SCHEMAS.keys()))

    def inputs(self, table: str) -> list[DataFrame]:
        """Return the feeds and tables that ``table`` directly depends on."""
        return self.open(*TABLE_DEFINITIONS[table].inputs)

    def derive(self, table: str) -> DataFrame:
        """Build a table from its inputs, ignoring any stored copy of it."""
        return TABLE_DEFINITIONS[table].build(*self.inputs(table))

    def rebuild(
        self, table: str, store: Store, warehouse: Warehouse | None = None
    ) -> DataFrame:
        """Derive and ``publish`` a table. Tables derived later read the stored copy."""
        self._ready[table] = publish(table, self.derive(table), store, warehouse)
        return self._ready[table]

    def keep_current(self, table: str, store: Store) -> DataFrame:
        """Return the table from ``store``, rebuilding it only if its input files have changed."""
        notes = {
            "made_of": hash_file_listing(self.spark, sorted(self._input_paths(table)))
        }
        if store[table].notes() == notes:
            return store[table].read()
        return publish(table, self.derive(table), store, notes=notes)

    def pin(self, table: str) -> None:
        """Materialize a table for reuse by downstream tables, unless it is already stored."""
        if not self._is_stored(table):
            self._ready[table] = materialize(self[table])

    def _input_paths(self, table: str) -> set[str]:
        paths = set()
        for name in TABLE_DEFINITIONS[table].inputs:
            if name not in TABLE_DEFINITIONS:
                paths.add(self.feeds.path(name))
            elif self._is_stored(name):
                paths.add(str(self._source[name].path))
            else:
                paths |= self._input_paths(name)
        return paths

    def _is_stored(self, table: str) -> bool:
        return self._source is not None and self._source[table].exists()

    def _provide(self, table: str) -> DataFrame:
        source_table = CONTAINED_IN.get(table, table)
        if not self._is_stored(source_table):
            return self.derive(table)
        log.info("%s is read from %s", source_table, self._source.folder)
        return self._source[source_table].read()
