"""Tests that key set filtering is exact and avoids shuffling rows with non-matching keys."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from martsmith.operators import key_sets
from martsmith.operators.key_sets import KeySet
from martsmith.plans.maintenance import restatement
from martsmith.plans.maintenance.restatement import (
    RESTATED_TABLES,
    mart_order_restatement,
)
from martsmith.sinks.tables import Table
from tests.support import (
    assert_rows_equal,
    crash_at_commit,
    create_df,
    get_physical_plan,
    settings,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("slots", [1, 8, key_sets.SLOTS])
def test_filtering_is_exact_despite_hash_collisions(spark, monkeypatch, slots):
    monkeypatch.setattr(key_sets, "SLOTS", slots)
    target_keys = {f"o{n}" for n in range(0, 1500, 3)}
    rows = [(f"o{n % 1000}", n % 2) for n in range(2500)] + [(None, 0)] * 2
    df = create_df(spark, "ORDER_ID string, n int", rows)
    key_set = KeySet(
        create_df(spark, "order_id string", zip([*target_keys, None])), ["order_id"]
    )
    assert_rows_equal(
        key_set.rows_inside(df), [row for row in rows if row[0] in target_keys]
    )
    assert_rows_equal(
        key_set.rows_outside(df), [row for row in rows if row[0] not in target_keys]
    )


def test_unmatched_rows_stay_in_original_partitions(spark):
    df = spark.range(0, 20_000, numPartitions=5).withColumn(
        "home", F.spark_partition_id()
    )
    unmatched_df = KeySet(spark.range(0, 20_000, 10), ["id"]).rows_outside(df)
    rows = unmatched_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 18_000 and sum(row.task != row.home for row in rows) < 20


def test_restatement_copies_unaffected_orders_without_shuffle(
    spark, awkward_dir, monkeypatch
):
    plans, original_replace = {}, Table.replace

    def capture_plan_and_replace(table: Table, df, *args, **kwargs):
        plans[str(table.path).rpartition("/")[2]] = get_physical_plan(df)
        return original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", capture_plan_and_replace)
    assert not mart_order_restatement(spark, awkward_dir).isEmpty()
    assert all(
        re.search("BroadcastHashJoin.*LeftAnti", plans[name])
        for name in RESTATED_TABLES
    )


def test_split_outputs_are_read_without_extra_shuffle(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "SLOTS", 8)
    matched_df, unmatched_df = KeySet(spark.range(0, 900, 3), ["id"]).split(
        spark.range(600)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        matched_df
    ) + get_physical_plan(unmatched_df)
    assert_rows_equal(matched_df, zip(range(0, 600, 3)))
    assert_rows_equal(unmatched_df, [(n,) for n in range(600) if n % 3])


def test_pending_changes_are_reused_unless_a_table_lags(
    spark, awkward_dir, store, monkeypatch
):
    pending_changes_spy = Mock(wraps=restatement.pending_changes)
    monkeypatch.setattr(restatement, "pending_changes", pending_changes_spy)
    with crash_at_commit("order_dimension", version=2):
        mart_order_restatement(spark, awkward_dir, store.folder)
    assert pending_changes_spy.call_count == 1
    resumed_df = mart_order_restatement(spark, awkward_dir, store.folder)
    assert pending_changes_spy.call_count == 3
    assert_rows_equal(
        resumed_df.select("table_name").distinct(), [("order_dimension",)]
    )
