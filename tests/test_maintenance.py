"""Tests for the persisted output and rerun behavior of table maintenance jobs."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martsmith.plans.maintenance import (
    fact_loads,
    order_corrections,
    restatement,
    versions,
)
from martsmith.plans.maintenance.maintenance_sql import FACT_INCREMENTAL_LOAD_SQL
from martsmith.plans.mart.orders import order_dimension
from martsmith.plans.mart.orders_sql import ORDER_DIMENSION_SQL, TRANSACTION_FACT_SQL
from martsmith.plans.mart.refresh_sql import MART_TABLES
from martsmith.session import materialize
from martsmith.sinks.quarantine import get_quarantined_rows
from martsmith.sources.feeds import FEED_SCHEMAS
from martsmith.star.mart import Mart
from tests.awkward import generate_edge_case_feeds
from tests.plain_intake import delivered_orders, try_parse_timestamp
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    crash_at_commit,
    read_feed,
    run_sql,
    get_data_file_mtimes,
    write_feeds,
)


def get_expected_merge_results(data_dir: str) -> tuple[dict, dict, dict]:
    """Return the pre-merge orders, post-merge orders and merge actions, keyed by order ID."""
    before = {
        row["order_id"]: (
            row["user_id"],
            row["estimated_arrival"],
            try_parse_timestamp(row["transaction_date"]),
        )
        for row in read_feed(data_dir, "order_data")
        if row["order_id"] is not None
    }
    changes = {
        row[3]: row[4:] for row in delivered_orders(data_dir) if row[3] is not None
    }
    actions = dict.fromkeys(before, "kept")
    for order_id, values in changes.items():
        if order_id in before:
            actions[order_id] = "unchanged" if before[order_id] == values else "updated"
        else:
            actions[order_id] = "inserted"
    return before, before | changes, actions


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_upsert_is_idempotent(spark, data_dir, store):
    _, after, actions = get_expected_merge_results(data_dir)
    merged_df = order_corrections.order_upsert(spark, data_dir, store.folder)
    assert_rows_equal(
        merged_df,
        [(order_id, *values, actions[order_id]) for order_id, values in after.items()],
    )
    null_id_rows = [
        row for row in read_feed(data_dir, "order_data") if row["order_id"] is None
    ]
    assert_rows_equal(
        store["orders_without_id"].read(), [row.values() for row in null_id_rows]
    )

    mtimes = get_data_file_mtimes(store)
    rerun_df = order_corrections.order_upsert(spark, data_dir, store.folder)
    assert get_data_file_mtimes(store) == mtimes
    assert rerun_df.filter("merge_action IN ('inserted', 'updated')").isEmpty()
    assert_rows_equal(
        store["current_orders"].read().drop("order_month"),
        merged_df.drop("merge_action"),
    )


def test_only_affected_month_partitions_are_rewritten(spark, data_dir, store):
    def get_month(values: tuple) -> str:
        return values[2].isoformat()[:7] if values[2] else "unknown"

    before, after, actions = get_expected_merge_results(data_dir)
    changed_ids = [
        order_id
        for order_id, action in actions.items()
        if action in ("inserted", "updated")
    ]
    affected_months = {
        get_month(orders[order_id])
        for order_id in changed_ids
        for orders in (before, after)
        if order_id in orders
    }
    old_counts = Counter(map(get_month, before.values()))
    new_counts = Counter(map(get_month, after.values()))

    report_df = order_corrections.order_month_rewrite(spark, data_dir, store.folder)
    assert_rows_equal(
        report_df,
        [
            (month, old_counts[month], new_counts[month], month in affected_months)
            for month in old_counts | new_counts
        ],
    )
    table = store["orders_by_month"]
    assert_rows_equal(
        table.read(),
        [(order_id, *values, get_month(values)) for order_id, values in after.items()],
    )
    replaced_partitions = {
        path.name for path in Path(store.folder).glob("_history/orders_by_month/*/*=*")
    }
    assert replaced_partitions == {
        f"order_month={month}" for month in old_counts.keys() & affected_months
    }


def test_month_partition_is_empty_after_its_only_order_moves(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path,
        order_data=[{"order_id": "a", "transaction_date": "2022-01-31"}],
        feed_files=[
            {
                "feed": "order_data",
                "file_format": "csv",
                "body": "order_id,transaction_date\na,2022-02-01",
            }
        ],
    )
    report_df = order_corrections.order_month_rewrite(spark, feeds_dir)
    assert_rows_equal(report_df, [("2022-01", 1, 0, True), ("2022-02", 0, 1, True)])


def test_interrupted_load_resumes_without_duplicates(spark, awkward_dir, store):
    with crash_at_commit("fact_by_month", 2):
        fact_loads.fact_incremental_load(spark, awkward_dir, store.folder)
    assert store["fact_by_month"].notes() == {"load_no": 1, "newest_row": 2**62}
    resumed_df = fact_loads.fact_incremental_load(spark, awkward_dir, store.folder)
    assert_matches_sql(resumed_df, FACT_INCREMENTAL_LOAD_SQL, awkward_dir)


def test_placeholders_cover_every_fact_key_once(spark, awkward_dir, store):
    missing_keys_df = fact_loads.inferred_dimension_members(
        spark, awkward_dir, store.folder
    )
    for dimension in fact_loads.INFERRED_MEMBER_DIMENSIONS:
        fact_loads.insert_placeholders(store, dimension, missing_keys_df)
        key, dimension_sql = MART_TABLES[dimension]
        expected_sql = f"""
            FROM ({dimension_sql}) UNION ALL BY NAME
            (SELECT {key} FROM ({TRANSACTION_FACT_SQL}) WHERE {key} IS NOT NULL
             EXCEPT SELECT {key} FROM ({dimension_sql}))"""
        assert_matches_sql(store[dimension].read(), expected_sql, awkward_dir)


def test_applying_changes_produces_new_order_dimension(spark, awkward_dir, store):
    versions.order_dimension_changes(spark, awkward_dir, store.folder)
    assert_matches_sql(
        store["order_dimension"].read(), ORDER_DIMENSION_SQL, awkward_dir
    )


def test_merchant_records_without_id_or_date_are_quarantined(spark, store, tmp_path):
    records = [
        {"creation_date": "2020-01-01"},
        {"merchant_id": "M", "creation_date": "soon"},
    ]
    history_df = versions.merchant_history(
        spark, write_feeds(tmp_path, merchant_data=records), store.folder
    )
    assert history_df.isEmpty()
    reasons_df = get_quarantined_rows(store["merchant_records"].read()).select("reason")
    assert_rows_equal(reasons_df, [("no id",), ("no date",)])


@pytest.fixture
def earlier_dir(tmp_path) -> str:
    """Write a snapshot of the edge-case feeds without the later half of the orders and files."""
    feeds = generate_edge_case_feeds()
    feeds["order_data"] = sorted(feeds["order_data"], key=lambda row: row["row_no"])[
        :55
    ]
    feeds["feed_files"] = feeds["feed_files"][:15]
    return write_feeds(tmp_path / "earlier", **feeds)


def test_incremental_load_appends_new_orders(spark, earlier_dir, awkward_dir, store):
    for data_dir in (earlier_dir, awkward_dir, awkward_dir):
        fact_df = fact_loads.fact_incremental_load(spark, data_dir, store.folder)
    assert store["fact_by_month"].notes()["load_no"] == 4
    assert_matches_sql(
        fact_df.drop("order_month", "load_no"), TRANSACTION_FACT_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (order_corrections.order_upsert, "current_orders"),
        (order_corrections.order_month_rewrite, "orders_by_month"),
    ],
)
def test_incremental_merge_reads_only_new_files(
    spark, earlier_dir, tmp_path, store, job, table
):
    job(spark, earlier_dir, store.folder)
    initial_files = get_data_file_mtimes(store["order_changes"])
    later_dir = write_feeds(
        tmp_path / "later",
        order_data=read_feed(earlier_dir, "order_data"),
        feed_files=generate_edge_case_feeds()["feed_files"],
    )
    job(spark, later_dir, store.folder)
    new_files = (
        get_data_file_mtimes(store["order_changes"]).keys() - initial_files.keys()
    )
    assert (
        spark.read.parquet(*map(str, new_files)).agg(F.min("file_no")).first()[0] == 15
    )
    assert any("quarantined" in str(file) and file.exists() for file in initial_files)
    expected = [
        (order_id, *values)
        for order_id, values in get_expected_merge_results(later_dir)[1].items()
    ]
    assert_rows_equal(store[table].read().drop("order_month"), expected)


def test_replaying_merged_changes_is_a_noop(spark, awkward_dir, store):
    order_corrections.order_upsert(spark, awkward_dir, store.folder)
    mtimes = get_data_file_mtimes(store["current_orders"])
    changes = order_corrections.pending_changes(store, store["unused"])
    replay_result = order_corrections.merge_orders(store["current_orders"], changes)
    assert_rows_equal(
        replay_result.actions.select("merge_action").distinct(), [("unchanged",)]
    )
    assert get_data_file_mtimes(store["current_orders"]) == mtimes


def test_lines_are_not_rebuilt_when_only_orders_are_added(
    spark, earlier_dir, awkward_dir, store
):
    fact_loads.fact_incremental_load(spark, earlier_dir, store.folder)
    mtimes = get_data_file_mtimes(store)
    fact_loads.fact_incremental_load(spark, earlier_dir, store.folder)
    assert get_data_file_mtimes(store) == mtimes

    joined_lines_mtimes = get_data_file_mtimes(store["unclaimed_fact"])
    shutil.copy(f"{awkward_dir}/order_data.parquet", earlier_dir)
    fact_df = fact_loads.fact_incremental_load(spark, earlier_dir, store.folder)
    assert get_data_file_mtimes(store["unclaimed_fact"]) == joined_lines_mtimes
    assert_matches_sql(
        fact_df.drop("order_month", "load_no"), TRANSACTION_FACT_SQL, awkward_dir
    )

    Mart(spark, earlier_dir).keep_current("order_times", store)
    write_feeds(Path(earlier_dir))
    assert Mart(spark, earlier_dir).keep_current("order_times", store).isEmpty()


def test_restatement_matches_full_rebuild_from_corrected_orders(
    spark, data_dir, store, tmp_path
):
    feeds = {feed: read_feed(data_dir, feed) for feed in FEED_SCHEMAS}
    columns = ["order_id", *order_corrections.ORDER_VALUE_COLUMNS]
    changes = {
        order_id: dict(
            zip(
                columns,
                [order_id, user_id, arrival, timestamp and timestamp.isoformat()],
            )
        )
        for *_, order_id, user_id, arrival, timestamp in delivered_orders(data_dir)
        if order_id is not None
    }
    unaffected_rows = [
        row for row in feeds["order_data"] if row["order_id"] not in changes
    ]
    feeds["order_data"] = [*unaffected_rows, *changes.values()]
    corrected_dir = write_feeds(tmp_path / "feeds", **feeds)

    expected = []
    for table in restatement.RESTATED_TABLES:
        old_rows, new_rows = (
            to_multiset(run_sql(MART_TABLES[table][1], path))
            for path in (data_dir, corrected_dir)
        )
        multisets = old_rows - new_rows, new_rows - old_rows, new_rows
        counts = [Counter(row[0] for row in rows.elements()) for rows in multisets]
        expected += [
            (table, order_id, *(counter[order_id] for counter in counts))
            for order_id in counts[0] | counts[1]
        ]
    assert expected
    assert_rows_equal(
        restatement.mart_order_restatement(spark, data_dir, store.folder), expected
    )
    for table in restatement.RESTATED_TABLES:
        assert_matches_sql(store[table].read(), MART_TABLES[table][1], corrected_dir)

    mtimes = get_data_file_mtimes(store)
    assert restatement.mart_order_restatement(spark, data_dir, store.folder).isEmpty()
    assert get_data_file_mtimes(store) == mtimes


def test_changes_are_computed_against_stored_version(
    spark, awkward_dir, tmp_path, store
):
    other_dir = write_feeds(tmp_path / "other", **generate_edge_case_feeds(seed=1))
    old_df = materialize(order_dimension(spark, other_dir, store.folder))
    changes_df = versions.order_dimension_changes(spark, awkward_dir, store.folder)
    new_df = store["order_dimension"].read()
    assert_matches_sql(new_df, ORDER_DIMENSION_SQL, awkward_dir)
    assert_rows_equal(
        changes_df.drop("change_kind"),
        old_df.subtract(new_df).union(new_df.subtract(old_df)),
    )
