"""Scalability checks on the physical plans of the mart tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.plans.intake.records import parse_order_records
from martsmith.star import lines
from martsmith.star.fact import build_fact
from martsmith.star.mart import LINES_TABLE, TABLE_DEFINITIONS, Mart
from martsmith.star.orders import join_delays
from martsmith.star.schemas import FACT_TABLE
from tests.support import get_physical_plan, settings

NON_SCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


@pytest.fixture(scope="module")
def mart(spark, sample_dir) -> Iterator[Mart]:
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, large_data_conf):
        yield Mart(spark, sample_dir)


def get_scanned_columns(df: DataFrame, feed: str) -> set[str]:
    scans = re.findall(
        rf"{feed}\.parquet.*ReadSchema: struct<(.*)>", get_physical_plan(df)
    )
    return {field.partition(":")[0] for scan in scans for field in scan.split(",")}


@pytest.mark.parametrize("table", TABLE_DEFINITIONS)
def test_plans_avoid_broadcasts_and_non_scalable_operators(mart, table):
    plan = get_physical_plan(mart[table])
    assert [
        node for node in ("Broadcast", *NON_SCALABLE_PLAN_PATTERNS) if node in plan
    ] == []


@pytest.mark.parametrize("table", TABLE_DEFINITIONS)
def test_plans_avoid_python_workers(mart, table):
    assert "Python" not in get_physical_plan(mart[table])


def test_fact_table_scans_prune_unused_columns(mart):
    fact = mart[FACT_TABLE]
    assert get_scanned_columns(fact, "line_item_products") == {
        "row_no",
        "order_id",
        "product_name",
    }
    assert get_scanned_columns(fact, "line_item_prices") == {"row_no", "quantity"}
    assert get_scanned_columns(fact, "order_data") == {"order_id", "user_id"}
    assert get_scanned_columns(fact, "campaign_transactions") == {
        "order_id",
        "campaign_id",
    }


def test_text_parsing_skips_payload_column_and_python_udfs(mart):
    assert "payload" not in get_scanned_columns(mart["staff_dimension"], "feed_files")
    plan = get_physical_plan(parse_order_records(mart["feed_files"]))
    matches = re.findall(r"ArrowEvalPython|(?:body|payload):(?:string|binary)", plan)
    assert matches == ["ArrowEvalPython", "payload:binary", "body:string"]


def test_feed_filter_is_pushed_down_to_scan(mart):
    assert "EqualTo(feed,campaign_data)" in get_physical_plan(
        mart["campaign_dimension"]
    )


def test_line_items_are_shuffled_twice_when_only_catalogue_is_broadcast(
    mart, monkeypatch
):
    def count_line_item_shuffles(node) -> list[int]:
        if node.children().isEmpty():
            return [0] * ("line_item_products" in node.toString())
        children = [node.children().apply(i) for i in range(node.children().size())]
        is_shuffle = node.nodeName() == "Exchange"
        return [
            is_shuffle + count
            for child in children
            for count in count_line_item_shuffles(child)
        ]

    catalogue = lines._numbered_catalogue(mart["product_dimension"])
    monkeypatch.setattr(lines, "_numbered_catalogue", lambda _: F.broadcast(catalogue))
    fact = build_fact(
        mart.derive(LINES_TABLE), *mart.open(*TABLE_DEFINITIONS[FACT_TABLE].inputs[1:])
    )
    plan = fact._jdf.queryExecution().executedPlan().initialPlan()
    assert count_line_item_shuffles(plan) == [2]


def test_deriving_line_items_scans_each_feed_in_three_eager_actions(spark, mart):
    def get_executed_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        java_executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(20)
        )
        executions = map(java_executions.apply, range(java_executions.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_plans = get_executed_plans()
    mart.derive(LINES_TABLE)
    plans = [
        plan
        for execution_id, plan in get_executed_plans().items()
        if execution_id not in previous_plans
    ]
    assert [sum(feed in plan for plan in plans) for feed in lines.LINE_ITEM_FEEDS] == [
        3,
        3,
    ]


def test_orders_and_delays_use_single_full_outer_join(mart):
    plan = get_physical_plan(
        join_delays(mart["orders_clean"].drop("row_no"), mart["order_delays"])
    )
    assert plan.count("FullOuter") == 1
    plan = get_physical_plan(mart["order_dimension"])
    assert plan.count("order_data.parquet") == plan.count("order_delays.parquet") == 1


def test_feed_files_are_parsed_in_parallel(spark, mart):
    partition_ids = (
        parse_order_records(mart["feed_files"])
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids.count() >= min(2, spark.sparkContext.defaultParallelism)
