"""Order-grain tables use no more shuffles than their joins require."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators import skew
from martsmith.session import materialize
from martsmith.sinks.tables import Table
from martsmith.star.bridge import build_bridge
from martsmith.star.mart import LINES_TABLE, Mart
from martsmith.star.schemas import FACT_TABLE
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, spark_conf):
        yield


@pytest.fixture(scope="module")
def mart(spark, awkward_dir) -> Mart:
    mart = Mart(spark, awkward_dir)
    mart.pin(LINES_TABLE)
    return mart


def count_shuffles_per_scan(df: DataFrame, feed: str) -> list[int]:
    """Return the number of shuffles between each scan of the feed and the plan root."""

    def count_exchanges(node) -> list[int]:
        if node.children().isEmpty():
            return [0] * (f"{feed}.parquet" in node.toString())
        children = [node.children().apply(i) for i in range(node.children().size())]
        is_exchange = node.nodeName() == "Exchange"
        return [
            is_exchange + count
            for child in children
            for count in count_exchanges(child)
        ]

    return count_exchanges(df._jdf.queryExecution().executedPlan().initialPlan())


def test_order_dimension_shuffles_orders_and_delays_once(mart):
    orders = mart.derive("order_dimension")
    assert (
        count_shuffles_per_scan(orders, "order_data")
        == count_shuffles_per_scan(orders, "order_delays")
        == [1]
    )


def test_fact_join_reuses_bridge_deduplication_partitioning(mart):
    assert count_shuffles_per_scan(mart.derive(FACT_TABLE), "order_merchants") == [2]


@pytest.mark.parametrize("is_hot", [False, True])
def test_hot_key_detection_avoids_full_bridge_shuffle(spark, monkeypatch, is_hot):
    row_id = F.col("id")
    columns = {
        "export_index": row_id,
        "order_id": (
            F.when(row_id % 3 == 0, 0).otherwise(row_id) if is_hot else row_id
        ).cast("string"),
        "merchant_id": F.lit("MERCHANT1234"),
        "staff_id": F.lit("STAFF1"),
    }
    bridge = build_bridge(materialize(spark.range(300_000).withColumns(columns)))
    plans, original_profile_key = [], skew.profile_key

    def profile_key_spy(df: DataFrame, *args, **kwargs) -> skew.KeyProfile:
        plans.append(get_physical_plan(df))
        return original_profile_key(df, *args, **kwargs)

    monkeypatch.setattr(skew, "profile_key", profile_key_spy)
    assert skew.has_hot_key_among_distinct(bridge, ["order_id"]) == is_hot
    _, before_shuffle = plans[0].split("Exchange")
    assert "xxhash64" in before_shuffle
    assert ("export_index" in before_shuffle.splitlines()[0]) == is_hot
