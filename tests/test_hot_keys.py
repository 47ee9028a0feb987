"""Tests that a hot key (a third of all rows) is split across tasks on either side of a join.

Spark's size thresholds are scaled down to match the test data, and auto-broadcast is disabled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators import joins, pieces, running
from martsmith.operators.baskets import explode_item_pairs
from martsmith.operators.skew import has_hot_key
from martsmith.plans.identity.shops import find_near_duplicates
from martsmith.session import materialize
from martsmith.star.fact import build_fact, profile_lines
from martsmith.star.lines import build_lines
from tests.support import create_df, settings

NUM_ROWS = 90_000
NUM_KEYS = 30_000

SCALED_DOWN_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

FACT_INPUTS = {
    "lines": ["product_name", "quantity", "product_id", "product_price"],
    "bridge": ["merchant_id", "staff_id"],
    "orders": ["user_id"],
    "campaign_use": ["campaign_id"],
}


@pytest.fixture(autouse=True)
def miniature(spark):
    with settings(spark, SCALED_DOWN_CLUSTER_CONF):
        yield


@pytest.fixture
def table(spark):
    def build_table(columns: Sequence[str], is_hot: bool) -> DataFrame:
        """Build one row per order or, if ``is_hot``, a larger table with order 0 in every third row."""
        row_id = F.col("id")
        order_id = (
            F.when(row_id % 3 == 0, 0).otherwise(row_id % NUM_KEYS)
            if is_hot
            else row_id
        )
        value_cols = [
            F.md5(F.concat(F.lit(name), row_id)).alias(name) for name in columns
        ]
        df = spark.range(0, NUM_ROWS if is_hot else NUM_KEYS, numPartitions=12)
        return df.select(order_id.cast("string").alias("order_id"), *value_cols)

    return build_table


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    row_counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(row_counts.values()) / row_counts.total()


def test_lookup_join_avoids_skew_of_plain_join_with_aggregate(table):
    skewed_df = table(["a"], True)
    lookup_df = table(["b"], False).groupBy("order_id").agg(F.min("b"))
    assert (
        get_max_partition_fraction(skewed_df.join(lookup_df, "order_id", "left"))
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(
            joins.lookup_join(skewed_df, lookup_df, ["order_id"])
        )
        < 0.1
    )


@pytest.mark.parametrize("hot", FACT_INPUTS)
def test_build_fact_splits_hot_key_in_any_input(table, hot):
    lines_df, *other_dfs = (
        table(columns, name == hot) for name, columns in FACT_INPUTS.items()
    )
    deduped_df = (
        lines_df if hot == "lines" else lines_df.repartition("order_id")
    ).distinct()
    assert get_max_partition_fraction(build_fact(lines_df, *other_dfs)) < 0.1
    assert get_max_partition_fraction(build_fact(deduped_df, *other_dfs)) < 0.1


@pytest.mark.parametrize("hot", FACT_INPUTS)
def test_build_fact_splits_hot_key_with_profiled_lines(table, hot):
    lines_df, *other_dfs = (
        table(columns, name == hot) for name, columns in FACT_INPUTS.items()
    )
    assert (
        get_max_partition_fraction(
            build_fact(lines_df, *other_dfs, profile_lines(lines_df))
        )
        < 0.1
    )


@pytest.mark.parametrize("is_hot", [True, False])
def test_build_lines_balances_partitions_with_and_without_skew(spark, table, is_hot):
    source_df = materialize(
        table(["product_id", "quantity", "price"], is_hot).withColumns(
            {"row_no": F.monotonically_increasing_id(), "product_name": F.lit("saw")}
        )
    )
    schema = (
        "PRODUCT_ID string, PRODUCT_NAME string, PRODUCT_TYPE string, PRODUCT_PRICE int"
    )
    lines_df = build_lines(
        source_df, source_df, create_df(spark, schema, [("P", "Saw", "tools", 1)])
    )
    assert has_hot_key([source_df], ["order_id"]) == is_hot
    assert lines_df.count() == source_df.count()
    assert get_max_partition_fraction(lines_df) < 0.1


@pytest.mark.parametrize("is_left_hot", [True, False])
def test_full_outer_join_splits_hot_key_on_either_side(table, is_left_hot):
    left_df = table(["a"], is_left_hot)
    right_df = table(["b"], not is_left_hot)
    assert (
        get_max_partition_fraction(
            joins.full_outer_join(left_df, right_df, ["order_id"])
        )
        < 0.1
    )


def test_occurrence_numbering_splits_hot_key_across_tasks(table, monkeypatch):
    monkeypatch.setattr(pieces, "SMALL_TASK_ROWS", 1000)
    numbered_df = running.with_occurrence_number(
        table(["a"], True), "n", ["order_id"], ["a"]
    )
    assert get_max_partition_fraction(numbered_df) < 0.1
    assert numbered_df.agg(F.max("n")).first()[0] == NUM_ROWS // 3


def test_hot_product_pair_is_split_across_tasks(spark):
    basket_id = F.col("id")
    default_codes = F.array(basket_id % 2000, F.lit(4000))
    codes = F.when(basket_id % 3 == 0, F.lit([5000, 5001])).otherwise(default_codes)
    baskets_df = spark.range(NUM_ROWS).select(
        basket_id.alias("basket"), codes.alias("codes")
    )
    assert get_max_partition_fraction(explode_item_pairs(baskets_df)) < 0.1


def test_same_name_merchant_pairs_are_split_across_tasks(spark):
    merchants = [(f"M{i}", "Corner Shop", "Lima") for i in range(2000)]
    schema = "merchant_id string, name string, city string"
    pairs_df = find_near_duplicates(create_df(spark, schema, merchants))
    assert (
        pairs_df.filter("merchant_id_a < merchant_id_b").distinct().count() == 1_999_000
    )
    assert get_max_partition_fraction(pairs_df.select("distance")) < 0.1
