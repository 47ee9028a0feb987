"""Tests for materializing to the shared checkpoint directory and preserving session config."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from martsmith.session import (
    enable_skew_join_optimization,
    materialize,
    materialized,
    get_checkpoint_dir,
)
from martsmith.sinks.paths import StoragePath
from tests.support import assert_rows_equal, settings


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert_rows_equal(df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [StoragePath(spark, file) for file in df.inputFiles()]
        assert_rows_equal(df, [(0,), (1,), (2,)])
    assert files and not any(file.exists() for file in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_skew_join_optimization_preserves_user_config(spark):
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {conf_key: "9"}):
        enable_skew_join_optimization(spark)
        assert spark.conf.get(conf_key) == "9"
