"""Table writes are atomic, and only one run is active per output folder."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martsmith.sinks.paths import StoragePath
from martsmith.sinks.tables import Store
from tests.support import assert_rows_equal, create_df, settings, get_data_file_mtimes


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "part string, n int", values)


def with_failing_column(df):
    return df.withColumn(
        "n", F.when(F.col("n") > 0, F.raise_error("disk on fire")).otherwise(0)
    )


def test_failed_write_leaves_table_unchanged(store, rows):
    table = store["t"]
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1)), notes={"load_no": 1})
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="disk on fire"):
            write(
                with_failing_column(rows(("b", 2)).repartition(2)), notes={"load_no": 2}
            )
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.notes() == {"load_no": 1}


def test_direct_parquet_read_returns_only_current_rows(spark, store, rows):
    original_df = store["t"].replace(rows(("a", 1)))
    assert_rows_equal(
        store["t"].replace(original_df.withColumn("n", F.col("n") + 1)), [("a", 2)]
    )
    store["t"].append(rows(("b", 3)))
    assert_rows_equal(spark.read.parquet(f"{store.folder}/t"), [("a", 2), ("b", 3)])
    assert_rows_equal(pq.read_table(f"{store.folder}/t"), [("a", 2), ("b", 3)])
    (previous_version_dir,) = Path(store.folder, "_history", "t").glob("2-*/")
    assert_rows_equal(pq.read_table(previous_version_dir), [("a", 1)])


@pytest.mark.parametrize("finished_renames", [0, 1, 2])
def test_writer_completes_interrupted_replace(spark, store, rows, finished_renames):
    def rename_or_crash(source: StoragePath, target: StoragePath) -> None:
        if next(attempts) == finished_renames:
            raise OSError("power cut")
        original_rename(source, target)

    store["t"].replace(rows(("a", 1)))
    original_rename = StoragePath.rename
    attempts = count()
    with patch.object(StoragePath, "rename", rename_or_crash), pytest.raises(OSError):
        store["t"].replace(rows(("b", 2)), notes={"run": 2})
    with pytest.raises(OSError, match="not finished"):
        Store(spark, store.folder, read_only=True)["t"].read()
    assert_rows_equal(store["t"].read(), [("b", 2)])
    assert store["t"].notes() == {"run": 2}


def test_partitions_keep_their_type_and_can_be_emptied(store, rows):
    table = store["t"]
    table.replace(rows(("01", 1), ("a:b", 2), ("03", 3)), partition_by="part")
    table.replace_partitions(rows(("03", 30)), "part", ["a:b", "03"])
    assert_rows_equal(table.read(), [("01", 1), ("03", 30)])
    assert {file.parent.name for file in get_data_file_mtimes(table)} == {
        "part=01",
        "part=03",
    }
    empty_df = table.replace(rows(), partition_by="part")
    assert empty_df.columns == ["part", "n"] and empty_df.isEmpty()


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_compaction_merges_files_and_preserves_rows_and_metadata(
    store, rows, partition_by
):
    table = store["t"]
    for batch in range(3):
        table.append(rows(("a", batch), ("b", None)), partition_by, {"batch": batch})
    before = table.read().toArrow()
    table.compact()
    assert_rows_equal(table.read(), before)
    assert table.notes() == {"batch": 2}
    assert len(get_data_file_mtimes(table)) == (2 if partition_by else 1)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, store):
    store["usual"].replace(spark.range(3))
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        store["chosen"].replace(spark.range(3))
    assert {file.suffixes[0] for file in get_data_file_mtimes(store["usual"])} == {
        ".zstd"
    }
    assert {file.suffixes[0] for file in get_data_file_mtimes(store["chosen"])} == {
        ".snappy"
    }
