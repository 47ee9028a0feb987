"""Test helpers for building small feeds and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martsmith.sinks.paths import StoragePath
from martsmith.sinks.tables import Store, Table
from martsmith.sources.feeds import FEED_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, avoiding the Python workers a list would start."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_feed_table(feed: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a feed from partial rows, defaulting non-nullable columns and leaving the rest null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in FEED_SCHEMAS[feed].items()}
    )
    defaults = {"shard": 1, "received_at": datetime(2024, 1, 1), "file_name": "export"}
    records = [
        {"row_no": index * 10, "file_no": index, **defaults, **row}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, schema)


def write_feeds(data_dir: Path, **feeds: Iterable[Mapping]) -> str:
    """Write all feeds to ``data_dir`` as Parquet. Omitted feeds are written as empty tables."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for feed in FEED_SCHEMAS:
        pq.write_table(
            create_feed_table(feed, feeds.get(feed, [])), data_dir / f"{feed}.parquet"
        )
    return str(data_dir)


def read_feed(data_dir: str, feed: str) -> list[dict]:
    """Read a feed's rows, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{feed}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the feeds in ``data_dir``."""
    with duckdb.connect() as conn:
        for feed in FEED_SCHEMAS:
            path = Path(data_dir, f"{feed}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(feed)
        return conn.sql(sql).to_arrow_table()


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, rounding doubles to 12 significant digits."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = (row.values() for row in to_dicts(rows))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_data_file_mtimes(table: Table | Store) -> dict[Path, int]:
    """Map each Parquet file in a table or store to its modification time in nanoseconds."""
    root_dir = Path(table.folder if isinstance(table, Store) else str(table.path))
    return {file: file.stat().st_mtime_ns for file in root_dir.rglob("*.parquet")}


@contextmanager
def crash_at_commit(
    table: str, version: int, committed: bool = False
) -> Iterator[None]:
    """Inject a failure when ``version`` of ``table`` is committed and expect the block to raise.

    The failure occurs just after the commit if ``committed`` is true, otherwise just before it.
    """
    original_create_json = StoragePath.create_json

    def create_or_crash(path: StoragePath, content: dict) -> None:
        should_crash = content.get("write", "").startswith(f"{table}/{version}-")
        if committed or not should_crash:
            original_create_json(path, content)
        if should_crash:
            raise OSError("power cut")

    with patch.object(StoragePath, "create_json", create_or_crash):
        with pytest.raises(Exception, match="power cut"):
            yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
