"""Read one logical table from a list of shards in mixed formats.

A shard is a file, or a directory of files ordered by name. Columns are resolved by name, with
spaces in header names matching underscores. Missing columns are null and extra ones are dropped.
These files are the system of record, so the job fails if one is unreadable, lacks the table's key
column, or has a record with more fields than its header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martsmith.operators.columns import MissingColumnsError, Schema
from martsmith.operators.joins import union_by_name
from martsmith.operators.running import with_exclusive_running_sum
from martsmith.session import concurrently, materialize
from martsmith.sources import splits
from martsmith.sources.formats import (
    BINARY_FORMATS,
    SEPARATORS,
    PARSE_ERROR_REASONS,
    read_grid,
)
from martsmith.sources.grids import cell

# The schema column name that maps to an export's unnamed leading index column.
EXPORT_INDEX = "export_index"

FORMATS = ("csv", "tsv", "jsonl", "parquet", "json", "html", "xlsx")


@dataclass(frozen=True)
class Shard:
    """A shard's path and file format, which must be one of ``FORMATS``.

    Delimited, JSON Lines and Parquet files are split across tasks. Each JSON, HTML or XLSX file is
    read by one task, so deliver large datasets as multiple files. File size never affects the
    parsed rows. Text files may be gzipped (``*.gz``), in which case each is also read by one task.

    Disable ``multiline`` for delimited files with no line breaks in values: this saves a scan and
    allows unbalanced quotes in values. When enabled, a multiline record larger than
    ``max_record_bytes`` is assumed to be caused by two stray quotes and fails the job.
    """

    path: str
    file_format: str
    multiline: bool = True
    max_record_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(f"{self.path}: unknown file format {self.file_format!r}")


class _Scan(NamedTuple):
    """A shard's rows and a function that resolves a header name to a column expression.

    Each row has the ``_file`` and ``_offset`` of its input split, and a ``_place`` index that is
    consecutive within that split. ``is_repeatable`` is true if rescanning produces the same
    indexes and needs no parsing to compute them.
    """

    rows: DataFrame
    value: Callable[[str], Column]
    is_repeatable: bool


def read_shards(
    spark: SparkSession, shards: Sequence[Shard], schema: Schema
) -> DataFrame:
    """Read and union all shards, returning a 1-based ``shard_no`` followed by the schema's columns."""
    return _read_all(spark, shards, schema).select("shard_no", *schema)


def read_shards_in_order(
    spark: SparkSession, shards: Sequence[Shard], schema: Schema
) -> DataFrame:
    """Like ``read_shards``, but add a 0-based ``row_no`` ordered by shard, file and row position.

    Numbering needs no shuffle: each split's start is the running sum of the preceding split sizes.
    Parquet shards are not materialized, so their files must exist until the result is consumed.
    """
    split_keys = ["shard_no", "_file", "_offset"]
    df = _read_all(spark, shards, schema, repeatable=True)
    counts_df = df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.min("_place").alias("_first")
    )
    sizes_df = materialize(counts_df.withColumn("_table", F.lit(0)))
    starts_df = materialize(
        with_exclusive_running_sum(
            sizes_df, "_start", F.col("size"), ["_table"], split_keys
        )
    )
    row_no = F.col("_start") + F.col("_place") - F.col("_first")
    return df.join(starts_df, split_keys).select(
        row_no.alias("row_no"), "shard_no", *schema
    )


def _read_all(
    spark: SparkSession,
    shards: Sequence[Shard],
    schema: Schema,
    repeatable: bool = False,
) -> DataFrame:
    header_aliases = {column: _get_header_aliases(column) for column in schema}
    header_names = [name for aliases in header_aliases.values() for name in aliases]
    key = "order_id" if "order_id" in schema else next(iter(schema))

    def read_shard(shard_no: int, shard: Shard) -> DataFrame:
        df, get_column, is_repeatable = _scan(spark, shard, header_names, key)
        typed_columns = [
            F.coalesce(*map(get_column, header_aliases[column]))
            .cast(dtype)
            .alias(column)
            for column, dtype in schema.items()
        ]
        df = df.select(
            F.lit(shard_no).alias("shard_no"),
            "_file",
            "_offset",
            "_place",
            *typed_columns,
        )
        return materialize(df, compact=True) if repeatable and not is_repeatable else df

    return union_by_name(
        concurrently(
            spark, *(partial(read_shard, *args) for args in enumerate(shards, 1))
        )
    )


def _get_header_aliases(column: str) -> list[str]:
    alias = "" if column == EXPORT_INDEX else column.replace("_", " ")
    return list(dict.fromkeys([column, alias]))


def _scan(
    spark: SparkSession, shard: Shard, header_names: Sequence[str], key: str
) -> _Scan:
    path = shard.path
    file_format = shard.file_format
    lines_df = spark.read.text(shard.path)
    if not lines_df.inputFiles():
        return _make_column_scan(splits.with_file_positions(lines_df))
    if file_format == "parquet":
        df = spark.read.parquet(path, mergeSchema=True)
        if set(_get_header_aliases(key)).isdisjoint(df.columns):
            raise MissingColumnsError(f"{path}: no column {key}")
        file_path = F.col("_metadata.file_path")
        row_index = F.col("_metadata.row_index")
        indexed_df = df.withColumns(
            {"_file": file_path, "_offset": F.lit(0), "_place": row_index}
        )
        return _make_column_scan(indexed_df, is_repeatable=True)
    if file_format == "jsonl":
        has_key = F.bool_or(
            F.col("value").rlike(rf'"({"|".join(_get_header_aliases(key))})"\s*:')
        )
        files_df = lines_df.groupBy("_metadata.file_path").agg(has_key.alias("has_key"))
        if file_without_key := files_df.filter("NOT has_key").first():
            raise MissingColumnsError(f"{file_without_key.file_path}: no column {key}")
        df = spark.read.json(path, _text_schema(header_names), mode="FAILFAST")
        return _make_column_scan(splits.with_file_positions(df))
    if file_format not in SEPARATORS:
        return _make_header_scan(_read_documents(spark, shard, header_names), key)

    options = SEPARATORS[file_format], shard.multiline, shard.max_record_bytes
    return _make_header_scan(
        splits.read_delimited_rows(spark, path, *options), key, is_delimited=True
    )


def _make_column_scan(df: DataFrame, is_repeatable: bool = False) -> _Scan:
    available_columns = set(df.columns)

    def get_column(name: str) -> Column:
        return F.col(f"`{name}`") if name in available_columns else F.lit(None)

    return _Scan(df, get_column, is_repeatable)


def _make_header_scan(df: DataFrame, key: str, is_delimited: bool = False) -> _Scan:
    header, cells = F.col("header"), F.col("cells")
    has_key = F.arrays_overlap(header, F.lit(_get_header_aliases(key))).eqNullSafe(True)
    has_surplus_fields = F.lit(is_delimited) & (F.size(cells) > F.size(header))
    validated_cells = (
        F.when(~has_key, splits.raise_unreadable_file(f"no column {key}"))
        .when(
            has_surplus_fields,
            splits.raise_unreadable_file("a record has more fields than the header"),
        )
        .otherwise(cells)
    )
    return _Scan(
        df.withColumn("cells", validated_cells),
        partial(cell, header, cells),
        is_delimited,
    )


def _text_schema(header_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in header_names])


def _read_documents(
    spark: SparkSession, shard: Shard, header_names: Sequence[str]
) -> DataFrame:
    """Parse each file in a single task, using the same parsers as for delivered files."""
    files_df = (
        spark.read.format("binaryFile")
        .load(shard.path)
        .withColumnRenamed("path", "_file")
    )
    is_binary = shard.file_format in BINARY_FORMATS
    if not is_binary and any(name.endswith(".gz") for name in files_df.inputFiles()):
        # Skip files that are empty after decompression, just as Spark skips zero-byte files.
        text_df = spark.read.text(shard.path, wholetext=True).filter(
            F.col("value") != ""
        )
        files_df = text_df.select("_metadata.file_path", "value").toDF(
            "_file", "content"
        )
    content = F.col("content").cast("binary" if is_binary else "string")
    grid = F.coalesce(
        read_grid(shard.file_format, content, header_names),
        splits.raise_unreadable_file(PARSE_ERROR_REASONS[shard.file_format]),
    )
    return (
        files_df.select("_file", grid.alias("grid"))
        .select("_file", F.lit(0).alias("_offset"), "grid.*")
        .select(
            "_file",
            "_offset",
            "header",
            F.posexplode_outer("rows").alias("_place", "cells"),
        )
        .filter(F.col("_place").isNotNull())
    )
