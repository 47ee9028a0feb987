"""Read delimited files of any size in parallel splits, using each file's own header.

Spark's CSV source assumes one column order for all files and drops extra fields. In multiline mode
it also reads each file in a single task and alters embedded line breaks, so files are read as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.operators.duplicates import keep_first
from martsmith.operators.joins import skew_join, union_by_name
from martsmith.operators.running import with_exclusive_running_sum
from martsmith.session import materialize
from martsmith.sources import delimited

POSITION_COLUMNS = ["_offset", "_place"]


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add ``_file``, the split's ``_offset`` and ``_place`` (consecutive per split) to a scan."""
    return df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_offset": F.col("_metadata.file_block_start"),
            "_place": F.monotonically_increasing_id(),
        }
    )


def raise_unreadable_file(reason: str) -> Column:
    """Return an expression that fails the job with the row's file path and ``reason``."""
    return F.raise_error(F.concat_ws(": ", "_file", F.lit(reason)))


def read_delimited_rows(
    spark: SparkSession,
    path: str,
    separator: str,
    multiline: bool,
    max_record_bytes: int,
) -> DataFrame:
    """Return one row per record with its ``cells``, file ``header`` and position columns."""
    lines = spark.read.text(path, lineSep="\n")
    is_blank = F.col("value").isin("", "\r")
    # Materialize the lines because a second scan might use different split offsets.
    if (
        multiline
        and not lines.filter(delimited.has_odd_quotes(F.col("value"))).isEmpty()
    ):
        indexed_lines = materialize(with_file_positions(lines), compact=True)
        merged = _merge_multiline_records(indexed_lines, separator, max_record_bytes)
        split_window = Window.partitionBy("_file", "_offset").orderBy("_place")
        records = merged.filter(~is_blank).withColumn(
            "_place", F.row_number().over(split_window)
        )
    else:
        records = with_file_positions(lines.filter(~is_blank))
    records = materialize(records, compact=True)

    record = F.regexp_replace("value", r"\r\z", "")
    is_complete = ~record.contains('"') | delimited.is_single_record(record, separator)
    cells = F.when(is_complete, delimited.split_record(record, separator)).otherwise(
        raise_unreadable_file("a quote is never closed")
    )
    headers = keep_first(records, ["_file"], POSITION_COLUMNS).select(
        "_file", F.struct(*POSITION_COLUMNS).alias("_start"), cells.alias("header")
    )
    joined = skew_join(records, materialize(headers), ["_file"])
    return joined.filter(F.struct(*POSITION_COLUMNS) != F.col("_start")).withColumn(
        "cells", cells
    )


def _merge_multiline_records(
    lines: DataFrame, separator: str, max_record_bytes: int
) -> DataFrame:
    """Merge the lines of each multiline record, keeping the position of its first line.

    Lines with an odd number of quotes alternately open and close a multiline record, so a running
    count of them assigns each line to its record. Record size is validated before the lines are
    collected; otherwise two stray quotes could pull all the text between them into one row.
    """
    line = F.col("value")
    has_odd_quotes = delimited.has_odd_quotes(line)
    in_quotes = F.col("_odd") % 2 == 1
    counted = with_exclusive_running_sum(
        lines, "_odd", has_odd_quotes.cast("int"), ["_file"], POSITION_COLUMNS
    )
    counted = materialize(counted, compact=True)
    grouped = counted.filter(has_odd_quotes | in_quotes).groupBy(
        "_file", F.shiftright("_odd", 1)
    )

    has_stray_quote = ~in_quotes & delimited.is_single_record(line, separator)
    error_reason = (
        F.when(F.bool_or(has_stray_quote), "a quote stands inside an unquoted value")
        .when(F.count_if(has_odd_quotes) < 2, "a quote is never closed")
        .when(
            F.sum(F.octet_length(line) + 1) > max_record_bytes,
            "a record of lines is too long",
        )
    )
    if (
        malformed := grouped.agg(error_reason.alias("fault"))
        .dropna(subset="fault")
        .first()
    ):
        raise ValueError(f"{malformed['_file']}: {malformed['fault']}")

    parts = F.sort_array(F.collect_list(F.struct(*POSITION_COLUMNS, line)))
    merged = grouped.agg(parts.alias("parts")).select(
        "_file",
        *(F.col("parts")[0][column].alias(column) for column in POSITION_COLUMNS),
        F.array_join("parts.value", "\n").alias("value"),
    )
    return union_by_name(
        [counted.filter(~has_odd_quotes & ~in_quotes).drop("_odd"), merged]
    )
