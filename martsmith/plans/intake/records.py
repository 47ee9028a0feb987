"""Feed file ingestion: write valid records to a table and quarantine rejected ones."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import parse_time
from martsmith.sinks.quarantine import get_accepted_rows, write_with_quarantine
from martsmith.sinks.tables import Store
from martsmith.sources.deliveries import (
    ORDER_FILES,
    STAFF_FILES,
    FeedFileSpec,
    read_records,
)
from martsmith.sources.feeds import Feeds


def parse_order_records(files: DataFrame) -> DataFrame:
    """Return accepted and rejected records from order files of any format, parsing timestamps."""
    records = read_records(files, ORDER_FILES)
    return records.withColumn("transaction_date", parse_time(F.col("transaction_date")))


def order_shard_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV, JSON, HTML, Excel and Parquet order files into one typed table.

    Columns are resolved by name, and each record keeps its source file and position. Records are
    written to ``delivered_orders``; rejected files and records are quarantined with a reason.
    """
    records = parse_order_records(Feeds(spark, data_dir)["feed_files"])
    return get_accepted_rows(
        write_with_quarantine(records, Store(spark, output_dir)["delivered_orders"])
    )


def order_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV order exports as strings, regardless of quoting and column order.

    Short records are padded with nulls, and records with extra fields are quarantined. The entire
    file is quarantined if it has an unterminated quote or no order_id column.
    """
    return _ingest_format(spark, data_dir, output_dir, ORDER_FILES, "csv")


def order_json_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read JSON order exports as text, whether laid out by records or by columns.

    A file that is not valid JSON, has another layout or has no order_id is quarantined whole.
    """
    return _ingest_format(spark, data_dir, output_dir, ORDER_FILES, "json")


def order_workbook_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the first sheet of each Excel order export as strings.

    Raw cell values are read without applying number formats. The entire workbook is quarantined if
    it can't be opened or has no order_id column.
    """
    return _ingest_format(spark, data_dir, output_dir, ORDER_FILES, "xlsx")


def staff_html_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the first table of each HTML staff export as strings.

    Malformed HTML is tolerated. The entire file is quarantined if it has no complete table or no
    staff_id column.
    """
    return _ingest_format(spark, data_dir, output_dir, STAFF_FILES, "html")


def _ingest_format(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: FeedFileSpec,
    file_format: str,
) -> DataFrame:
    spec = replace(spec, formats=(file_format,))
    files = Feeds(spark, data_dir)["feed_files"].filter(spec.matches())
    table = Store(spark, output_dir)[f"{spec.feed}_{file_format}_records"]
    return get_accepted_rows(
        write_with_quarantine(read_records(files, spec).drop("file_format"), table)
    )
