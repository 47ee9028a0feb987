"""Ingestion auditing and schema drift detection for feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.arrays import string_array_literal
from martsmith.operators.duplicates import with_first_occurrence
from martsmith.session import materialize
from martsmith.sinks.tables import Store
from martsmith.sources.deliveries import (
    FEED_FILE_SPECS,
    has_surplus_fields,
    parse_files,
)
from martsmith.sources.feeds import Feeds


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, record counts and the earliest file it duplicates, if any.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digests = {
        "body_digest": F.sha2("body", 256),
        "payload_digest": F.sha2("payload", 256),
    }
    parsed = parse_files(
        files.withColumns(digests), FEED_FILE_SPECS, keep=list(digests)
    )
    record_count = F.coalesce(F.array_size("rows"), F.lit(0))
    rejected_count = F.coalesce(
        F.array_size(F.filter("rows", has_surplus_fields)), F.lit(0)
    )
    file_stats = parsed.select(
        "file_no",
        "feed",
        "file_format",
        "status",
        (record_count - rejected_count).cast("long").alias("accepted_records"),
        rejected_count.cast("long").alias("rejected_records"),
        *digests,
    )
    dedup_keys = ["feed", "file_format", *digests]
    return with_first_occurrence(
        materialize(file_stats), "copy_of", dedup_keys, "file_no"
    ).drop(*digests)


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the missing and unexpected columns of each loaded file, ignoring unnamed columns."""
    expected = F.coalesce(
        *(
            F.when(spec.matches(), string_array_literal(spec.columns))
            for spec in FEED_FILE_SPECS
        )
    )
    actual = F.filter("header", lambda name: name != "")
    schema_diff = F.concat(
        F.array_except(expected, actual), F.array_except(actual, expected)
    )
    drifted_columns = parse_files(files, FEED_FILE_SPECS).select(
        "file_no",
        F.explode(F.when(F.col("status") == "loaded", schema_diff)).alias(
            "column_name"
        ),
        "feed",
        "file_format",
    )
    is_expected = F.array_contains(expected, F.col("column_name"))
    drift_type = F.when(is_expected, "missing").otherwise("unexpected")
    return drifted_columns.select(
        "file_no", "column_name", "feed", drift_type.alias("drift")
    )


def feed_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feed file as loaded, empty, rejected or unsupported, and identify duplicates.

    Writes one row per file, with accepted and rejected record counts, to ``feed_file_audit`` so
    that the outcome can be reported to the source department.
    """
    audit = audit_files(Feeds(spark, data_dir)["feed_files"])
    return Store(spark, output_dir)["feed_file_audit"].replace(audit)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and unexpected columns in feed files relative to the feed's declared schema.

    Ingestion fills missing columns with nulls and drops unknown ones, so a renamed column would
    otherwise go unnoticed. Returns one row per loaded file and drifted column.
    """
    return detect_schema_drift(Feeds(spark, data_dir)["feed_files"])
