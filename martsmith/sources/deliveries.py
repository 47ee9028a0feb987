"""Extract records from ``feed_files``, where each row holds one whole delivered file.

Each file is parsed independently in a single pass, so the same code supports batch and streaming.
Nothing is dropped silently: an invalid file or record produces a row with a ``reason``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.text import map_or_null
from martsmith.sources.formats import (
    BINARY_FORMATS,
    SEPARATORS,
    PARSE_ERROR_REASONS,
    read_grid,
)
from martsmith.sources.grids import cell


@dataclass(frozen=True)
class FeedFileSpec:
    """A feed's supported file formats and expected columns. The first column is required."""

    feed: str
    formats: tuple[str, ...]
    columns: tuple[str, ...]

    def matches(self) -> Column:
        """Check whether a ``feed_files`` row belongs to this feed and has a supported format."""
        return (F.col("feed") == self.feed) & F.col("file_format").isin(*self.formats)


CAMPAIGN_FILES = FeedFileSpec(
    "campaign_data",
    ("tsv",),
    ("campaign_id", "campaign_name", "campaign_description", "discount"),
)
STAFF_FILES = FeedFileSpec(
    "staff_data",
    ("html",),
    (
        "staff_id",
        "name",
        "job_level",
        "street",
        "state",
        "city",
        "country",
        "contact_number",
        "creation_date",
    ),
)
ORDER_FILES = FeedFileSpec(
    "order_data",
    ("csv", "json", "html", "xlsx", "parquet"),
    ("order_id", "user_id", "estimated arrival", "transaction_date"),
)
FEED_FILE_SPECS = (CAMPAIGN_FILES, STAFF_FILES, ORDER_FILES)


def column_name(name: str) -> str:
    """Convert a header name to a table column name by replacing spaces with underscores."""
    return name.replace(" ", "_")


def parse_files(
    files_df: DataFrame, specs: Sequence[FeedFileSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each file into one row with its ``status``, ``reason``, ``header`` and ``rows``.

    The status is 'unsupported', 'empty', 'rejected' or 'loaded'. Loaded files have rows and a null
    reason; all other files have a reason and null rows.
    """
    file_format = F.col("file_format")
    formats = list(dict.fromkeys(name for spec in specs for name in spec.formats))
    binary_formats = [name for name in formats if name in BINARY_FORMATS]
    text_formats = [name for name in formats if name not in BINARY_FORMATS]
    # Only binary files need Python UDFs. Parse text separately so it doesn't wait on UDF batches.
    is_binary = file_format.isin(binary_formats).eqNullSafe(True)
    parsed_df = _parse(files_df.filter(~is_binary), "body", text_formats, specs, keep)
    if binary_formats:
        parsed_df = _parse(
            files_df.filter(is_binary), "payload", binary_formats, specs, keep
        ).union(parsed_df)

    is_unsupported = F.col("required").isNull()
    is_empty = F.col("is_empty")
    is_loaded = F.coalesce(
        F.array_contains("grid.header", F.col("required")), F.lit(False)
    )
    status = F.when(is_unsupported, "unsupported").when(is_empty, "empty")
    reason = (
        F.when(is_unsupported, "unsupported format")
        .when(is_empty, "empty file")
        .when(F.col("grid").isNull(), map_or_null(file_format, PARSE_ERROR_REASONS))
        .when(~is_loaded, F.concat(F.lit("no column "), "required"))
    )
    return parsed_df.select(
        "file_no",
        "feed",
        "file_format",
        *keep,
        status.when(is_loaded, "loaded").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.col("grid.header").alias("header"),
        F.when(is_loaded, F.col("grid.rows")).alias("rows"),
    )


def _parse(
    files_df: DataFrame,
    content_col: str,
    formats: Sequence[str],
    specs: Sequence[FeedFileSpec],
    keep: Sequence[str],
) -> DataFrame:
    """Parse ``content_col`` into a ``grid`` for files in ``formats`` that match a feed spec."""
    required_col = F.coalesce(
        *(F.when(spec.matches(), spec.columns[0]) for spec in specs)
    )
    expected_columns = [column for spec in specs for column in spec.columns]
    grids = []
    for name in formats:
        is_match = (F.col("file_format") == name) & required_col.isNotNull()
        grids.append(
            F.when(
                is_match,
                read_grid(name, F.when(is_match, F.col(content_col)), expected_columns),
            )
        )
    return _repartition_for_parsing(
        files_df, needs_python=content_col == "payload"
    ).select(
        "file_no",
        "feed",
        "file_format",
        *keep,
        required_col.alias("required"),
        (F.coalesce(F.octet_length(content_col), F.lit(0)) == 0).alias("is_empty"),
        F.coalesce(*grids, F.lit(None)).alias("grid"),
    )


def _repartition_for_parsing(files_df: DataFrame, needs_python: bool) -> DataFrame:
    """Repartition if the scan would leave cores idle, as parsing costs far more than the shuffle.

    Python workers take seconds to start, so for UDFs Spark picks the partition count by data size.
    """
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    if len(files_df.inputFiles()) >= cores:
        return files_df
    return (
        files_df.repartition("file_no")
        if needs_python
        else files_df.repartition(cores, "file_no")
    )


def has_surplus_fields(cells: Column) -> Column:
    """Check whether a parsed delimited record has more fields than its header, making it ambiguous."""
    is_delimited = F.col("file_format").isin(*SEPARATORS)
    return is_delimited & (F.array_size(cells) > F.array_size("header"))


def read_records(files_df: DataFrame, spec: FeedFileSpec) -> DataFrame:
    """Return one row of strings per record in a feed's files, plus one per file that failed to load.

    ``reason`` is null for accepted records. A rejected record retains its ``raw_fields``.
    """
    parsed_df = parse_files(files_df.filter(F.col("feed") == spec.feed), [spec])
    records_df = parsed_df.select(
        "file_no",
        "file_format",
        "reason",
        "header",
        F.posexplode_outer("rows").alias("record_no", "cells"),
    ).filter(F.col("record_no").isNotNull() | F.col("reason").isNotNull())

    header, cells = F.col("header"), F.col("cells")
    is_rejected = has_surplus_fields(cells)
    reason = F.when(is_rejected, "more fields than the header").otherwise(
        F.col("reason")
    )
    return records_df.select(
        "file_no",
        F.col("record_no").cast("long"),
        "file_format",
        *(cell(header, cells, name).alias(column_name(name)) for name in spec.columns),
        reason.alias("reason"),
        F.when(is_rejected, cells).alias("raw_fields"),
    )
