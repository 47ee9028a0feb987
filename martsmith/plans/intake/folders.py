"""Ingestion of large source files from department directories."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal, NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import parse_time
from martsmith.operators.columns import Schema, conform_to_schema
from martsmith.operators.joins import union_by_name
from martsmith.operators.numbering import number_rows
from martsmith.plans.intake.audit import feed_file_audit
from martsmith.plans.mart.refresh import refresh
from martsmith.session import concurrently, materialize
from martsmith.sinks.paths import StoragePath
from martsmith.sinks.tables import Store
from martsmith.sources.deliveries import CAMPAIGN_FILES, STAFF_FILES
from martsmith.sources.feeds import FEED_SCHEMAS
from martsmith.sources.formats import BINARY_FORMATS
from martsmith.sources.shards import Shard, read_shards, read_shards_in_order

# The feeds that the mart reads as whole files rather than as rows.
WHOLE_FILE_FEEDS = (CAMPAIGN_FILES.feed, STAFF_FILES.feed)


def get_source_file_schema(feed: str) -> Schema:
    """Return the schema of a feed's source files, which excludes ingestion metadata columns."""
    metadata_columns = ("row_no", "shard", "received_at")
    return {
        name: dtype
        for name, dtype in FEED_SCHEMAS[feed].items()
        if name not in metadata_columns
    }


def read_order_folder(spark: SparkSession, shards: Sequence[Shard]) -> DataFrame:
    """Read date-range order shards of mixed formats into one DataFrame with parsed timestamps."""
    orders = read_shards(spark, shards, get_source_file_schema("order_data"))
    return orders.withColumn("transaction_date", parse_time(F.col("transaction_date")))


def read_line_folder(
    spark: SparkSession, product_shards: Sequence[Shard], price_shards: Sequence[Shard]
) -> DataFrame:
    """Read the line item product and price shards and join them by row position."""
    product_schema = get_source_file_schema("line_item_products")
    price_schema = {"price": "double", "quantity": "string"}
    products, prices = concurrently(
        spark,
        lambda: read_shards_in_order(spark, product_shards, product_schema),
        lambda: read_shards_in_order(spark, price_shards, price_schema),
    )
    return (
        products.join(prices, "row_no")
        .drop("shard_no")
        .withColumnRenamed("row_no", "line_no")
    )


class Manifest(NamedTuple):
    """Locations of the departments' source files.

    ``shards`` maps each feed to its ordered shards. ``inbox`` is a directory of individual files,
    laid out as ``<feed>/<name>.<format>``, whose names sort in arrival order.
    """

    shards: Mapping[str, Sequence[Shard]]
    inbox: str | None = None


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a JSON manifest of shards per feed and ``inbox``. Paths may be relative to the file."""

    def resolve_path(location: str) -> str:
        return (
            location
            if urlsplit(location).scheme
            else posixpath.join(posixpath.dirname(path), location)
        )

    config = StoragePath(spark, path).read_json()
    inbox = config.pop("inbox", None)
    shards = {
        feed: [
            Shard(**shard | {"path": resolve_path(shard["path"])})
            for shard in feed_shards
        ]
        for feed, feed_shards in config.items()
    }
    return Manifest(shards, inbox and resolve_path(inbox))


def ingest_feeds(
    spark: SparkSession,
    manifest: Manifest,
    data_dir: str,
    mode: Literal["create", "append", "replace"] = "create",
) -> None:
    """Ingest department files into the feed tables that the jobs read.

    In 'create' mode, the feed must not already exist in ``data_dir``. In 'append' mode, row numbers
    continue from the existing rows.
    """
    sources = manifest.shards
    whole_file_sources = {
        feed: shards for feed, shards in sources.items() if feed in WHOLE_FILE_FEEDS
    }
    typed_feeds = sources.keys() - whole_file_sources.keys()
    if unknown_feeds := typed_feeds - (FEED_SCHEMAS.keys() - {"feed_files"}):
        raise ValueError(f"unknown feeds: {', '.join(sorted(unknown_feeds))}")

    def ingest_feed(feed: str) -> None:
        if feed == "feed_files":
            df = _read_whole_files(spark, whole_file_sources, manifest.inbox)
        else:
            df = read_shards_in_order(
                spark, sources[feed], get_source_file_schema(feed)
            )
        with_metadata = df.withColumns(
            {"received_at": F.localtimestamp(), "shard": F.col("shard_no")}
        )
        df = conform_to_schema(with_metadata, FEED_SCHEMAS[feed])
        table = Store(spark, data_dir)[f"{feed}.parquet"]
        seq_col = df.columns[0]
        if mode == "replace":
            table.replace(df)
        elif mode == "append" and table.path.exists():
            offset = (
                spark.read.parquet(str(table.path)).agg(F.max(seq_col) + 1).first()[0]
                or 0
            )
            df.withColumn(seq_col, F.col(seq_col) + offset).write.parquet(
                str(table.path), mode
            )
        else:
            # Fail on bad records before creating the output directory, which would block a retry.
            materialize(df, compact=True).write.parquet(
                str(table.path), "errorifexists"
            )

    feeds = (
        [*typed_feeds, "feed_files"]
        if whole_file_sources or manifest.inbox
        else typed_feeds
    )
    concurrently(spark, *(partial(ingest_feed, feed) for feed in feeds))


def refresh_from_files(spark: SparkSession, files_dir: str, output_dir: str) -> Store:
    """Go all the way from the files that ``manifest.json`` in ``files_dir`` lists to the mart.

    The feeds are replaced in ``feeds`` and the tables in ``mart`` below ``output_dir``. The mart,
    which is returned, also gets a ``feed_file_audit`` of the rejected files and records.
    """
    data_dir = f"{output_dir}/feeds"
    store = Store(spark, f"{output_dir}/mart")
    ingest_feeds(
        spark, read_manifest(spark, f"{files_dir}/manifest.json"), data_dir, "replace"
    )
    concurrently(
        spark,
        lambda: refresh(store, data_dir),
        lambda: store["feed_file_audit"].replace(feed_file_audit(spark, data_dir)),
    )
    return store


def _read_whole_files(
    spark: SparkSession, sources: Mapping[str, Sequence[Shard]], inbox: str | None
) -> DataFrame:
    """Read shard files and then inbox files, one row per file. Spark skips zero-byte files."""
    locations = [
        (shard.path, F.lit(feed), F.lit(shard.file_format))
        for feed, shards in sources.items()
        for shard in shards
    ]
    if inbox:
        parent_dir = F.split_part("path", F.lit("/"), F.lit(-2))
        extension_pattern = r"\.([^./]*)$"
        locations.append(
            (inbox, parent_dir, F.regexp_extract("path", extension_pattern, 1))
        )
    basename = F.substring_index("path", "/", -1)
    files = union_by_name(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .select(F.lit(shard_no), basename, "path", feed, file_format, "content")
        .toDF("shard_no", "name", "file_name", "feed", "file_format", "content")
        for shard_no, (path, feed, file_format) in enumerate(locations)
    )
    is_binary = F.col("file_format").isin(*BINARY_FORMATS)
    return number_rows(
        files, ["shard_no", "name", "file_name"], "file_no"
    ).rows.withColumns(
        {
            "body": F.when(~is_binary, F.col("content").cast("string")),
            "payload": F.when(is_binary, F.col("content")),
        }
    )
