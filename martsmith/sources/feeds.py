"""Read the raw feeds and conform them to their declared schemas.

``row_no`` is a row's position in its feed. It may have gaps and is the only authoritative ordering.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.columns import Schema, conform_to_schema
from martsmith.session import concurrently, enable_skew_join_optimization

FEED_SCHEMAS: dict[str, Schema] = {
    "product_list": {
        "row_no": "bigint",
        "product_id": "string",
        "product_name": "string",
        "product_type": "string",
        "price": "double",
    },
    "user_data": {
        "row_no": "bigint",
        "user_id": "string",
        "creation_date": "string",
        "name": "string",
        "street": "string",
        "state": "string",
        "city": "string",
        "country": "string",
        "birthdate": "string",
        "gender": "string",
        "device_address": "string",
        "user_type": "string",
    },
    "user_credit_card": {
        "row_no": "bigint",
        "user_id": "string",
        "name": "string",
        "credit_card_number": "bigint",
        "issuing_bank": "string",
    },
    "user_job": {
        "row_no": "bigint",
        "user_id": "string",
        "name": "string",
        "job_title": "string",
        "job_level": "string",
    },
    "merchant_data": {
        "row_no": "bigint",
        "merchant_id": "string",
        "creation_date": "string",
        "name": "string",
        "street": "string",
        "state": "string",
        "city": "string",
        "country": "string",
        "contact_number": "string",
    },
    "order_data": {
        "row_no": "bigint",
        "order_id": "string",
        "user_id": "string",
        "estimated_arrival": "string",
        "transaction_date": "string",
        "received_at": "timestamp_ntz",
    },
    "line_item_products": {
        "row_no": "bigint",
        "order_id": "string",
        "product_name": "string",
        "product_id": "string",
    },
    "line_item_prices": {
        "row_no": "bigint",
        "order_id": "string",
        "price": "double",
        "quantity": "string",
    },
    "order_merchants": {
        "row_no": "bigint",
        "shard": "int",
        "export_index": "bigint",
        "order_id": "string",
        "merchant_id": "string",
        "staff_id": "string",
    },
    "order_delays": {
        "row_no": "bigint",
        "order_id": "string",
        "delay_in_days": "int",
    },
    "campaign_transactions": {
        "row_no": "bigint",
        "transaction_date": "string",
        "campaign_id": "string",
        "order_id": "string",
        "availed": "int",
    },
    "feed_files": {
        "file_no": "bigint",
        "feed": "string",
        "file_name": "string",
        "file_format": "string",
        "received_at": "timestamp_ntz",
        "body": "string",
        "payload": "binary",
    },
}

# Takes a feed's name and DataFrame, and returns a preprocessed DataFrame with the same columns.
FeedPreprocessor = Callable[[str, DataFrame], DataFrame]


class Feeds:
    """Reader for a directory of feeds, each a Parquet file or directory named ``<feed>.parquet``.

    Any feed may have hot keys, so creating a reader also enables Spark's skew join optimization.
    ``preprocessor`` is applied on each read, so it must be deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        preprocessor: FeedPreprocessor | None = None,
    ):
        enable_skew_join_optimization(spark)
        self.spark, self._prepare = spark, preprocessor
        self._folder = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, feed: str) -> DataFrame:
        """Return the feed in its declared schema, or raise ``MissingColumnsError`` if it lacks a column."""
        if feed not in self._opened:
            self._opened[feed] = self._prepared(feed, self._as_stored(feed))
        return self._opened[feed]

    def open(self, *feeds: str) -> list[DataFrame]:
        """Open and validate several feeds concurrently, since file listing is I/O-bound."""
        unopened = [feed for feed in feeds if feed not in self._opened]
        concurrently(
            self.spark, *(partial(self.__getitem__, feed) for feed in unopened)
        )
        return [self[feed] for feed in feeds]

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a streaming DataFrame, processing the oldest files first."""
        # By default Spark skips files that are more than a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        reader = reader.schema(self._as_stored(feed).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a single file only through a glob; this one also matches a directory.
        stream_df = reader.parquet(f"{self._folder}/{{{feed}}}.parquet")
        return self._prepared(feed, stream_df)

    def path(self, feed: str) -> str:
        """Return the path of the feed's Parquet file or directory."""
        return f"{self._folder}/{feed}.parquet"

    def _prepared(self, feed: str, df: DataFrame) -> DataFrame:
        conformed_df = conform_to_schema(df, FEED_SCHEMAS[feed], feed)
        return self._prepare(feed, conformed_df) if self._prepare else conformed_df

    def _as_stored(self, feed: str) -> DataFrame:
        return self.spark.read.parquet(self.path(feed))
