"""Run streaming queries over all available data with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.merging import upsert
from martsmith.session import materialized, get_shuffle_partitions
from martsmith.sinks.tables import Table

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BUCKET_COLUMN = "bucket"

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream: DataFrame, table: Table, handler: BatchHandler, large_state: bool = False
) -> DataFrame:
    """Pass each available micro-batch of ``stream`` to ``handler``, then read back ``table``.

    The checkpoint is stored in the table's output directory, so the two stay together.
    ``large_state`` keeps state in RocksDB instead of on the heap, unless a provider is already set.
    """
    spark = table.spark
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .foreachBatch(handler)
    )
    use_rocksdb = large_state and spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    if use_rocksdb:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        query = writer.start(checkpointLocation=table.checkpoint)
    finally:
        if use_rocksdb:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    query.awaitTermination()
    if not table.exists():
        # No data has arrived yet. Process an empty batch before batch 0 to initialize the schema.
        handler(spark.read.schema(stream.schema).parquet(), -1)
    return table.read()


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is committed to ``table``. Spark may replay one after a restart."""
    last_batch_id = table.notes().get("batch")
    return last_batch_id is not None and last_batch_id >= batch_id


def append_batch(
    table: Table, df: DataFrame, batch_id: int, partition_by: str | None = None
) -> None:
    """Append ``df`` idempotently by committing the batch id together with the rows."""
    if not has_batch(table, batch_id):
        table.append(df, partition_by, {"batch": batch_id})


def upsert_stream(
    aggregates: DataFrame, table: Table, keys: Sequence[str], large_state: bool = False
) -> DataFrame:
    """Keep ``table`` in sync with a streaming aggregate by upserting each batch's changed groups.

    The table is hash-bucketed by key, with as many buckets as the stream has state partitions, and
    a batch rewrites only the affected buckets. The upserted values are totals, not increments, so
    replaying a batch is idempotent.
    """
    metadata = table.notes() or {"buckets": get_shuffle_partitions(table.spark)}
    bucketed = aggregates.withColumn(
        BUCKET_COLUMN, F.pmod(F.hash(*keys), F.lit(metadata["buckets"]))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if not table.exists():
            table.replace(batch_df, BUCKET_COLUMN, metadata)
            return
        with materialized(batch_df) as updates:
            # Safe to collect: at most one value per bucket, regardless of batch size.
            affected_buckets = [
                bucket
                for (bucket,) in updates.select(BUCKET_COLUMN).distinct().collect()
            ]
            merged = upsert(
                table.read().filter(F.col(BUCKET_COLUMN).isin(affected_buckets)),
                updates,
                keys,
            )
            table.replace_partitions(
                merged.hint("rebalance", BUCKET_COLUMN),
                BUCKET_COLUMN,
                affected_buckets,
                metadata,
            )

    return process_available_batches(bucketed, table, upsert_batch, large_state).drop(
        BUCKET_COLUMN
    )
