"""Session settings, shared scratch space and concurrent submission of Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martsmith.sinks.paths import StoragePath

SKEW_JOIN_SETTINGS = {
    # Without this, Spark leaves a skewed join key in one task whenever the next operator could
    # reuse the join's partitioning, which is the case for every chain of joins on order_id.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark detects skew by compressed size, and rows sharing a key compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the project defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("martsmith")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    enable_skew_join_optimization(spark)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Apply ``SKEW_JOIN_SETTINGS`` without overriding values already set on the session."""
    for name, value in SKEW_JOIN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame for selecting literals."""
    return spark.range(0, 1, numPartitions=1)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that ``spark.checkpoint.dir`` names."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="martsmith-")
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/martsmith-{uuid.uuid4().hex}"


def get_compact_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd if unset. Snappy can't compress random ids."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so it survives executor loss.

    Using Parquet rather than a checkpoint gives Spark accurate size statistics for broadcast
    decisions and allows column pruning. The scratch directory is deleted on exit.
    Setting ``compact`` trades a little time for better compression.
    """
    spark = df.sparkSession
    return _write_and_read_back(
        df, new_scratch_dir(spark), get_compact_codec(spark) if compact else None
    )


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block ends. Use for recurring work."""
    scratch_dir = new_scratch_dir(df.sparkSession)
    yield _write_and_read_back(df, scratch_dir)
    StoragePath(df.sparkSession, scratch_dir).remove()


def _write_and_read_back(
    df: DataFrame, new_dir: str, codec: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    df.write.options(**NO_SUCCESS_FILE).parquet(
        new_dir, mode="errorifexists", compression=codec
    )
    StoragePath(spark, new_dir).remove_at_exit()
    return spark.read.schema(df.schema).parquet(new_dir)


def concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
