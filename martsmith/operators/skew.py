"""Hot key detection and row-count-based shuffle sizing, to keep tasks small."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.005
# A key with fewer samples than this is too small to matter, regardless of its share of the rows.
MIN_HOT_KEY_SAMPLES = 20

# A task can group, sort and join this many rows in a few hundred megabytes.
TASK_ROWS = 200_000


class KeyProfile(NamedTuple):
    """Exact row count, and whether any key (including null) exceeds a shuffle partition's share."""

    rows: int
    is_skewed: bool


def profile_key(
    df: DataFrame, on: Sequence[str], share: float = SAMPLE_FRACTION
) -> KeyProfile:
    """Count all rows and estimate key skew from a sample, in a single pass."""
    sampled_key = F.when(F.rand(seed=0) < share, F.xxhash64(*on)).alias("key")
    key_counts = df.select(sampled_key).groupBy("key").count()
    max_key_count = F.max(F.when(F.isnotnull("key"), F.col("count")))
    row_count, top_key_samples = (
        value or 0 for value in key_counts.agg(F.sum("count"), max_key_count).first()
    )
    samples_per_partition = row_count * share / get_shuffle_partitions(df.sparkSession)
    return KeyProfile(
        row_count, top_key_samples > max(samples_per_partition, MIN_HOT_KEY_SAMPLES)
    )


def has_hot_key(tables: Iterable[DataFrame], on: Sequence[str]) -> bool:
    """Return whether any join key would overload a task if all ``tables`` were joined."""
    return profile_key(
        reduce(DataFrame.union, (df.select(*on) for df in tables)), on
    ).is_skewed


def has_hot_key_among_distinct(df: DataFrame, on: Sequence[str]) -> bool:
    """Like ``has_hot_key``, for a single deduplicated table.

    Rows are sampled by hash. Unlike a random sample, Spark can push this filter below the
    deduplication shuffle.
    """
    sample = df.filter(F.pmod(F.xxhash64(*df.columns), round(1 / SAMPLE_FRACTION)) == 0)
    return profile_key(sample, on, share=1).is_skewed


def repartition_by_row_count(df: DataFrame, on: Sequence[str], rows: int) -> DataFrame:
    """Repartition a table of up to ``rows`` rows by key, targeting at most ``TASK_ROWS`` per task.

    Adaptive execution coalesces partitions by compressed size, down to one per core. That suits
    small tables, but on large ones each task has to hold millions of narrow rows in memory.
    """
    num_partitions = rows // TASK_ROWS + 1
    is_small = num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(*on) if is_small else df.repartition(num_partitions, *on)
