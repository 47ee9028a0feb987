"""Row replication that scales to more copies of one row than a single task could write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.corpus import index_range
from martsmith.session import get_shuffle_partitions

COPIES_PER_BLOCK = 4096


def explode_copies(df: DataFrame, max_copies_hint: float) -> DataFrame:
    """Replicate each row ``copies`` times, replacing that column with a zero-based ``copy`` index.

    ``max_copies_hint`` estimates the largest count and does not affect the result. If it is large,
    blocks of copies are repartitioned across all tasks before they are exploded.
    """
    copies, block = F.col("copies"), F.col("_block")
    blocks = df.withColumn(
        "_block", F.explode(index_range(F.ceil(copies / COPIES_PER_BLOCK)))
    )
    if max_copies_hint > COPIES_PER_BLOCK:
        blocks = blocks.repartition(get_shuffle_partitions(df.sparkSession))
    start = block * COPIES_PER_BLOCK
    copy_indices = F.sequence(start, F.least(start + COPIES_PER_BLOCK, copies) - 1)
    return blocks.withColumn("copy", F.explode(copy_indices)).drop("copies", "_block")
