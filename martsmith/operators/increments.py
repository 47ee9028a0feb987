"""Change detection for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rows_after(feed: DataFrame, sequence_col: str, watermark: int | None) -> DataFrame:
    """Return rows whose increasing ``sequence_col`` exceeds ``watermark``, or all if it is None."""
    return feed if watermark is None else feed.filter(F.col(sequence_col) > watermark)


def hash_file_listing(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash file metadata under ``paths`` to detect added, removed or modified files.

    File contents are never read.
    """
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return (
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
        or 0
    )
