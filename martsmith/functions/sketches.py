"""Aggregates that summarise a column as a fixed-size sketch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)
