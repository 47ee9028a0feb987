"""Bridge table mapping orders to merchants and staff, built from three source shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.skew import has_hot_key
from martsmith.star.merchants import pad_merchant_ids

SHARDS = (1, 2, 3)
ASSIGNMENT_COLUMNS = ["order_id", "merchant_id", "staff_id"]


def build_bridge(order_merchants: DataFrame) -> DataFrame:
    """Deduplicate the raw assignments across all shards, then pad the merchant ids.

    Unless there is a hot key, deduplication uses a shuffle on ``order_id`` that later joins reuse.
    """
    assignments = order_merchants.select("export_index", *ASSIGNMENT_COLUMNS)
    if not has_hot_key([assignments], ["order_id"]):
        assignments = assignments.repartition("order_id")
    return pad_merchant_ids(assignments.distinct())


def get_merchant_orders(order_merchants: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``order_id`` and ``merchant_id``."""
    return (
        pad_merchant_ids(order_merchants)
        .select("order_id", "merchant_id")
        .dropna()
        .distinct()
    )


def merge_shards(order_merchants: DataFrame) -> DataFrame:
    """Return one row per assignment, with flags for the shards that contain it.

    A single aggregation replaces a full outer join of all shards, so duplicates can't fan out.
    """
    shard = F.col("shard")
    return (
        pad_merchant_ids(order_merchants.filter(shard.isin(*SHARDS)))
        .groupBy(*ASSIGNMENT_COLUMNS)
        .agg(
            *(
                F.bool_or(shard == shard_id).alias(f"in_shard_{shard_id}")
                for shard_id in SHARDS
            )
        )
    )
