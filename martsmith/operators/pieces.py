"""Range partitioning of a table into buckets of similar size, so that each task gets one.

The range bounds are sampled keys. They only affect load balancing, never the results. They are
literals in the plan, so a task that is retried after an executor failure gets the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from martsmith.session import get_shuffle_partitions

BUCKET_COLUMN = "_piece"

# There is one task per shuffle partition, or fewer if they would get fewer rows than this.
SMALL_TASK_ROWS = 20_000
MIN_TASKS = 4
SAMPLED_KEYS_PER_TASK = 50
# Limit on the bucket count when there are multiple buckets per task, to keep plans small.
MAX_FINE_BUCKETS = 40_000

# Keys are serialized as JSON, which by default only keeps millisecond precision for timestamps.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Pieces:
    """Range partitioner that splits a table by ``columns`` into ``count`` buckets of similar size.

    ``per_task`` requests more buckets per task, and ``small_task_rows`` allows smaller tasks for
    wide rows. Pass the row count as ``rows`` to avoid computing it. Only the range bounds are
    collected to the driver.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        per_task: int = 1,
        small_task_rows: int | None = None,
        rows: int | None = None,
    ):
        self._columns = list(columns)
        keys_df = df.select(*columns)
        self._cut_type = ArrayType(keys_df.schema)
        self.rows = keys_df.count() if rows is None else rows
        max_tasks = max(MIN_TASKS, self.rows // (small_task_rows or SMALL_TASK_ROWS))
        num_tasks = min(get_shuffle_partitions(df.sparkSession), max_tasks)
        num_buckets = min(num_tasks * per_task, max(num_tasks, MAX_FINE_BUCKETS))
        self._cuts = _sample_range_bounds(
            keys_df, num_buckets, num_tasks * SAMPLED_KEYS_PER_TASK, self.rows
        )
        self.count = len(self._cuts) + 1

    def cuts(self, bounds_slice: slice = slice(None)) -> Column:
        """Return the lower bounds of the buckets after the first, as an array of structs."""
        bounds_json = F.lit(f"[{','.join(self._cuts[bounds_slice])}]")
        return F.from_json(bounds_json, self._cut_type, _JSON_TIMESTAMP_OPTIONS)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket ID: the number of range bounds at or below its key.

        The binary search is unrolled into one projection per step, which Spark compiles; a lambda
        would be interpreted, at many times the cost. Each step computes one bit of the bucket ID
        and embeds only the bounds it may compare against, so each bound appears once in the plan.
        """
        bucketed_df = df.withColumn(BUCKET_COLUMN, F.lit(0))
        bucket_id = F.col(BUCKET_COLUMN)
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = slice((1 << bit) - 1, None, 2 << bit)
            bucketed_df = bucketed_df.withColumn(
                BUCKET_COLUMN,
                bucket_id * 2 + self._reaches(midpoints, bucket_id).cast("int"),
            )
        return bucketed_df

    def from_piece(self, bucket_id: int) -> Column:
        """Return a predicate matching rows in bucket ``bucket_id`` or a later one.

        Use this instead of filtering on the bucket column, as that filter would be pushed down
        through every step of the binary search.
        """
        return (
            self._reaches(slice(bucket_id - 1, bucket_id), F.lit(0))
            if bucket_id
            else F.lit(True)
        )

    def distribute(self, bucketed_df: DataFrame) -> DataFrame:
        """Repartition into one sorted partition per bucket, avoiding skew from hash collisions.

        A window sorts by bucket ID first, and Spark's sort is slow when the leading key is the same
        in every row. Presorting by the key columns leaves that sort with nothing to reorder.
        """
        return bucketed_df.repartitionById(
            self.count, BUCKET_COLUMN
        ).sortWithinPartitions(*self._columns)

    def _reaches(self, bounds_slice: slice, place: Column) -> Column:
        """Return whether the bound at index ``place`` of the slice exists and is <= the row's key."""
        key = F.struct(*self._columns)
        bounds = self.cuts(bounds_slice)
        if len(self._columns) == 1:
            # Scalar values compare much faster than structs.
            key = F.col(self._columns[0])
            bounds = bounds[self._columns[0]]
        return (F.get(bounds, place) <= key).eqNullSafe(True)


def _sample_range_bounds(
    keys_df: DataFrame, count: int, size: int, rows: int
) -> list[str]:
    """Return JSON range bounds that split a sample of about ``size`` keys into ``count`` buckets."""
    if rows == 0 or count == 1:
        return []
    sample_df = keys_df.dropna("all").sample(min(1.0, size / rows), seed=0)
    sorted_keys_df = sample_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("keys")
    )
    step = F.size("keys") / count
    bounds = F.transform(
        F.sequence(F.lit(1), F.lit(count - 1)),
        lambda bucket_id: F.to_json(
            F.get("keys", (bucket_id * step).cast("int")), _JSON_TIMESTAMP_OPTIONS
        ),
    )
    return sorted_keys_df.select(F.array_compact(bounds)).first()[0]
