"""Scalable global row numbering and positional joins.

An unpartitioned window moves the whole table to a single task. Instead, each task numbers one
range bucket of the sort order, offset by the total row count of the preceding buckets.

The sort columns are read several times. Pass a scan of stored data, or ``materialize`` it first.
The sort key must be unique within each table.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.arrays import array_literal
from martsmith.operators.pieces import BUCKET_COLUMN, Pieces
from martsmith.session import concurrently

# Right-side blocks per left-side bucket in a positional join. About one in this many right rows is
# in a block that spans two left buckets, and is replicated to both.
BLOCKS_PER_BUCKET = 8


class Numbering:
    """Consecutive zero-based row positions for a table.

    ``starts`` holds the start offset of each bucket in ``pieces``, followed by ``size``.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        buckets_per_task: int = 1,
        size: int | None = None,
    ):
        self.order = order_by
        self.pieces = Pieces(df, order_by, buckets_per_task, rows=size)
        self.size = self.pieces.rows
        sizes = dict(
            self.pieces.label(df).groupBy(BUCKET_COLUMN).count().collect()
            if self.size
            else []
        )
        self.starts = [
            0,
            *accumulate(sizes.get(bucket, 0) for bucket in range(self.pieces.count)),
        ]

    def piece_at(self, position: int) -> int:
        """Return the id of the bucket containing ``position``."""
        return bisect_right(self.starts, position) - 1

    def number(
        self, bucketed: DataFrame, offsets: Sequence[int], output_col: str
    ) -> DataFrame:
        """Number bucketed rows, starting each bucket at its entry in ``offsets``."""
        offset = array_literal(offsets, "array<long>")[F.col(BUCKET_COLUMN)]
        row_number = F.row_number().over(
            Window.partitionBy(BUCKET_COLUMN).orderBy(*self.order)
        )
        return self.pieces.distribute(bucketed).withColumn(
            output_col, offset + row_number - 1
        )

    def rows_from(self, df: DataFrame, position: int) -> DataFrame:
        """Return the rows at or after ``position``, shuffling only the bucket that contains it."""
        split_bucket = self.piece_at(position)
        is_later = self.pieces.from_piece(split_bucket + 1)
        bucket_rows = df.filter(self.pieces.from_piece(split_bucket) & ~is_later)
        numbered = self.number(self.pieces.label(bucket_rows), self.starts, "_position")
        bucket_tail = numbered.filter(F.col("_position") >= position).select(
            *df.columns
        )
        return bucket_tail.union(df.filter(is_later))


class NumberedRows(NamedTuple):
    """A DataFrame with a position column, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> NumberedRows:
    """Assign consecutive zero-based row numbers, sorted by ``order_by``."""
    numbering = Numbering(df, order_by)
    numbered = numbering.number(
        numbering.pieces.label(df), numbering.starts, output_col
    )
    return NumberedRows(numbered.drop(BUCKET_COLUMN), numbering.size)


def merge_consecutive_runs(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's distinct integers into maximal consecutive runs, ``first`` to ``last``."""
    numbered = number_rows(df, [*group_cols, value_col]).rows
    return (
        numbered.groupBy(
            *group_cols, (F.col(value_col) - F.col("position")).alias("_run")
        )
        .agg(F.min(value_col).alias("first"), F.max(value_col).alias("last"))
        .drop("_run")
    )


class PositionalJoinPlan:
    """A plan for joining two tables by row position, producing ``size`` rows.

    Numbering both tables and joining on the row number would shuffle each twice. Instead, the right
    table is split into small blocks, and each block is sent directly to the left buckets whose
    positions it overlaps. The co-partitioned rows are then numbered and joined locally.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        order_by: Sequence[str],
        left_size: int | None = None,
    ):
        self.left, self.right = concurrently(
            left.sparkSession,
            lambda: Numbering(left, order_by, size=left_size),
            lambda: Numbering(right, order_by, BLOCKS_PER_BUCKET),
        )
        self.size = min(self.left.size, self.right.size)

    def join(
        self, left: DataFrame, right: DataFrame, output_col: str = "position"
    ) -> DataFrame:
        """Join the tables by position. Non-sort columns may be added or dropped after planning.

        The position is added as ``output_col`` and the sort columns are dropped. If any other
        column exists on both sides, the left one is kept.
        """
        block_starts = self.right.starts
        overlaps = [
            self._pieces_between(start, end) for start, end in pairwise(block_starts)
        ]
        target_buckets = array_literal(overlaps, "array<array<int>>")[
            F.col(BUCKET_COLUMN)
        ]
        blocks = self.right.pieces.label(right).withColumn(
            BUCKET_COLUMN, F.explode(target_buckets)
        )
        right_offsets = [
            block_starts[self.right.piece_at(start)] for start in self.left.starts
        ]

        left_df = self.left.number(
            self.left.pieces.label(left), self.left.starts, output_col
        )
        right_df = self.left.number(blocks, right_offsets, output_col).drop(
            *left.columns
        )
        return left_df.join(right_df.hint("merge"), [output_col, BUCKET_COLUMN]).drop(
            BUCKET_COLUMN, *self.left.order
        )

    def _pieces_between(self, start: int, end: int) -> list[int]:
        """Return the left buckets that overlap the position range ``[start, end)``."""
        last = min(end, self.size) - 1
        if last < start:
            return []
        return list(range(self.left.piece_at(start), self.left.piece_at(last) + 1))


def positional_join(
    left: DataFrame,
    right: DataFrame,
    order_by: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Join two tables by row position, each sorted by ``order_by``, truncating to the shorter."""
    return PositionalJoinPlan(left, right, order_by).join(left, right, output_col)
