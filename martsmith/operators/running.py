"""Running totals and previous values within groups that may be too large for one task.

A regular window sends all rows of a hot key to one task. Instead, the data is split into range
buckets, the window runs within each, and small per-bucket aggregates carry the result across them.

The input is read several times. Pass a scan of stored data, or ``materialize`` it first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martsmith.operators.pieces import BUCKET_COLUMN, Pieces
from martsmith.session import create_single_row_df


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in the group, or 0 for the first row."""
    aggregated = _aggregate_preceding_rows(
        df, value, group_cols, order_by, F.sum, F.sum(value)
    )
    running_sum = F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return aggregated.select(*df.columns, running_sum.alias(output_col))


def with_previous(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows in the group."""
    last_in_bucket = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    aggregated = _aggregate_preceding_rows(
        df,
        value,
        group_cols,
        order_by,
        lambda column: F.last(column, ignorenulls=True),
        last_in_bucket,
    )
    return aggregated.select(
        *df.columns, F.coalesce("_inside", "_carried").alias(output_col)
    )


def with_occurrence_number(
    df: DataFrame, output_col: str, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a one-based row number within each group."""
    return with_exclusive_running_sum(
        df, output_col, F.lit(1), group_cols, order_by
    ).withColumn(output_col, F.col(output_col) + 1)


def _aggregate_preceding_rows(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    bucket_agg: Column,
) -> DataFrame:
    """Aggregate a group's preceding rows in this bucket (_inside) and in earlier ones (_carried)."""
    partitioner = Pieces(df, [*group_cols, *order_by])
    bucketed = partitioner.label(df)
    group = F.struct(*group_cols)
    bucket = F.col(BUCKET_COLUMN)

    # Only groups containing a range bound span buckets, so there are at most two aggregates per
    # bound. The size of both broadcasts is therefore limited by the number of tasks.
    boundary_keys = create_single_row_df(df.sparkSession).select(
        F.inline(partitioner.cuts())
    )
    boundary_groups = boundary_keys.select(F.xxhash64(*group_cols).alias("_cut_group"))
    preceding_buckets = _preceding_rows_window(["_group"], ["_group_piece"])
    carryover = (
        bucketed.join(
            F.broadcast(boundary_groups),
            F.xxhash64(*group_cols) == F.col("_cut_group"),
            "semi",
        )
        .groupBy(group.alias("_group"), bucket.alias("_group_piece"))
        .agg(bucket_agg.alias("_summary"))
        .withColumn("_carried", agg_func(F.col("_summary")).over(preceding_buckets))
    )
    join_condition = (group == F.col("_group")) & (bucket == F.col("_group_piece"))
    return (
        partitioner.distribute(bucketed)
        .withColumn(
            "_inside",
            agg_func(value).over(
                _preceding_rows_window([BUCKET_COLUMN, *group_cols], order_by)
            ),
        )
        .join(F.broadcast(carryover), join_condition, "left")
    )


def _preceding_rows_window(
    group_cols: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
