"""Apply upserts and deletes to a table, and diff two versions of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import skew_join, union_by_name


def delete_by_keys(df: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``deletes``, using null-safe equality.

    Materialize ``deletes`` first so that Spark knows its size and avoids a shuffle if it is small.
    """
    return skew_join(df, deletes.select(*keys), keys, "left_anti", null_safe=True)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``target``, replacing rows that match by key and inserting others."""
    return union_by_name(
        [delete_by_keys(target, changes, keys), changes.select(*target.columns)]
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows in only one version, with ``change_kind`` 'added' or 'removed'."""
    versions = union_by_name(
        [old.withColumn("_new", F.lit(False)), new.withColumn("_new", F.lit(True))]
    )
    change_kind = F.when(F.col("_in_new"), "added").otherwise("removed")
    return (
        versions.groupBy(*new.columns)
        .agg(F.min("_new").alias("_only_new"), F.max("_new").alias("_in_new"))
        .filter(F.col("_only_new") == F.col("_in_new"))
        .select(*new.columns, change_kind.alias("change_kind"))
    )


def apply_row_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``diff_rows`` to ``old`` and return the new version."""
    removed = changes.filter(F.col("change_kind") == "removed")
    added = changes.filter(F.col("change_kind") == "added").select(*old.columns)
    return union_by_name([delete_by_keys(old, removed, old.columns), added])
