"""Default and inferred dimension members that no source feed provides."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import anti_join, union_by_name
from martsmith.session import create_single_row_df


def add_member(dimension: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append one constant row, such as the default 'none' member."""
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    return union_by_name(
        [dimension, create_single_row_df(dimension.sparkSession).select(*columns)]
    )


def build_inferred_members(dimension: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Build a key-only row for each id missing from the dimension. ``ids`` must be distinct."""
    return union_by_name(
        [dimension.limit(0), anti_join(ids.select(key), dimension, [key])]
    )
