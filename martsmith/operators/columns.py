"""Schema validation and enforcement."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its schema."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has all ``columns``."""
    present = set(df.columns)
    if missing := [column for column in columns if column not in present]:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame, schema: Schema, table_name: str = "the table"
) -> DataFrame:
    """Select and cast the schema's columns in order, dropping any others."""
    require_columns(df, schema, table_name)
    casts = [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]
    return df.selectExpr(*casts)


def with_failing_columns(
    df: DataFrame, schema: Schema, max_text_length: int
) -> DataFrame:
    """Add ``failing_columns``: the sorted names of the columns that fail validation in each row.

    A value fails if it can't be cast to its declared type, or is a string longer than
    ``max_text_length`` code points.
    """
    require_columns(df, schema)
    checks = []
    for name, data_type in schema.items():
        value = F.col(name)
        if data_type == "string":
            is_invalid = F.length(value.cast("string")) > max_text_length
        else:
            is_invalid = value.isNotNull() & value.try_cast(data_type).isNull()
        checks.append(F.when(is_invalid, name))
    return df.withColumn(
        "failing_columns", F.sort_array(F.array_compact(F.array(*checks)))
    )
