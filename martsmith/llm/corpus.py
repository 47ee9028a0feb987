"""Corpus table access and document column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.session import enable_skew_join_optimization

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Documents are long, so even this few rows justify a separate task.
SMALL_TASK_DOCUMENTS = 2000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a corpus directory."""
    enable_skew_join_optimization(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def row_key() -> Column:
    """Return a join key that distinguishes documents even if their ids are null or duplicated.

    Null struct fields compare as equal, so joining on this key drops no rows.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    The optimizer inlines a regular column's expression into the lambdas and filters that reference
    it, which makes text processing quadratic. A generator prevents this inlining.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def alias_passthrough_columns(
    df: DataFrame, columns: Mapping[str, Column | str], exclude: Collection[str] = ()
) -> tuple[DataFrame, list[Column]]:
    """Select ``columns`` and pass through those of ``df``, aliased to avoid name collisions.

    Selecting the returned columns restores their original names. Those in ``exclude`` are dropped.
    """
    alias_to_name = {f"_carried_{index}": name for index, name in enumerate(df.columns)}
    passthrough = [
        alias for alias, name in alias_to_name.items() if name.lower() not in exclude
    ]
    aliased_df = (
        df.select(*columns.values(), "*")
        .toDF(*columns, *alias_to_name)
        .select(*columns, *passthrough)
    )
    return aliased_df, [
        F.col(alias).alias(alias_to_name[alias]) for alias in passthrough
    ]
