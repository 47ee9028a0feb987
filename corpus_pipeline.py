"""Convert raw documents into packed training sequences in five stages built on ``martsmith.llm``.

Each stage consumes the previous stage's output. All but the last return only the ``documents``
columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import jobs
from martsmith.llm.corpus import DOCUMENT_COLUMNS, read_table
from martsmith.llm.credentials import redact_secrets
from martsmith.llm.simhash import drop_near_duplicates
from martsmith.session import materialize
from martsmith.sinks.tables import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null or empty text."""
    score = jobs.toxicity_model(spark, sf_dir).score(F.col("text"))
    return docs.select(*DOCUMENT_COLUMNS).filter(score < jobs.TOXIC_FROM)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    documents_df = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(documents_df, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped; null text is unchanged."""
    redacted_df = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original ID."""
    return jobs.mixed(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences. No sequence contains two copies of the same text."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Results are saved by stage name in ``output_dir``. Without it, they last only for the session.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            Store(spark, output_dir)[name].replace(result)
            if output_dir
            else materialize(result)
        )
    return docs
