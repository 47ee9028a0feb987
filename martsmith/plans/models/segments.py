"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.plans.reports.customers import compute_rfm_metrics
from martsmith.session import concurrently
from martsmith.sinks.tables import Store
from martsmith.star.mart import Mart

RFM_COLUMNS = ("recency_days", "order_count", "spending")
NUM_SEGMENTS = 5

# k-means can converge to a poor local optimum, so the best of several runs is kept.
NUM_KMEANS_RUNS = 3


def with_scaled_features(buyers: DataFrame) -> DataFrame:
    """Add ``point``: the log-transformed RFM metrics, standardised to mean 0 and variance 1."""
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    stats = buyers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    return buyers.withColumn("point", F.array(*scaled))


def assign_segments(buyers: DataFrame) -> DataFrame:
    """Cluster all buyers with k-means, adding their scaled features (``point``) and ``segment``."""
    scaled_df = with_scaled_features(buyers)
    if scaled_df.isEmpty():
        return scaled_df.withColumn("segment", F.lit(0))
    vectors = scaled_df.withColumn("features", array_to_vector("point"))
    # The block solver, which Spark may select automatically, fails on fewer than k distinct points.
    estimators = [
        KMeans(
            k=NUM_SEGMENTS,
            seed=seed,
            maxIter=100,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        )
        for seed in range(NUM_KMEANS_RUNS)
    ]
    models = concurrently(
        buyers.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spending, for targeting.

    Returns one row per buyer. Each segment's centroid and size are written to ``segment_centres``.
    """
    segmented = assign_segments(
        compute_rfm_metrics(Mart(spark, data_dir, mart_dir)["sold_orders"])
    )
    centroid = [
        F.avg(F.col("point")[i]).alias(name) for i, name in enumerate(RFM_COLUMNS)
    ]
    summary = segmented.groupBy("segment").agg(
        F.count("*").alias("size"), F.struct(*centroid).alias("mean_point")
    )
    Store(spark, output_dir)["segment_centres"].replace(summary)
    return segmented.drop("point")
