"""A classifier for high-cardinality categorical features, such as merchants or users.

Each category is target-encoded as the log-odds of its positive rate, smoothed towards the overall
rate, and fed to a logistic regression. The rates are joined from a table, so the model need not fit
in memory. Training uses out-of-fold encoding to prevent target leakage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup_join
from martsmith.session import concurrently, materialize
from martsmith.sinks.tables import Table

NUM_FOLDS = 5

# Smoothing strength: at this many rows, a category's rate and the overall rate have equal weight.
PRIOR_ROWS = 10


def train_rate_model(
    df: DataFrame, id_col: str, features: Sequence[str], label_col: str, model: Table
) -> None:
    """Train a classifier for the boolean ``label_col`` on ``features`` and save it to ``model``.

    ``df`` is read several times.
    """
    with_folds = _with_string_features(df, features).withColumns(
        {
            "_fold": F.pmod(F.xxhash64(id_col), F.lit(NUM_FOLDS)).cast("int"),
            "_label": F.col(label_col),
        }
    )
    fold_filters = [F.col("_fold") == fold for fold in range(NUM_FOLDS)]
    category_counts = (
        with_folds.unpivot(
            ["_fold", "_label"], [f"_{name}" for name in features], "feature", "value"
        )
        .groupBy("feature", "value")
        .agg(
            F.array(*(F.count_if(in_fold) for in_fold in fold_filters)).alias("rows"),
            F.array(
                *(F.count_if(in_fold & F.col("_label")) for in_fold in fold_filters)
            ).alias("hits"),
        )
    )
    category_counts, (row_count, positive_count) = concurrently(
        df.sparkSession,
        lambda: materialize(category_counts),
        df.agg(F.count("*"), F.count_if(label_col)).first,
    )
    prior = (positive_count + 1) / (row_count + 2)
    intercept = math.log(prior / (1 - prior))
    weights = [0.0] * len(features)
    if 0 < positive_count < row_count:
        train_df = _target_encode(
            with_folds, category_counts, features, prior, is_training=True
        ).select(
            F.col("_label").cast("double").alias("label"),
            array_to_vector(F.array(*(f"_{name}" for name in features))).alias(
                "features"
            ),
        )
        fitted = LogisticRegression(regParam=1 / row_count, tol=1e-4).fit(
            materialize(train_df)
        )
        intercept = fitted.intercept
        weights = fitted.coefficients.toArray().tolist()
    metadata = {
        "prior": prior,
        "intercept": intercept,
        "weights": dict(zip(features, weights)),
    }
    model.replace(category_counts, notes=metadata)


def with_probability(df: DataFrame, output_col: str, model: Table) -> DataFrame:
    """Add the probability predicted by a saved ``model``. Unseen categories contribute nothing."""
    metadata = model.notes()
    features = list(metadata["weights"])
    features_df = _with_string_features(df, features)
    encoded = _target_encode(
        features_df, model.read(), features, metadata["prior"], is_training=False
    )
    log_odds = sum(
        (
            F.col(f"_{feature}") * weight
            for feature, weight in metadata["weights"].items()
        ),
        F.lit(metadata["intercept"]),
    )
    return encoded.select(*df.columns, (1 / (1 + F.exp(-log_odds))).alias(output_col))


def _with_string_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({f"_{name}": F.col(name).cast("string") for name in features})


def _target_encode(
    df: DataFrame,
    category_counts: DataFrame,
    features: Sequence[str],
    prior: float,
    is_training: bool,
) -> DataFrame:
    """Replace each category with its smoothed log-odds minus the prior log-odds.

    During training, the row's own fold is excluded from the counts.
    """

    def weight_of_evidence(held_out_fold: int) -> Column:
        positive_count, row_count = (
            sum(
                F.col(count_col)[fold]
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            )
            for count_col in ("hits", "rows")
        )
        positive_term = F.log1p(positive_count / (PRIOR_ROWS * prior))
        return positive_term - F.log1p(
            (row_count - positive_count) / (PRIOR_ROWS * (1 - prior))
        )

    woe = (
        F.array(*map(weight_of_evidence, range(NUM_FOLDS)))
        if is_training
        else weight_of_evidence(held_out_fold=NUM_FOLDS)
    )
    encodings = category_counts.select("feature", "value", woe.alias("_evidence"))
    row_woe = F.col("_evidence")[F.col("_fold")] if is_training else F.col("_evidence")
    for column in (f"_{name}" for name in features):
        lookup = (
            encodings.filter(F.col("feature") == column)
            .drop("feature")
            .toDF(column, "_evidence")
        )
        df = lookup_join(df, lookup, [column]).withColumn(
            column, F.coalesce(row_woe, F.lit(0.0))
        )
        df = df.drop("_evidence")
    return df
