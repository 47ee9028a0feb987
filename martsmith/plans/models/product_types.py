"""Predict the product type for products that have none in the catalogue."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.money import to_price
from martsmith.session import materialize
from martsmith.sources.feeds import Feeds
from martsmith.star.products import deduplicate_listings

# One in this many labelled products is held out of training to evaluate the predictions.
HOLDOUT_INTERVAL = 5
NUM_HASH_FEATURES = 1 << 14


def build_feature_tokens(name: Column, price: Column) -> Column:
    """Build a product's feature tokens: distinct name words, last word and price bucket."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    last_word = F.concat(F.lit("last:"), F.try_element_at(words, F.lit(-1)))
    price_bucket = F.concat(
        F.lit("price:"), F.floor(F.log2(to_price(price)) * 2).cast("string")
    )
    return F.concat(
        F.array_distinct(words), F.array_compact(F.array(last_word, price_bucket))
    )


def predict_product_types(product_list: DataFrame) -> DataFrame:
    """Predict the type of unlabelled and holdout products with a naive Bayes classifier."""
    raw_type = F.col("product_type")
    products = materialize(
        deduplicate_listings(product_list.dropna(subset=["product_name"])).select(
            "product_name",
            F.when(raw_type.isNotNull(), standards.product_type(raw_type)).alias(
                "known_type"
            ),
            build_feature_tokens(F.col("product_name"), F.col("price")).alias("clues"),
            (raw_type.isNull() | (F.col("row_no") % HOLDOUT_INTERVAL == 0)).alias(
                "is_asked"
            ),
        )
    )
    inference_df = products.filter("is_asked")
    train_df = products.filter("NOT is_asked")
    if train_df.isEmpty():
        predictions = inference_df.withColumn(
            "predicted_type", F.lit(None).cast("string")
        )
    else:
        stages = [
            StringIndexer(inputCol="known_type", outputCol="label"),
            HashingTF(
                inputCol="clues", outputCol="features", numFeatures=NUM_HASH_FEATURES
            ),
            NaiveBayes(smoothing=0.5),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        predictions = IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=model.stages[0].labels,
        ).transform(model.transform(inference_df))
    return predictions.select("product_name", "known_type", "predicted_type")


def product_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type from name and price for the products categorised as 'others'.

    A fifth of the labelled products is held out and also returned, with both the known and the
    predicted type, so that accuracy can be measured.
    """
    return predict_product_types(Feeds(spark, data_dir)["product_list"])
