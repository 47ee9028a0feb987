"""Customer reports: RFM scores, revenue by segment and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.functions.money import AMOUNT_TYPE, total
from martsmith.functions.times import age_in_years, month_label
from martsmith.operators.joins import lookup_join
from martsmith.operators.ranking import count_rows_below
from martsmith.session import materialize
from martsmith.star.mart import Mart

SCORE_LEVELS = 5
AGE_BAND_YEARS = 10


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``spending`` for each buyer.

    The aggregation is materialized, so the result is cheap to reuse.
    """
    buyers = materialize(
        orders.dropna(subset=["user_id", "order_time"])
        .groupBy("user_id")
        .agg(
            F.max("order_time").cast("date").alias("last_day"),
            F.count("*").alias("order_count"),
            total("order_total").alias("spending"),
        )
    )
    latest_order_day = buyers.agg(F.unix_date(F.max("last_day"))).first()[0]
    recency = (F.lit(latest_order_day) - F.unix_date("last_day")).alias("recency_days")
    return buyers.select("user_id", recency, "order_count", "spending")


def add_rfm_scores(buyers: DataFrame) -> DataFrame:
    """Add a 1-5 score per RFM metric, based on the exact share of buyers who rank lower."""
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spending_score": F.col("spending"),
    }
    structs = [
        F.struct(
            F.lit(score_col).alias("score"), metric.cast(AMOUNT_TYPE).alias("merit")
        )
        for score_col, metric in metrics.items()
    ]
    ranks = materialize(
        count_rows_below(buyers.select(F.inline(F.array(*structs))), ["score"], "merit")
    )
    quintile = F.expr(
        f"CAST(1 + {SCORE_LEVELS} * rows_below DIV {max(buyers.count(), 1)} AS INT)"
    )
    for score_col, metric in metrics.items():
        scores = ranks.filter(F.col("score") == score_col).select(
            "merit", quintile.alias(score_col)
        )
        buyers = lookup_join(
            buyers.withColumn("merit", metric.cast(AMOUNT_TYPE)), scores, ["merit"]
        )
    return buyers.drop("merit")


def aggregate_by_customer_group(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by user type, job level and age band at order time."""
    demographics = buyers.select(
        "USER_ID", "USER_TYPE", "USER_JOB_LEVEL", "USER_BIRTHDATE"
    ).toDF("user_id", "user_type", "job_level", "birthdate")
    age = age_in_years(F.col("birthdate"), F.col("order_time"))
    age_band = F.when(age >= 0, age - age % AGE_BAND_YEARS).alias("age_band")
    return (
        lookup_join(orders, demographics, ["user_id"])
        .groupBy("user_type", "job_level", age_band)
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            total("order_total").alias("revenue"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for each first-order-month cohort.

    The per-user set and the per-cohort window are bounded by the number of calendar months.
    """
    months = F.collect_set(F.trunc(F.col("transaction_date").cast("date"), "month"))
    users = (
        orders.dropna(subset=["user_id"]).groupBy("user_id").agg(months.alias("months"))
    )
    active_counts = (
        users.select(F.array_min("months").alias("cohort"), "months")
        .select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .count()
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    cohort_size = F.max("count").over(Window.partitionBy("cohort"))
    return active_counts.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        months_since.alias("months_since"),
        F.col("count").alias("active_users"),
        cohort_size.alias("cohort_size"),
        (F.col("count") / cohort_size).alias("retention"),
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spending.

    Each score is the buyer's quintile, with 5 being best, and ties get the same score. Recency is
    measured from the latest order date across all buyers.
    """
    return add_rfm_scores(
        compute_rfm_metrics(Mart(spark, data_dir, mart_dir)["sold_orders"])
    )


def customer_group_revenue(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return revenue by the buyer's user type, job level and age at order time.

    If several users share an id, the first one counts as the buyer. Orders with no match in the
    user dimension are grouped under null keys, so the groups sum to total revenue.
    """
    orders, buyers = Mart(spark, data_dir, mart_dir).open(
        "sold_orders", "first_holders"
    )
    return aggregate_by_customer_group(orders, buyers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers who order again in later months, by month of first order.

    There is one row per cohort and month in which any of its customers ordered.
    """
    return compute_cohort_retention(Mart(spark, data_dir)["orders_clean"])
