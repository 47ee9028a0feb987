"""Models that predict the probability of order delays and campaign uptake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.times import age_in_years, timestamp_ntz_literal, parse_time
from martsmith.operators import rate_model
from martsmith.operators.duplicates import keep_first
from martsmith.operators.joins import lookup_join
from martsmith.session import materialize
from martsmith.sinks.tables import Store, Table
from martsmith.sources.feeds import Feeds
from martsmith.star.campaigns import get_campaign_discounts
from martsmith.star.mart import Mart
from martsmith.star.sales import get_first_row_per_order, get_max_delays

DELAY_FEATURES = ("estimated_arrival", "month", "user_id", "merchant_id", "staff_id")
UPTAKE_FEATURES = (
    "campaign_id",
    "discount_percent",
    "user_type",
    "gender",
    "age_decade",
)


def build_delay_features(
    orders: DataFrame, order_merchants: DataFrame, delays: DataFrame
) -> DataFrame:
    """Return each order with its ``time``, ``DELAY_FEATURES`` and ``delayed`` label."""
    order_time = parse_time(F.col("transaction_date"))
    return (
        get_first_row_per_order(
            orders, "user_id", "estimated_arrival", "transaction_date"
        )
        .join(
            get_first_row_per_order(order_merchants, "merchant_id", "staff_id"),
            "order_id",
            "left",
        )
        .join(get_max_delays(delays), "order_id", "left")
        .withColumns(
            {
                "time": order_time,
                "month": F.month(order_time.cast("date")),
                "merchant_id": standards.merchant_id(F.col("merchant_id")),
                "delayed": F.coalesce(F.col("delay_days") > 0, F.lit(False)),
            }
        )
        .select("order_id", "time", *DELAY_FEATURES, "delayed")
    )


def build_uptake_features(
    campaign_use: DataFrame,
    orders: DataFrame,
    profiles: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Return each labelled offer with its ``time``, ``UPTAKE_FEATURES`` and ``availed`` label."""
    offers = campaign_use.filter(F.col("availed").isin(0, 1)).distinct()
    buyers = keep_first(profiles, ["user_id"], ["row_no"]).drop("row_no")
    offers = lookup_join(
        offers, get_first_row_per_order(orders, "user_id"), ["order_id"]
    )
    offers = lookup_join(offers, buyers, ["user_id"])
    offers = lookup_join(offers, get_campaign_discounts(campaigns), ["campaign_id"])
    offer_time = parse_time(F.col("transaction_date"))
    return offers.withColumns(
        {
            "time": offer_time,
            "age_decade": F.floor(
                age_in_years(parse_time(F.col("birthdate")), offer_time) / 10
            ),
            "availed": F.col("availed") == 1,
        }
    ).select("row_no", "order_id", "time", *UPTAKE_FEATURES, "availed")


def train_and_score(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    cutoff: str,
    model: Table,
) -> DataFrame:
    """Train and save ``model`` on rows before ``cutoff``; score later rows with a ``probability``."""
    df = materialize(df)
    is_train = F.col("time") < timestamp_ntz_literal(cutoff)
    rate_model.train_rate_model(df.filter(is_train), id_column, features, label, model)
    return rate_model.with_probability(df.filter(~is_train), "probability", model)


def order_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the delay probability of later orders.

    Each scored order includes its actual outcome. The model is saved as ``order_delay_model``
    and can score new orders through ``rate_model.with_probability``.
    """
    orders = build_delay_features(
        *Feeds(spark, data_dir).open("order_data", "order_merchants", "order_delays")
    )
    model = Store(spark, output_dir)["order_delay_model"]
    scored = train_and_score(
        orders, "order_id", DELAY_FEATURES, "delayed", cutoff, model
    )
    return scored.select(
        "order_id", "delayed", F.col("probability").alias("delay_probability")
    )


def campaign_uptake_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Train on offers before ``cutoff`` and predict the uptake probability of later offers.

    Features cover the campaign, its discount and the buyer's profile. The model is saved as
    ``campaign_uptake_model`` and can score new offers through ``rate_model.with_probability``.
    """
    inputs = ("campaign_transactions", "order_data", "user_data", "campaign_dimension")
    offers = build_uptake_features(*Mart(spark, data_dir).open(*inputs))
    model = Store(spark, output_dir)["campaign_uptake_model"]
    return train_and_score(
        offers, "row_no", UPTAKE_FEATURES, "availed", cutoff, model
    ).select(
        "row_no",
        "order_id",
        "campaign_id",
        "availed",
        F.col("probability").alias("uptake_probability"),
    )
