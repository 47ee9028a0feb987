"""Cleaned merchants and the merchant dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.times import parse_time
from martsmith.operators.duplicates import keep_first
from martsmith.operators.joins import semi_join
from martsmith.star.schemas import prefix_columns


def pad_merchant_ids(df: DataFrame) -> DataFrame:
    """Pad ``merchant_id`` to five digits so that both id formats compare equal."""
    return df.withColumn("merchant_id", standards.merchant_id(F.col("merchant_id")))


def clean_merchant_details(records: DataFrame) -> DataFrame:
    """Standardise merchant attributes, leaving the id unchanged."""
    return records.withColumns(
        {
            "creation_date": parse_time(F.col("creation_date")),
            "name": standards.merchant_name(F.col("name")),
            "street": standards.street(F.col("street")),
            "city": standards.city(F.col("city")),
            "country": standards.merchant_country(F.col("country")),
            "contact_number": standards.phone(F.col("contact_number")),
        }
    )


def clean_merchants(records: DataFrame) -> DataFrame:
    """Keep the first record for each merchant and standardise it."""
    deduped = keep_first(pad_merchant_ids(records), ["merchant_id"], ["row_no"])
    return clean_merchant_details(deduped.drop("row_no"))


def build_merchants(merchants: DataFrame, order_merchants: DataFrame) -> DataFrame:
    """Build the merchant dimension from cleaned merchants with at least one order."""
    active_merchants = semi_join(
        merchants, pad_merchant_ids(order_merchants), ["merchant_id"]
    )
    return prefix_columns(active_merchants, "MERCHANT_")
