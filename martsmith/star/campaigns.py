"""The campaign dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.operators.members import add_member
from martsmith.sources.deliveries import CAMPAIGN_FILES, read_records
from martsmith.star.schemas import prefix_columns

# Default dimension member referenced by orders without a campaign.
NO_CAMPAIGN = {
    "CAMPAIGN_ID": standards.NO_CAMPAIGN_ID,
    "CAMPAIGN_NAME": "No Campaign",
    "CAMPAIGN_DESCRIPTION": "No Campaign",
    "CAMPAIGN_DISCOUNT": "0%",
}


def campaign_records(files: DataFrame) -> DataFrame:
    """Parse the marketing exports into records. Rejected records have a ``reason``."""
    return read_records(files, CAMPAIGN_FILES)


def build_campaigns(records: DataFrame) -> DataFrame:
    """Return the valid records with standardised discounts, plus the 'No Campaign' member."""
    campaigns = (
        records.filter(F.isnull("reason"))
        .select(*CAMPAIGN_FILES.columns)
        .withColumn("discount", standards.discount(F.col("discount")))
    )
    return add_member(prefix_columns(campaigns, "CAMPAIGN_"), NO_CAMPAIGN)


def get_campaign_discounts(campaigns: DataFrame) -> DataFrame:
    """Return the maximum ``discount_percent`` for each ``campaign_id`` in the dimension."""
    percent = standards.discount_percent(F.col("CAMPAIGN_DISCOUNT"))
    return (
        campaigns.dropna(subset=["CAMPAIGN_ID"])
        .groupBy(F.col("CAMPAIGN_ID").alias("campaign_id"))
        .agg(F.max(percent).alias("discount_percent"))
    )
