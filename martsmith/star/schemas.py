"""Schemas of the published mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.functions.money import PRICE_TYPE
from martsmith.operators.columns import Schema

FACT_TABLE = "transaction_fact_table"

# Master data dimensions, which don't depend on the order lines.
MASTER_DIMENSIONS = (
    "campaign_dimension",
    "product_dimension",
    "user_dimension",
    "merchant_dimension",
    "staff_dimension",
)

# The first column of each table is its id.
MART_SCHEMAS: dict[str, Schema] = {
    "campaign_dimension": {
        "CAMPAIGN_ID": "string",
        "CAMPAIGN_NAME": "string",
        "CAMPAIGN_DESCRIPTION": "string",
        "CAMPAIGN_DISCOUNT": "string",
    },
    "product_dimension": {
        "PRODUCT_ID": "string",
        "PRODUCT_NAME": "string",
        "PRODUCT_TYPE": "string",
        "PRODUCT_PRICE": PRICE_TYPE,
    },
    "user_dimension": {
        "USER_ID": "string",
        "USER_CREATION_DATE": "timestamp_ntz",
        "USER_NAME": "string",
        "USER_STREET": "string",
        "USER_STATE": "string",
        "USER_CITY": "string",
        "USER_COUNTRY": "string",
        "USER_BIRTHDATE": "timestamp_ntz",
        "USER_GENDER": "string",
        "USER_DEVICE_ADDRESS": "string",
        "USER_TYPE": "string",
        "USER_CREDIT_CARD_NUMBER": "string",
        "USER_ISSUING_BANK": "string",
        "USER_JOB_TITLE": "string",
        "USER_JOB_LEVEL": "string",
    },
    "merchant_dimension": {
        "MERCHANT_ID": "string",
        "MERCHANT_CREATION_DATE": "timestamp_ntz",
        "MERCHANT_NAME": "string",
        "MERCHANT_STREET": "string",
        "MERCHANT_STATE": "string",
        "MERCHANT_CITY": "string",
        "MERCHANT_COUNTRY": "string",
        "MERCHANT_CONTACT_NUMBER": "string",
    },
    "staff_dimension": {
        "STAFF_ID": "string",
        "STAFF_NAME": "string",
        "STAFF_JOB_LEVEL": "string",
        "STAFF_STREET": "string",
        "STAFF_STATE": "string",
        "STAFF_CITY": "string",
        "STAFF_COUNTRY": "string",
        "STAFF_CONTACT_NUMBER": "string",
        "STAFF_CREATION_DATE": "timestamp_ntz",
    },
    "order_dimension": {
        "ORDER_ID": "string",
        "ORDER_ESTIMATED_ARRIVAL": "string",
        "ORDER_TRANSACTION_DATE": "timestamp_ntz",
        "ORDER_DELAYS_IN_DAYS": "int",
        "ORDER_AVAILED": "string",
    },
    FACT_TABLE: {
        "ORDER_ID": "string",
        "PRODUCT_ID": "string",
        "PRODUCT_NAME": "string",
        "USER_ID": "string",
        "MERCHANT_ID": "string",
        "STAFF_ID": "string",
        "CAMPAIGN_ID": "string",
        "PRODUCT_PRICE": PRICE_TYPE,
        "QUANTITY": "string",
    },
}


def get_id_column(table: str) -> str:
    """Return the name of a dimension's id column, or ``ORDER_ID`` for the fact table."""
    return next(iter(MART_SCHEMAS[table]))


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Upper-case every column name and add ``prefix`` if missing, e.g. name becomes USER_NAME."""
    return df.toDF(*(prefix + name.upper().removeprefix(prefix) for name in df.columns))
