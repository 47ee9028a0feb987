"""Jobs that clean the master data and publish the five dimensions derived from it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.counting import check_unique, compare_row_counts
from martsmith.session import concurrently, materialize
from martsmith.sinks.tables import Store
from martsmith.sinks.warehouse import Warehouse
from martsmith.sources.feeds import Feeds
from martsmith.star import users
from martsmith.star.mart import Mart, publish

log = logging.getLogger(__name__)


def campaign_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build and publish the campaign dimension from marketing's tab-separated exports.

    Each accepted record produces one row, with its discount unit normalised to '%'. A default
    'No Campaign' member is added so that every fact row has a campaign. Malformed files and
    records are quarantined in ``campaign_records``.
    """
    mart = Mart(spark, data_dir)
    store = Store(spark, output_dir)
    mart.rebuild("campaign_records", store)
    return mart.rebuild("campaign_dimension", store, warehouse)


def product_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build and publish the product dimension from the catalogue.

    Order lines join on product name, so only the first listing per title-cased name is kept, with
    a standardised type and a price to two decimal places. An ID already used by an earlier product
    is incremented by one.
    """
    return Mart(spark, data_dir).rebuild(
        "product_dimension", Store(spark, output_dir), warehouse
    )


def user_profiles_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the dates, streets, cities and countries of all customer profiles.

    All rows and IDs are preserved. Unparseable dates become null.
    """
    return users.clean_profiles(Feeds(spark, data_dir)["user_data"])


def user_cards_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the leading zeros that card numbers lost when stored as integers.

    All rows are preserved. Numbers are zero-padded to ten-character strings and never truncated.
    """
    return users.clean_cards(Feeds(spark, data_dir)["user_credit_card"])


def user_jobs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the job level of students, so that reports can group every customer by level.

    All rows are preserved. Only rows with the exact title 'Student' and a null level are changed.
    """
    return users.clean_jobs(Feeds(spark, data_dir)["user_job"])


def user_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build and publish the user dimension from the profile, card and job feeds.

    There is one row per profile that matches a card and a job on ID and name. Duplicate IDs after
    the first are replaced with unused five-digit IDs; if too few remain, no IDs change and a warning
    is logged. ``source_row_no`` identifies the source profile and is returned but not published.
    """
    dimension = materialize(Mart(spark, data_dir)["user_dimension"])
    _, id_check = concurrently(
        spark,
        lambda: publish(
            "user_dimension", dimension, Store(spark, output_dir), warehouse
        ),
        check_unique(dimension, "USER_ID").first,
    )
    log.info(
        "user_dimension: USER_ID is %s",
        "unique" if id_check.is_unique else "not unique",
    )
    return dimension


def user_dimension_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from independently re-keyed feeds.

    This simulates departments fixing duplicate IDs without coordination: a customer assigned
    different IDs in different feeds is dropped by the join. Compare the result with
    ``user_dimension`` to find the dropped customers. Nothing is written.
    """
    return users.build_users_by_feed(*Feeds(spark, data_dir).open(*users.USER_FEEDS))


def merchants_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all merchants, with or without orders.

    Four-digit IDs are padded to five digits, and the first record per ID is kept. Names, addresses
    and phone numbers are normalised, and mojibake in country names is repaired.
    """
    return Mart(spark, data_dir)["merchants_clean"]


def merchant_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build and publish the merchant dimension from cleaned merchants with at least one order.

    Logs the row counts before and after deduplication.
    """
    mart = Mart(spark, data_dir)
    dimension, counts = concurrently(
        spark,
        lambda: mart.rebuild("merchant_dimension", Store(spark, output_dir), warehouse),
        lambda: compare_row_counts(
            mart["merchant_data"], mart["merchants_clean"]
        ).first(),
    )
    log.info(
        "merchant_dimension: %d records before and %d after dropping repeats",
        counts.rows_before,
        counts.rows_after,
    )
    return dimension


def staff_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build and publish the staff dimension from HTML exports.

    The first record received for each staff ID is kept, so redelivered files have no effect.
    Unparseable pages are quarantined in ``staff_records``.
    """
    mart = Mart(spark, data_dir)
    store = Store(spark, output_dir)
    mart.rebuild("staff_records", store)
    return mart.rebuild("staff_dimension", store, warehouse)
