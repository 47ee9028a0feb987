"""The user dimension, built from the customer profile, credit card and job feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.times import parse_time
from martsmith.operators.duplicates import keep_first
from martsmith.operators.joins import semi_join, natural_join, skew_join
from martsmith.operators.rekeying import RekeyResult, rekey_duplicates
from martsmith.session import concurrently
from martsmith.star.schemas import MART_SCHEMAS, prefix_columns

USER_FEEDS = ("user_data", "user_credit_card", "user_job")
USER_PREFIX = "USER"

# User ids are not unique, so the key also includes the name.
PERSON_KEY = ["user_id", "name"]


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Parse profile dates and standardise streets, cities and countries."""
    return profiles.withColumns(
        {
            "creation_date": parse_time(F.col("creation_date")),
            "birthdate": parse_time(F.col("birthdate")),
            "street": standards.street(F.col("street")),
            "city": standards.city(F.col("city")),
            "country": standards.user_country(F.col("country")),
        }
    )


def clean_cards(cards: DataFrame) -> DataFrame:
    """Restore leading zeros in credit card numbers."""
    number_column = "credit_card_number"
    return cards.withColumn(number_column, standards.card_number(F.col(number_column)))


def clean_jobs(jobs: DataFrame) -> DataFrame:
    """Fill in the job level for students."""
    return jobs.withColumn(
        "job_level", standards.fill_job_level(F.col("job_title"), F.col("job_level"))
    )


def rekey_users(feed: DataFrame) -> RekeyResult:
    """Assign an unused five-digit id to each occurrence of a user id after its first in a feed."""
    return rekey_duplicates(feed, "user_id", "row_no", USER_PREFIX)


def join_user_feeds(
    profiles: DataFrame, cards: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Inner join profiles to each user's first card and first job, then clean the result."""
    first_cards = keep_first(cards, PERSON_KEY, ["row_no"]).drop("row_no")
    first_jobs = keep_first(jobs, PERSON_KEY, ["row_no"]).drop("row_no")
    users = skew_join(profiles, natural_join(first_cards, first_jobs), PERSON_KEY)
    return clean_jobs(clean_cards(clean_profiles(users)))


def build_users(profiles: DataFrame, cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build the user dimension, with each profile's feed row number as ``source_row_no``.

    Cards and jobs are joined on the original id, so re-keyed users keep them.
    """
    users = join_user_feeds(rekey_users(profiles).rows, cards, jobs)
    return _to_user_dimension(_apply_rekeyed_ids(users))


def build_users_by_feed(
    profiles: DataFrame, cards: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Build the user dimension by re-keying each feed independently before joining."""
    tasks = [partial(rekey_users, feed) for feed in (profiles, cards, jobs)]
    rekeyed = concurrently(profiles.sparkSession, *tasks)
    return _to_user_dimension(
        join_user_feeds(*(_apply_rekeyed_ids(feed.rows) for feed in rekeyed))
    )


def user_details(profiles: DataFrame, cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the user dimension rows without ids, avoiding the cost of re-keying."""
    return _to_user_dimension(join_user_feeds(profiles, cards, jobs)).drop(
        "source_row_no", "USER_ID"
    )


def first_holders(profiles: DataFrame, cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the user dimension rows built from the first profile for each user id."""
    first_profiles = keep_first(profiles, ["user_id"], ["row_no"])
    return _to_user_dimension(join_user_feeds(first_profiles, cards, jobs))


def users_with_own_ids(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the dimension rows that weren't re-keyed, the only ones an order can reference.

    Newly assigned ids never appear in the profiles. If the id range was exhausted, all rows match.
    """
    return semi_join(
        users, profiles.withColumnRenamed("user_id", "USER_ID"), ["USER_ID"]
    )


def _apply_rekeyed_ids(rekeyed: DataFrame) -> DataFrame:
    return rekeyed.withColumn("user_id", F.col("new_id")).drop("new_id", "rekeyed")


def _to_user_dimension(users: DataFrame) -> DataFrame:
    return prefix_columns(users, "USER_").select(
        F.col("USER_ROW_NO").alias("source_row_no"), *MART_SCHEMAS["user_dimension"]
    )
