"""Re-keying of user ids shared by several customers, and reporting of unused id ranges."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.text import first_digit_run, first_number
from martsmith.operators.duplicates import with_first_occurrence
from martsmith.operators.joins import union_by_name
from martsmith.operators.rekeying import (
    FIVE_DIGIT_NUMBERS,
    find_unused_ranges,
    assign_unused_numbers,
)
from martsmith.session import concurrently, materialize
from martsmith.sinks.tables import Store
from martsmith.sources.feeds import Feeds
from martsmith.star.users import PERSON_KEY, USER_FEEDS, USER_PREFIX, rekey_users

log = logging.getLogger(__name__)


def build_crosswalk(profiles: DataFrame, id_sources: Iterable[DataFrame]) -> DataFrame:
    """Map each person to a unique id, resolving collisions with numbers unused in ``id_sources``."""
    persons = (
        profiles.filter(F.col("user_id").isNotNull())
        .groupBy(*PERSON_KEY)
        .agg(F.min("row_no").alias("first_row_no"))
    )
    persons = materialize(
        with_first_occurrence(persons, "holder", ["user_id"], "first_row_no")
    )
    collisions = persons.filter(F.col("holder").isNotNull())
    id_number = first_digit_run(F.col("user_id")).try_cast("long").alias("number")
    used_numbers = union_by_name(df.select(id_number) for df in id_sources)
    rekeyed = assign_unused_numbers(
        collisions, "first_row_no", used_numbers, FIVE_DIGIT_NUMBERS.start
    )
    new_id = F.concat(F.lit(USER_PREFIX), F.col("number").cast("string"))
    return union_by_name([persons.filter(F.col("holder").isNull()), rekeyed]).select(
        "first_row_no",
        F.col("user_id").alias("old_user_id"),
        "name",
        F.coalesce(new_id, "user_id").alias("new_user_id"),
    )


def user_ids_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key each user feed independently, giving duplicate ids unused five-digit numbers.

    The first occurrence keeps its id. Returns one row per input row of the three feeds. A feed
    with more duplicates than unused numbers is left unchanged, with a warning;
    ``user_id_crosswalk`` has no such limit.
    """
    feeds = Feeds(spark, data_dir)

    def rekey_feed(feed: str) -> DataFrame:
        df, is_unique = rekey_users(feeds[feed])
        log.info(
            "%s: ids are %s after re-keying",
            feed,
            "unique" if is_unique else "not unique",
        )
        return df.select(
            F.lit(feed).alias("feed"),
            "row_no",
            F.col("user_id").alias("old_user_id"),
            F.col("new_id").alias("new_user_id"),
            "rekeyed",
        )

    return union_by_name(
        concurrently(spark, *(partial(rekey_feed, feed) for feed in USER_FEEDS))
    )


def user_id_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a single crosswalk for all feeds that maps (id, name) to a unique user id.

    The first person with a shared id keeps it. The others are assigned, in feed order, the smallest
    numbers from 10000 up that appear in no user feed or order, with no limit on digits.
    """
    profiles, *other_feeds = Feeds(spark, data_dir).open(*USER_FEEDS, "order_data")
    crosswalk = build_crosswalk(profiles, [profiles, *other_feeds])
    return Store(spark, output_dir)["user_id_crosswalk"].replace(crosswalk)


def unused_user_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of id numbers that are unused in all user feeds and free for re-keying.

    The ranges cover the five-digit numbers and extend to the largest number in use.
    """
    id_number = first_number(F.col("user_id")).alias("number")
    feeds = Feeds(spark, data_dir).open(*USER_FEEDS)
    return find_unused_ranges(union_by_name(feed.select(id_number) for feed in feeds))
