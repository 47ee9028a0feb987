"""Customer identity resolution across feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import parse_time
from martsmith.operators.components import (
    connected_components,
    edges_from_shared_values,
)
from martsmith.operators.counting import count_by_source
from martsmith.operators.joins import as_of_join, lookup_join, skew_join, union_by_name
from martsmith.session import concurrently, materialize
from martsmith.sinks.tables import Store
from martsmith.sources.feeds import Feeds
from martsmith.star.fact import build_fact
from martsmith.star.mart import Mart
from martsmith.star.schemas import FACT_TABLE
from martsmith.star.users import PERSON_KEY, USER_FEEDS, rekey_users


def resolve_order_users(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match each order row to the latest profile for its user id as of the order time.

    Falls back to the id's first profile if none existed yet or a timestamp is missing.
    """
    fallbacks = profiles.groupBy("user_id").agg(
        F.count("*").alias("candidate_count"), F.min("row_no").alias("profile_row_no")
    )
    dated_profiles = (
        profiles.groupBy("user_id", parse_time(F.col("creation_date")).alias("time"))
        .agg(F.min("row_no").alias("profile_row_no"))
        .filter(F.col("time").isNotNull())
    )
    candidates = skew_join(
        dated_profiles, fallbacks.drop("profile_row_no"), ["user_id"]
    )
    # Fallback rows have a null timestamp, so they apply until the id's first dated profile.
    versions = union_by_name(
        [
            candidates.withColumn("match_kind", F.lit("as_of")),
            fallbacks.withColumn("match_kind", F.lit("first")),
        ]
    )
    events = orders.select(
        "row_no",
        "order_id",
        "user_id",
        parse_time(F.col("transaction_date")).alias("time"),
    )
    return as_of_join(
        events, materialize(versions), ["user_id"], "time", "row_no"
    ).select(
        "row_no",
        "order_id",
        "user_id",
        F.coalesce("candidate_count", F.lit(0)).alias("candidate_count"),
        "profile_row_no",
        F.coalesce("match_kind", F.lit("none")).alias("match_kind"),
    )


def remap_order_user_ids(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map each order row to its re-keyed user id. Unmatched orders keep their original user id."""
    resolved, rekeyed = concurrently(
        orders.sparkSession,
        lambda: resolve_order_users(orders, profiles),
        lambda: rekey_users(profiles),
    )
    new_ids = rekeyed.rows.filter("rekeyed").select("row_no", "new_id")
    joined = lookup_join(
        resolved, new_ids.toDF("profile_row_no", "new_id"), ["profile_row_no"]
    )
    return joined.select("order_id", F.coalesce("new_id", "user_id").alias("user_id"))


def find_mismatches(
    profiles: DataFrame, cards: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return the (id, name) pairs that don't appear exactly once in each of the three feeds."""
    sources = {"profile_rows": profiles, "card_rows": cards, "job_rows": jobs}
    counts = count_by_source(sources, PERSON_KEY).withColumn(
        "plain_name", F.trim(F.lower("name"))
    )
    name_variants = (
        counts.groupBy("user_id", "plain_name")
        .agg((F.count("*") > 1).alias("has_other_spelling"))
        .filter("has_other_spelling")
    )
    mismatches = counts.filter((F.least(*sources) != 1) | (F.greatest(*sources) != 1))
    flagged = lookup_join(
        mismatches, name_variants, ["user_id", "plain_name"], null_safe=True
    )
    return flagged.drop("plain_name").fillna({"has_other_spelling": False})


def cluster_users(profiles: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each user id with the minimum id and the size of its connected component."""
    device = F.concat(F.lit("device "), "device_address").alias("link")
    card = F.concat(F.lit("card "), F.col("credit_card_number").cast("string")).alias(
        "link"
    )
    memberships = union_by_name(
        [profiles.select("user_id", device), cards.select("user_id", card)]
    )
    links = memberships.filter(F.col("user_id").isNotNull())
    components = connected_components(
        edges_from_shared_values(links, "user_id", "link")
    )
    members = materialize(components.toDF("user_id", "component"))
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered_users = skew_join(members, clusters, ["component"])
    return (
        links.select("user_id")
        .distinct()
        .join(clustered_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("cluster_id", "user_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def order_user_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to a profile, disambiguating user ids shared by several customers.

    Returns one row per order row. ``match_kind`` is 'as_of' for the latest profile as of the order
    time, 'first' for a fallback to the id's first profile, and 'none' otherwise.
    """
    return resolve_order_users(*Feeds(spark, data_dir).open("order_data", "user_data"))


def fact_with_resolved_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Write the fact table with user ids remapped to match the user dimension.

    Orders carry the original shared id, so the base fact table attributes all sales to the first
    customer with that id and none to re-keyed customers. This job attributes each order to the
    latest profile for its user id as of the order time.
    """
    mart = Mart(spark, data_dir, mart_dir)
    (lines, bridge, _, campaign_usage), orders = concurrently(
        spark,
        lambda: mart.inputs(FACT_TABLE),
        lambda: materialize(
            remap_order_user_ids(*mart.open("order_data", "user_data"))
        ),
    )
    fact = build_fact(lines, bridge, orders, campaign_usage)
    return Store(spark, output_dir)["fact_with_resolved_users"].replace(fact)


def user_feed_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who may be dropped from the user dimension because the feeds are inconsistent.

    Returns one row per (id, name) that doesn't appear exactly once in each of the profile, card
    and job feeds. ``has_other_spelling`` flags names that differ from another name for the same id
    only in case or leading and trailing spaces.
    """
    return find_mismatches(*Feeds(spark, data_dir).open(*USER_FEEDS))


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids that are transitively linked by a shared device or card.

    A cluster represents a household or one person with several accounts. Returns one row per id,
    with the minimum id and the size of its cluster.
    """
    return cluster_users(*Feeds(spark, data_dir).open("user_data", "user_credit_card"))
