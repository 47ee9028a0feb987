"""The transaction fact table: order lines joined to bridge, order and campaign rows.

Nothing is deduplicated here, so a duplicate row in any of the four inputs fans out the order's
lines. Any of the inputs may also be skewed on ``order_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.operators.codes import DictionaryEncoder
from martsmith.operators.joins import force_shuffle, skew_join, with_missing_keys
from martsmith.operators.skew import has_hot_key, has_hot_key_among_distinct
from martsmith.session import concurrently
from martsmith.star.bridge import ASSIGNMENT_COLUMNS
from martsmith.star.schemas import FACT_TABLE, MART_SCHEMAS

ORDER_KEY = ["order_id"]
PRODUCT = ["product_id", "product_name", "product_price"]


class LineProfile(NamedTuple):
    """A product encoder for the cleaned lines, and whether they are skewed on ``order_id``."""

    products: DictionaryEncoder
    has_huge_order: bool


def profile_lines(lines: DataFrame) -> LineProfile:
    """Profile the lines for the fact build. Pass stored lines to avoid recomputing them."""
    results = concurrently(
        lines.sparkSession,
        lambda: DictionaryEncoder(lines, PRODUCT),
        lambda: has_hot_key([lines], ORDER_KEY),
    )
    return LineProfile(*results)


def build_fact(
    lines: DataFrame,
    bridge: DataFrame,
    orders: DataFrame,
    campaign_use: DataFrame,
    profile: LineProfile | None = None,
) -> DataFrame:
    """Build the full fact table, joining order-level tables first so the lines are joined once.

    With a ``profile``, product columns are dictionary-encoded for the shuffle, and the joined
    order-level rows keep their partitioning unless there is a hot key.
    """
    order_inputs = bridge, [orders.select("order_id", "user_id")], campaign_use
    if profile is None:
        return _select_fact_columns(_with_order_keys(lines, *order_inputs))
    joined = _with_order_keys(
        profile.products.encode(lines), *order_inputs, profile.has_huge_order
    )
    return _select_fact_columns(profile.products.decode(joined))


def build_unclaimed_fact(
    lines: DataFrame, bridge: DataFrame, campaign_use: DataFrame
) -> DataFrame:
    """Build the fact rows without ``user_id``, so incoming orders only need ``join_orders``."""
    return _with_order_keys(lines, bridge, [], campaign_use)


def join_orders(
    partial_fact: DataFrame, orders: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the fact rows for ``orders``, with the ``carried`` passthrough columns appended."""
    order_users = orders.select("order_id", "user_id", *carried)
    return _select_fact_columns(partial_fact.join(order_users, ORDER_KEY), carried)


def _with_order_keys(
    lines: DataFrame,
    bridge: DataFrame,
    extra_tables: Sequence[DataFrame],
    campaign_use: DataFrame,
    lines_may_be_skewed: bool = True,
) -> DataFrame:
    """Inner join the lines to the bridge and ``extra_tables``, and left join their campaigns.

    Lines already partitioned by ``order_id`` are not reshuffled. The more expensive join plans,
    whose skewed partitions Spark can split, are used only if an order-level table has a hot key.
    """
    campaigns = campaign_use.select("order_id", "campaign_id")
    required_tables = [bridge.select(*ASSIGNMENT_COLUMNS), *extra_tables]
    assignments, *keyed_tables = (
        table.dropna(subset=ORDER_KEY) for table in [bridge, *extra_tables, campaigns]
    )
    keys_are_skewed = has_hot_key(
        keyed_tables, ORDER_KEY
    ) or has_hot_key_among_distinct(assignments, ORDER_KEY)
    if keys_are_skewed:
        keys = with_missing_keys(campaigns, required_tables[-1], ORDER_KEY)
        for table in reversed(required_tables):
            keys = skew_join(force_shuffle(table, ORDER_KEY), keys, ORDER_KEY)
        lines = force_shuffle(lines, ORDER_KEY)
    else:
        keys = reduce(lambda left, right: left.join(right, ORDER_KEY), required_tables)
        keys = keys.join(campaigns, ORDER_KEY, "left")
    keys = keys.withColumn("campaign_id", standards.campaign_id(F.col("campaign_id")))
    if keys_are_skewed or lines_may_be_skewed:
        return skew_join(lines, keys, ORDER_KEY)
    return lines.join(keys, ORDER_KEY)


def _select_fact_columns(df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    fact_columns = [
        F.col(name.lower()).alias(name) for name in MART_SCHEMAS[FACT_TABLE]
    ]
    return df.select(*fact_columns, *carried)
