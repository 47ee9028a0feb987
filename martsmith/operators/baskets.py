"""Count item co-occurrences in baskets without shuffling a row per pair.

As in parallel FP-growth (Li et al., RecSys 2008), items are encoded in ascending frequency order,
and a basket becomes one array per item, holding only the more frequent items. This spreads a large
basket across many tasks. Codes are unique within an array, so the catalogue size bounds its length.

A pair that occurs in n baskets must occur outside any n - 1 of them. The n - 1 largest baskets are
therefore never exploded into pairs: they are only checked for candidates from the other baskets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import skew_join
from martsmith.operators.numbering import number_rows
from martsmith.session import concurrently, materialize, get_shuffle_partitions

# Membership in the largest baskets is stored in a single integer bitmask.
MASK_BITS = 63


def find_frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int
) -> DataFrame:
    """Find the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    Includes basket counts per pair (``shared``) and item (``baskets_a``, ``baskets_b``), and
    ``lift``.
    """
    basket_items = materialize(
        df.select(basket_col, item_col).toDF("basket", "item").dropna()
    )
    by_frequency = number_rows(
        materialize(basket_items.groupBy("item").count()), ["count", "item"]
    ).rows
    code = F.when(F.col("count") >= min_baskets, F.col("position").cast("int"))
    codes = materialize(by_frequency.select("item", code.alias("code")))
    baskets = materialize(
        basket_items.join(codes, "item")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
    )

    by_size = baskets.orderBy(F.size("codes").desc()).select("basket")
    basket_count, largest = concurrently(
        df.sparkSession,
        baskets.count,
        partial(by_size.take, min(min_baskets - 1, MASK_BITS)),
    )
    bits = [
        F.when(F.col("basket") == row.basket, 1 << bit)
        for bit, row in enumerate(largest)
    ]
    flagged = baskets.withColumn("bit", F.coalesce(*bits, F.lit(0)).cast("long"))
    item_stats = (
        flagged.select(F.explode("codes").alias("code"), "bit")
        .groupBy("code")
        .agg(F.count("*").alias("baskets"), F.bit_or("bit").alias("in_largest"))
        .join(codes, "code")
        .select("code", F.struct("item", "baskets", "in_largest"))
    )

    pairs = (
        explode_item_pairs(flagged.filter(F.col("bit") == 0))
        .groupBy("one", "other")
        .count()
    )
    for side in ("one", "other"):
        pairs = skew_join(pairs, item_stats.toDF(side, f"{side}_item"), [side])
    item_a = F.least("one_item", "other_item")
    item_b = F.greatest("one_item", "other_item")
    shared_mask = F.col("one_item.in_largest").bitwiseAND(
        F.col("other_item.in_largest")
    )
    support_count = F.col("count") + F.bit_count(shared_mask)
    count_product = item_a["baskets"].cast("double") * item_b["baskets"]
    return pairs.filter(support_count >= min_baskets).select(
        item_a["item"].alias("item_a"),
        item_b["item"].alias("item_b"),
        support_count.alias("shared"),
        item_a["baskets"].alias("baskets_a"),
        item_b["baskets"].alias("baskets_b"),
        (support_count.cast("double") * basket_count / count_product).alias("lift"),
    )


def explode_item_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each basket into pairs of a code ``one`` and a more frequent code ``other``.

    The arrays are repartitioned by item and salted by basket, so a hot item is spread across all
    tasks, each of which can partially aggregate its pairs before the shuffle.
    """
    more_frequent = F.slice("codes", F.col("place") + 2, F.size("codes"))
    return (
        baskets.select("basket", "codes", F.posexplode("codes").alias("place", "one"))
        .filter(F.col("place") + 1 < F.size("codes"))
        .select("one", more_frequent.alias("others"), F.hash("basket").alias("salt"))
        .repartition(get_shuffle_partitions(baskets.sparkSession), "one", "salt")
        .select("one", F.explode("others").alias("other"))
    )
