"""Mix sources to target weights using Poisson sampling.

Each source has a sampling rate: the expected number of copies per document needed to reach its
target weight. A document's copy count is drawn from a Poisson distribution with that mean, seeded
by a hash of the document, so the result is independent of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.copies import explode_copies
from martsmith.llm.corpus import (
    alias_passthrough_columns,
    text_or_empty,
    with_computed_once,
)
from martsmith.operators.joins import lookup_join
from martsmith.session import materialize, get_shuffle_partitions


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Map source names to unnormalized target weights. Unlisted sources get ``default_weight``."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return F.coalesce(*weight_exprs, F.lit(default_weight)).cast("double")


def tempered_weights(exponent: float) -> Column:
    """Weight each source by ``size ** exponent``: 1 is proportional to size and 0 is uniform."""
    return F.pow("size", F.lit(exponent))


def compute_sampling_rates(
    docs: DataFrame, weights: Column, epochs: float = 1.0
) -> DataFrame:
    """Return the ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    A document's size is its length in code points plus one for the terminator, so empty and null
    texts have size 1. The target mix is ``epochs`` times the corpus size. Null is treated as its
    own source. Weights are normalized over the sources present; if all are 0, all rates are 0.
    """
    sizes_df = docs.groupBy("source").agg(
        F.sum(F.length(text_or_empty()) + 1).alias("size")
    )
    sources_df = materialize(sizes_df.withColumn("weight", weights))
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sources_df.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Column, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample documents at the rates from ``compute_sampling_rates`` and shuffle them globally.

    Returns the input columns plus ``copy``, a zero-based copy index, and ``shuffle_key``, the
    global sort key. Existing columns with those names are overwritten. Rows with equal ``doc_id``
    and ``text``, including nulls, get the same random draw and shuffle keys. Empty input produces
    empty output.
    """
    rates_df = compute_sampling_rates(docs, weights, epochs).select("source", "rate")
    (max_rate,) = rates_df.agg(F.max("rate")).first()
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    seeded_df, passthrough_cols = alias_passthrough_columns(
        docs, {"source": "source", "seed": doc_hash}, ["copy", "shuffle_key"]
    )
    draws_df = with_computed_once(
        lookup_join(seeded_df, rates_df, ["source"], null_safe=True),
        "draw",
        _hash_to_unit_interval(F.col("seed")),
    )
    copy_counts_df = with_computed_once(
        draws_df, "copies", poisson_quantile(F.col("draw"), F.col("rate"))
    )
    sampled_df = (
        explode_copies(copy_counts_df, max_rate or 0)
        .withColumn("shuffle_key", F.xxhash64("seed", "copy"))
        .select(*passthrough_cols, "copy", "shuffle_key")
    )
    # Keys are uniform, so equal-width ranges balance the partitions without a sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = (_hash_to_unit_interval(F.col("shuffle_key")) * num_partitions).cast(
        "int"
    )
    return sampled_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    The PMF is computed in log space because P(0) underflows for means above 745. The search stops
    at ``mean + 10 * sqrt(mean) + 20``, beyond which the tail is negligible in double precision.
    """

    def build_state(count: Column, log_pmf: Column, prev_cdf: Column) -> Column:
        cdf = (prev_cdf + F.exp(log_pmf)).alias("reached")
        return F.struct(count.alias("count"), log_pmf.alias("log_mass"), cdf)

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(
            count, acc["log_mass"] + F.log(mean / count), acc["reached"]
        )
        return F.when(acc["reached"] < probability, next_state).otherwise(acc)

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20))
    return F.aggregate(
        counts, build_state(F.lit(0).cast("long"), -mean, F.lit(0.0)), update_state
    )["count"]


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_value, 16) + 2**47 + 0.5) / 2**48
