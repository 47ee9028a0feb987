"""Exact edit-distance joins that avoid comparing all pairs.

Candidate pairs are generated by matching signatures, then verified against the full strings.
Distances are measured in code points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.arrays import array_literal
from martsmith.operators.joins import skew_join
from martsmith.session import get_shuffle_partitions

# Characters per chunk. The text outside a chunk is hashed once and reused for all edits within it.
_CHUNK_CHARS = 64


def find_one_edit_pairs(
    df: DataFrame, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the pairs ``text_a`` < ``text_b`` in each group with an edit distance of exactly 1.

    ``df`` must be deduplicated. Each string gets one signature per wildcard position: at every
    character and in every gap. Two strings share a signature exactly when they are one edit apart,
    so the cost scales with text length and output size, even in a huge group of similar strings.
    """
    keyed = df.select(
        *group_cols, text_col, F.xxhash64(*group_cols, text_col).alias("_id")
    )
    # A signature is shared by at most one string per character that can fill its wildcard.
    signature_groups = (
        _wildcard_signatures(keyed, text_col, group_cols)
        .groupBy("_signature")
        .agg(F.collect_list("_id").alias("_ids"))
        .filter(F.size("_ids") > 1)
    )
    candidates = (
        signature_groups.select(F.explode("_ids").alias("_id"), "_ids")
        .select("_id", F.explode("_ids").alias("_other"))
        .distinct()
    )
    right_texts = keyed.select(
        F.col("_id").alias("_other"),
        F.struct(*group_cols).alias("_group"),
        F.col(text_col).alias("text_b"),
    )
    pairs = skew_join(candidates, keyed.withColumnRenamed(text_col, "text_a"), ["_id"])
    return (
        skew_join(pairs, right_texts, ["_other"])
        .filter(
            (F.col("text_a") < F.col("text_b"))
            & (F.struct(*group_cols) == F.col("_group"))
        )
        .filter(F.levenshtein("text_a", "text_b", 1) == 1)
        .select(*group_cols, "text_a", "text_b")
    )


def _wildcard_signatures(
    keyed: DataFrame, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    text, length = F.col(text_col), F.length(text_col)
    start = F.col("_start")
    mask_width = F.col("_hidden")
    # The data grows about 100x here, so use more partitions than Spark would pick for the input.
    # The wildcard masks one character (a substitution) or none (an insertion).
    chunks = (
        keyed.repartition(get_shuffle_partitions(keyed.sparkSession), "_id")
        .withColumn("_hidden", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(mask_width <= length)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(0), length - mask_width, F.lit(_CHUNK_CHARS))),
        )
        .select(
            "_id",
            "_hidden",
            F.substr(text, start + 1, _CHUNK_CHARS - 1 + mask_width).alias("_stretch"),
            F.xxhash64(
                *group_cols,
                F.left(text, start),
                F.substr(text, start + _CHUNK_CHARS + mask_width),
            ).alias("_outside"),
        )
    )
    chunk, offset = F.col("_stretch"), F.col("_at")
    max_offset = F.length(chunk) - mask_width
    positions = chunks.withColumn("_at", F.explode(F.sequence(F.lit(0), max_offset)))
    signature = F.xxhash64(
        "_outside", F.left(chunk, offset), F.substr(chunk, offset + mask_width + 1)
    )
    return positions.select("_id", signature.alias("_signature"))


def find_nearest_text(
    queries: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``label`` and edit ``distance`` of the nearest ``target`` for each ``query``.

    Ties are broken by the smallest label. Queries with no match within ``max_distance`` are omitted.
    Targets are split into ``max_distance + 1`` segments, so a matching query must contain one of
    them unchanged and near its original position (Li, Deng, Wang and Feng, VLDB 2011).
    """
    num_segments = max_distance + 1
    query, target = F.col("query"), F.col("target")

    def hash_segment(
        text: Column, target_length: Column, segment: Column, shift: Column
    ) -> Column:
        start, end = (
            (target_length * bound / num_segments).cast("int")
            for bound in (segment, segment + 1)
        )
        return F.xxhash64(
            target_length, segment, F.substr(text, start + shift + 1, end - start)
        )

    # At least one unchanged segment has no more edits before it than segments before it, and
    # likewise after it. This limits the shifts that need to be probed.
    probes = [
        {"longer": length_diff, "part": segment, "shift": shift}
        for length_diff in range(-max_distance, num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    probe_cols = F.inline(
        array_literal(probes, "array<struct<longer:int,part:int,shift:int>>")
    )
    query_key = hash_segment(
        query, F.length(query) - F.col("longer"), F.col("part"), F.col("shift")
    )
    query_probes = queries.select("query", probe_cols).select(
        "query", query_key.alias("key")
    )

    segments = targets.withColumn("part", F.explode(F.lit(list(range(num_segments)))))
    target_key = hash_segment(target, F.length(target), F.col("part"), F.lit(0))
    target_index = segments.select("target", "label", target_key.alias("key"))
    distance = F.levenshtein(query, target, max_distance)
    return (
        query_probes.join(target_index, "key")
        .filter(distance >= 0)
        .groupBy("query")
        .agg(F.min(F.struct(distance.alias("distance"), "label")).alias("best"))
        .select("query", "best.label", "best.distance")
    )
