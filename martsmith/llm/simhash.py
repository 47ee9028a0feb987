"""Near-duplicate detection using Hamming distance between SimHash fingerprints of word shingles.

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs no more to
compare than a single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.arrays import let
from martsmith.llm.batches import chunks, list_offsets, segment_sums
from martsmith.llm.corpus import (
    ascii_lower,
    index_range,
    row_key,
    with_computed_once,
    words,
)
from martsmith.llm.hamming_trie import find_hamming_edges
from martsmith.operators.components import connected_components
from martsmith.operators.joins import lookup_join
from martsmith.session import materialize

HASHES_PER_CHUNK = 1 << 16


def shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Return the XXH64 of each shingle of ``shingle_size`` words, ASCII-lowercased and space-joined.

    Shorter texts produce a single shingle. Null text or text with no words produces none.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = (F.get(tokens, start + offset) for offset in range(shingle_size))
            return F.xxhash64(F.concat_ws(" ", *shingle))

        num_words = F.size(tokens)
        num_shingles = F.greatest(
            num_words - shingle_size + 1, F.least(num_words, F.lit(1))
        )
        return F.transform(index_range(num_shingles), hash_shingle_at)

    return let(words(ascii_lower(F.coalesce(text, F.lit("")))), hash_shingles)


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, the strict bitwise majority of ``shingle_hashes``."""

    @F.arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = batch.value_lengths().to_numpy()
            yield from map(_majority_bits, chunks(batch, sizes, HASHES_PER_CHUNK))

    texts_df = docs.select(row_key().alias("key"), "text")
    hashes_df = with_computed_once(
        texts_df, "hashes", shingle_hashes(F.col("text"), shingle_size)
    )
    return hashes_df.select("key", simhash_udf("hashes").alias("fingerprint"))


def simhash_components(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Null and empty texts share fingerprint 0. Duplicate rows
    and null ids are preserved; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    members_df = _assign_components(docs, shingle_size, max_distance).select(
        "key.doc_id", "fingerprint", "group"
    )
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest id in each ``simhash_components`` cluster, with all its columns.

    Null ids sort last. Ties on id are broken by a content hash, and identical rows are
    deduplicated.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    components = _assign_components(docs, shingle_size, max_distance).groupBy("group")
    canonical_keys_df = components.agg(F.min_by("key", sort_key).alias("key")).select(
        "key"
    )
    # Cast to the exact type of the materialized keys so the aggregation and join share one shuffle.
    key = row_key().cast(canonical_keys_df.schema["key"].dataType)
    row = F.struct("*")
    keyed_df = docs.select(key, row, F.xxhash64(F.to_json(row.dropFields("text"))))
    grouped_by_key = keyed_df.toDF("key", "row", "tie").groupBy("key")
    deduplicated_df = grouped_by_key.agg(F.min_by("row", "tie").alias("row"))
    return deduplicated_df.join(canonical_keys_df, "key", "left_semi").select("row.*")


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (its component's canonical fingerprint)."""
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_size))
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    components_df = connected_components(find_hamming_edges(distinct_df, max_distance))
    joined_df = lookup_join(
        fingerprints_df, components_df.toDF("fingerprint", "group"), ["fingerprint"]
    )
    return materialize(
        joined_df.withColumn("group", F.coalesce("group", "fingerprint"))
    )


def _majority_bits(lists: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each hash list, packing two 32-bit counters into each long."""
    hashes = lists.flatten().to_numpy().view(np.uint64)
    offsets = list_offsets(lists)
    thresholds = np.diff(offsets) // 2
    fingerprints = np.zeros(len(lists), np.uint64)
    for bit in range(32):
        bit_counts = segment_sums(hashes >> bit & 0x1_0000_0001, offsets, np.uint64)
        fingerprints |= (bit_counts & 0xFFFF_FFFF > thresholds).astype(np.uint64) << bit
        fingerprints |= (bit_counts >> 32 > thresholds).astype(np.uint64) << (bit + 32)
    return pa.array(fingerprints.view(np.int64))
