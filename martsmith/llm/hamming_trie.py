"""Find all 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Nodes at the same depth are traversed in pairs. Each differing bit adds one to a pair's distance,
and a pair that exceeds the maximum distance is pruned along with its descendants.

Spark traverses the top of the trie, where a node is just a prefix and a count, until both nodes of
a pair are small. A single task then receives the fingerprints under those nodes and finishes the
traversal. Dense regions are split further, so task input stays bounded regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import union_by_name
from martsmith.session import materialize, create_single_row_df, get_shuffle_partitions

FINGERPRINT_BITS = 64

# Number of trie levels traversed by each Spark join.
LEVELS_PER_JOIN = 4

# Maximum number of node pairs a task expands at once. Further batches are processed depth first.
PAIRS_PER_STEP = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, node_size: int = 1 << 16
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of pairs within ``max_distance``.

    ``fingerprints`` must be materialized, with distinct, non-null longs in ``fingerprint``. A task
    gets two nodes of at most ``node_size`` fingerprints and emits at most one edge per fingerprint.
    """

    def join_nodes(pair: pa.Table) -> pa.Table:
        sides = [
            np.sort(node.values.to_numpy().view(np.uint64)) for node in pair["members"]
        ]
        endpoints = find_spanning_edges(*sides, max_distance=max_distance)
        return pa.table(
            [endpoint.view(np.int64) for endpoint in endpoints], names=["a", "b"]
        )

    pairs = union_by_name(_small_node_pairs(fingerprints, max_distance, node_size))
    # The rows are few but expensive to process, so AQE must not coalesce their partitions.
    repartitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "depth", "a", "b"
    )
    return repartitioned.groupBy("depth", "a", "b").applyInArrow(
        join_nodes, "a long, b long"
    )


def _small_node_pairs(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> Iterator[DataFrame]:
    """Yield candidate pairs of small nodes by depth, as one row per node with its ``members``."""
    large_pairs = (
        create_single_row_df(fingerprints.sparkSession)
        .select("id", "id")
        .toDF("a", "b")
    )
    for depth in range(LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, LEVELS_PER_JOIN):
        prefix = F.shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth)
        prefixed = fingerprints.select(prefix.alias("node"), "fingerprint")
        pairs = materialize(
            _child_pairs(large_pairs, prefixed.groupBy("node").count(), max_distance)
        )
        is_small = F.col("size") <= node_size

        pair_nodes = F.explode(F.array_distinct(F.array("a", "b"))).alias("node")
        small_pairs = pairs.filter(is_small).select(
            F.lit(depth).alias("depth"), "a", "b", pair_nodes
        )
        members = prefixed.join(
            small_pairs.select("node").distinct(), "node", "left_semi"
        )
        member_lists = members.groupBy("node").agg(
            F.collect_list("fingerprint").alias("members")
        )
        yield small_pairs.join(member_lists, "node")

        large_pairs = pairs.filter(~is_small).select("a", "b")
        if large_pairs.isEmpty():
            return
        remaining = prefixed.join(
            large_pairs.select(pair_nodes).distinct(), "node", "left_semi"
        )
        fingerprints = materialize(remaining.select("fingerprint"))


def _child_pairs(parents: DataFrame, nodes: DataFrame, max_distance: int) -> DataFrame:
    """Expand ``parents`` to pairs ``(a, b)`` within ``max_distance``, with the larger node size."""

    def select_children(side: str) -> DataFrame:
        parent = F.shiftrightunsigned("node", LEVELS_PER_JOIN)
        return nodes.select(parent, "node", "count").toDF(
            side, f"child_{side}", f"size_{side}"
        )

    a, b = F.col("child_a"), F.col("child_b")
    is_symmetric_duplicate = (F.col("a") == F.col("b")) & (a > b)
    return (
        parents.join(select_children("a"), "a")
        .join(select_children("b"), "b")
        .filter(
            (F.bit_count(a.bitwiseXOR(b)) <= max_distance) & ~is_symmetric_duplicate
        )
        .select(a, b, F.greatest("size_a", "size_b"))
        .toDF("a", "b", "size")
    )


def find_spanning_edges(
    *sides: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the first in its component by union-find on ``find_close_pairs``."""
    values = np.concatenate(sides)
    parent = np.arange(len(values))
    for left, right in find_close_pairs(*sides, max_distance=max_distance):
        while (parent[left] != parent[right]).any():
            roots = parent[left], parent[right]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    non_roots = np.flatnonzero(parent != np.arange(len(values)))
    return values[parent[non_roots]], values[non_roots]


def find_close_pairs(
    *sides: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find pairs within ``max_distance`` in one sorted, distinct fingerprint array, or across two.

    Yields indices into the concatenated arrays. A trie node is an index range, and its children
    are the subranges whose next bit is 0 and 1.
    """
    values = np.concatenate(sides)
    zeros_before = np.zeros((FINGERPRINT_BITS, len(values) + 1), np.int32)
    for depth in range(FINGERPRINT_BITS):
        np.cumsum(
            ~values >> (FINGERPRINT_BITS - 1 - depth) & 1,
            dtype=np.int32,
            out=zeros_before[depth, 1:],
        )

    def split_nodes(start: np.ndarray, end: np.ndarray, depth: int) -> list[tuple]:
        split = start + zeros_before[depth].take(end) - zeros_before[depth].take(start)
        return [(0, start, split), (1, split, end)]

    root_pair = [0, len(sides[0]), len(values) - len(sides[-1]), len(values), 0]
    stack = [(0, np.array(root_pair, np.int32)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # When both nodes hold a single fingerprint, compute their full distance directly.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        left = a_start[is_leaf_pair]
        right = b_start[is_leaf_pair]
        is_close = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= max_distance
        )
        yield left[is_close], right[is_close]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, distance = pairs.compress(~is_leaf_pair, axis=1)
        child_pairs = []
        for (a_bit, *a), (b_bit, *b) in product(
            split_nodes(a_start, a_end, depth), split_nodes(b_start, b_end, depth)
        ):
            child_distance = distance + (a_bit != b_bit)
            is_candidate = (
                (child_distance <= max_distance)
                & (a[0] < a[1])
                & (b[0] < b[1])
                & (a[0] <= b[0])
            )
            child_pairs.append(
                np.stack([*a, *b, child_distance]).compress(is_candidate, axis=1)
            )
        pairs = np.concatenate(child_pairs, axis=1)
        for offset in range(0, pairs.shape[1], PAIRS_PER_STEP):
            stack.append((depth + 1, pairs[:, offset : offset + PAIRS_PER_STEP]))
