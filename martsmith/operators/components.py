"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup_join, skew_join
from martsmith.session import materialize


def edges_from_shared_values(
    memberships: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes sharing a value.

    Each node is linked to the smallest node with the same value, forming a star, so a value shared
    by n nodes produces n edges rather than n squared.
    """
    non_null = memberships.dropna(subset=[node_col, value_col])
    hubs = (
        non_null.groupBy(value_col)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_last"))
        .filter(F.col("a") != F.col("_last"))
        .drop("_last")
    )
    return skew_join(non_null, hubs, [value_col]).select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge ``(a, b)`` to another node.

    ``component`` is an arbitrary representative node. Each iteration merges every node into the
    neighbour with the lowest hash. This removes a constant fraction of nodes in expectation, so
    even a long chain takes a logarithmic number of iterations, each on a smaller graph.
    """
    mappings = []
    graph = materialize(_normalize_edges(edges))
    for iteration in count():
        if graph.isEmpty():
            break
        mapping = materialize(_min_hash_neighbours(graph, iteration))
        mappings.append(mapping)
        graph = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(graph, "a", mapping), "b", mapping)
            )
        )

    components = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _min_hash_neighbours(graph: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    The first iteration ranks by node id instead, which contracts every shared value's star at once.
    """

    def rank_node(column: str) -> Column:
        return F.xxhash64(F.lit(iteration), column) if iteration else F.lit(0)

    ranked = [
        F.struct(rank_node(column).alias("rank"), F.col(column).alias("node"))
        for column in ("a", "b")
    ]
    candidates = graph.select(F.explode(F.array("a", "b")), F.least(*ranked)).toDF(
        "node", "lowest"
    )
    return candidates.groupBy("node").agg(F.min("lowest")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_merged"), [column])
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
