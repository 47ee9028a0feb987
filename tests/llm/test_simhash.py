"""Tests for SimHash fingerprints, the trie join and clustering against a brute-force reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from martsmith.llm import hamming_trie
from martsmith.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    lower_ascii,
    make_edge_case_rows,
    reference_tokenize,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def reference_simhash(text: str | None) -> int:
    words = reference_tokenize(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.uint64(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_edges(hashes: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    is_close = np.triu(np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance, 1)
    return list(map(tuple, np.argwhere(is_close).tolist()))


def find_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    component_ids = np.arange(n_nodes)
    for edge in edges:
        low, high = sorted(component_ids[list(edge)])
        component_ids[component_ids == high] = low
    return component_ids.tolist()


def generate_clustered_hashes(seed: int) -> np.ndarray:
    """Generate hashes by random bit-flip walks, including walks from the uint64 min and max."""
    rng, hashes = Random(seed), []
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(rng.randrange(1, 40)):
            hashes.append(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    return np.unique(np.uint64(hashes))


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_pairs_match_brute_force(monkeypatch, distance):
    def collect_pairs(*sides: np.ndarray) -> list[tuple[int, int]]:
        batches = hamming_trie.find_close_pairs(*sides, max_distance=distance)
        return sorted(
            pair
            for left_idx, right_idx in batches
            for pair in zip(left_idx.tolist(), right_idx.tolist())
        )

    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 500)
    hashes = generate_clustered_hashes(distance)
    assert collect_pairs(hashes) == reference_edges(hashes, distance)
    left, right = hashes[::2], hashes[1::2]
    all_edges = reference_edges(np.concatenate([left, right]), distance)
    assert collect_pairs(left, right) == [
        (a, b) for a, b in all_edges if a < len(left) <= b
    ]


def test_splitting_oversized_nodes_preserves_connected_components(spark):
    hashes = generate_clustered_hashes(9)
    signed_hashes = hashes.view(np.int64).tolist()
    fingerprints_df = create_df(spark, "fingerprint long", zip(signed_hashes))
    edges_df = hamming_trie.find_hamming_edges(fingerprints_df, 2, node_size=36)
    edges = [
        (signed_hashes.index(a), signed_hashes.index(b)) for a, b in edges_df.collect()
    ]
    assert find_connected_components(len(hashes), edges) == find_connected_components(
        len(hashes), reference_edges(hashes, 2)
    )


def test_deduplicates_edge_case_rows_to_one_per_component(spark, odd_docs, no_docs):
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is None, row[0]))
    hashes = np.uint64([reference_simhash(row[1]) for row in rows])
    component_ids = find_connected_components(len(rows), reference_edges(hashes, 2))
    signed_hashes = hashes.view(np.int64).tolist()
    expected = [
        (row[0], value, rows[i][0])
        for row, value, i in zip(rows, signed_hashes, component_ids)
    ]
    assert_rows_equal(simhash_components(odd_docs), expected)
    deduplicated_df = create_df(
        spark, DOCUMENT_SCHEMA, [rows[i] for i in set(component_ids)]
    )
    assert_rows_equal(
        drop_near_duplicates(odd_docs), with_conflicting_columns(deduplicated_df)
    )
    assert simhash_components(no_docs).isEmpty()
