"""Tests for best-fit packing against a brute-force reference, and for packing plan invariants."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martsmith.llm.packing import (
    BinConstraints,
    pack_best_fit,
    pack_documents,
    pack_sequences,
)
from tests.llm.corpora import make_edge_case_rows
from tests.support import assert_rows_equal, to_dicts, create_df

RULES = BinConstraints(capacity=20, max_sources=2, apart=(("a", "b"), ("c", "c")))
SOURCES = st.sampled_from([*"abcd", None])


def is_valid_bin(pieces: list[tuple], constraints: BinConstraints) -> bool:
    sizes, sources, clusters = zip(*pieces)
    non_null_clusters = [cluster for cluster in clusters if cluster is not None]
    return (
        sum(sizes) <= constraints.capacity
        and len(set(sources)) <= constraints.max_sources
        and len(set(non_null_clusters)) == len(non_null_clusters)
        and not any(Counter(pair) <= Counter(sources) for pair in constraints.apart)
    )


@search_settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), SOURCES, st.none() | st.integers(0, 5)),
        min_size=1,
    )
)
def test_assigns_each_piece_to_fullest_valid_bin(pieces):
    bins, expected = [], []
    for piece in pieces:
        bin_loads = [
            sum(size for size, _, _ in bin_pieces) for bin_pieces in [*bins, []]
        ]
        candidates = [
            bin_id
            for bin_id, bin_pieces in enumerate(bins)
            if is_valid_bin([*bin_pieces, piece], RULES)
        ]
        bin_id = max(candidates, key=bin_loads.__getitem__, default=len(bins))
        bins[bin_id : bin_id + 1] = [[*sum(bins[bin_id : bin_id + 1], []), piece]]
        expected.append((bin_id, bin_loads[bin_id]))
    assert list(pack_best_fit(*zip(*pieces), RULES)) == expected


def test_plan_packs_each_token_once_into_dense_valid_bins(spark):
    rng = Random(0)
    constraints = BinConstraints(capacity=256, max_sources=3)
    rows = [
        (n, rng.choice("aaabcdef"), n // 2, int(rng.lognormvariate(4.5, 1)))
        for n in range(6000)
    ]
    rows += [(-1, "a", -1, 7)] * 1500
    docs = create_df(spark, "doc_id long, source string, twin long, tokens int", rows)
    plan_df = pack_documents(
        docs, F.col("tokens"), F.col("twin"), constraints, shard_pieces=1000
    )
    bins, spans = defaultdict(list), defaultdict(list)
    for piece in sorted(
        to_dicts(plan_df), key=lambda piece: (piece["bin_offset"], piece["n_tokens"])
    ):
        bins[piece["bin_id"]].append(piece)
        spans[piece["doc_id"], piece["copy"]].append(
            (piece["piece_start"], piece["n_tokens"])
        )

    for bin_pieces in bins.values():
        sizes = [piece["n_tokens"] for piece in bin_pieces]
        assert [piece["bin_offset"] for piece in bin_pieces] == [
            0,
            *accumulate(sizes[:-1]),
        ]
        assert is_valid_bin(
            [(p["n_tokens"], p["source"], p["cluster"]) for p in bin_pieces],
            constraints,
        )
    token_counts = {doc_id: size for doc_id, _, _, size in rows}
    assert len(spans) == len(rows)
    for (doc_id, _), doc_spans in spans.items():
        starts, sizes = zip(*sorted(doc_spans))
        assert [*starts, token_counts[doc_id]] == [0, *accumulate(sizes)]
    assert sum(row[-1] for row in rows) > 0.97 * constraints.capacity * len(bins)
    repartitioned_plan_df = pack_documents(
        docs.repartition(5), F.col("tokens"), F.col("twin"), constraints, 1000
    )
    assert_rows_equal(repartitioned_plan_df, plan_df)


def test_packs_all_edge_case_rows(odd_docs, no_docs):
    size = F.length("text")
    cluster = F.md5("text")
    constraints = BinConstraints(capacity=1000)
    plan = to_dicts(pack_documents(odd_docs, size, cluster, constraints))
    packed_doc_ids = [piece["doc_id"] for piece in plan if piece["piece_start"] == 0]
    assert Counter(packed_doc_ids) == Counter(row[0] for row in make_edge_case_rows())
    assert sum(piece["n_tokens"] for piece in plan) == sum(
        len(row[1] or "") for row in make_edge_case_rows()
    )
    assert pack_documents(no_docs, size, cluster, constraints).isEmpty()


def test_sequences_preserve_tokens_of_edge_case_rows(odd_docs, no_docs):
    code_points = F.transform(F.regexp_extract_all("text", F.lit("(?s)."), 0), F.ascii)
    constraints = BinConstraints(capacity=1000)
    actual = []
    for row in to_dicts(
        pack_sequences(odd_docs, code_points, F.md5("text"), constraints)
    ):
        offsets = [0, *accumulate(piece["n_tokens"] for piece in row["pieces"])]
        assert offsets[-1] == len(row["ids"]) <= constraints.capacity
        for piece, (start, end) in zip(row["pieces"], pairwise(offsets)):
            actual.append(
                (piece["doc_id"], piece["piece_start"], row["ids"][start:end])
            )
    expected = [
        (
            doc_id,
            start,
            list(map(ord, (text or "")[start : start + constraints.capacity])),
        )
        for doc_id, text, *_ in make_edge_case_rows()
        for start in range(0, len(text or "") or 1, constraints.capacity)
    ]
    assert_rows_equal(actual, expected)
    assert pack_sequences(no_docs, code_points, F.md5("text"), constraints).isEmpty()
