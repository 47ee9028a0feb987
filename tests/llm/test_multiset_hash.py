"""Tests for multiset fingerprints: order invariance, incremental updates and similarity."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martsmith.llm.multiset_hash import (
    LANES,
    remove_paragraphs,
    multiset_fingerprint,
    from_hex,
    add_paragraphs,
    estimate_similarity,
    to_hex,
)
from tests.llm.corpora import make_edge_case_rows
from tests.support import assert_rows_equal, create_df, get_physical_plan


def reference_fingerprint(text: str | None) -> str:
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").splitlines()
        if line
    ]

    def sum_lane(lane: int) -> int:
        seed = xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        return sum(
            (xxh64_intdigest(digest, seed) >> 48 ^ 0x8000) - 0x8000
            for digest in digests
        )

    return "".join(f"{sum_lane(lane) % 2**32:08x}" for lane in range(LANES))


def test_edge_case_fingerprints_match_reference(odd_docs, no_docs):
    text = F.translate("text", "\v\f", "  ")
    actual_df = odd_docs.select("doc_id", to_hex(multiset_fingerprint(text)))
    whitespace_map = str.maketrans("\v\f", "  ")
    expected = [
        (row[0], reference_fingerprint((row[1] or "").translate(whitespace_map)))
        for row in make_edge_case_rows()
    ]
    assert_rows_equal(actual_df, expected)
    assert "Python" not in get_physical_plan(actual_df)
    assert no_docs.select(multiset_fingerprint(text)).isEmpty()


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    pairs = [
        ("a\nb\nc", "c\r\n\na\nb\n", True),
        ("a\nb", "a\nb\nb", False),
        (None, "", True),
    ]
    pairs_df = create_df(spark, "one string, other string, is_equal boolean", pairs)
    is_equal = multiset_fingerprint(F.col("one")) == multiset_fingerprint(
        F.col("other")
    )
    assert_rows_equal(pairs_df.withColumn("is_equal", is_equal), pairs)


def test_stored_fingerprint_updates_incrementally(spark):
    stored = from_hex(to_hex(multiset_fingerprint(F.lit("a\nb\nb\nc"))))
    updated = add_paragraphs(
        remove_paragraphs(stored, multiset_fingerprint(F.lit("c\nb"))),
        multiset_fingerprint(F.lit("d")),
    )
    assert spark.range(1).select(to_hex(updated)).first()[0] == reference_fingerprint(
        "a\nd\nb"
    )


def test_similarity_approximates_paragraph_overlap(spark):
    def make_lines(start: int) -> str:
        return "\n".join(map(str, range(start, start + 20)))

    pairs = [
        (n / 20, make_lines(s), make_lines(s + 20 - n))
        for n in (0, 10, 20)
        for s in range(0, 4000, 50)
    ]
    pairs += [(1.0, "", None), (0.0, "", "a")]
    similarity = estimate_similarity(
        multiset_fingerprint(F.col("one")), multiset_fingerprint(F.col("other"))
    )
    pairs_df = create_df(spark, "share double, one string, other string", pairs)
    means = dict(pairs_df.groupBy("share").agg(F.avg(similarity)).collect())
    assert (
        means[1.0] == 1
        and means[0.5] == pytest.approx(0.5, abs=0.04)
        and means[0.0] < 0.08
    )
