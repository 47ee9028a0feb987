"""Tests that Poisson resampling matches the target source weights regardless of partitioning."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from martsmith.llm.copies import COPIES_PER_BLOCK, explode_copies
from martsmith.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from tests.llm.corpora import make_edge_case_rows
from tests.support import assert_rows_equal, to_dicts, create_df


@pytest.fixture(scope="module")
def skewed(spark):
    doc_id = F.col("id")
    source = F.lit(["books", "spam", None, *["web"] * 7])[(doc_id % 10).cast("int")]
    text = F.when(source == "books", "x" * 29).otherwise("x" * 9)
    return (
        spark.range(30_000)
        .select(doc_id, text, source)
        .toDF("doc_id", "text", "source")
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = list(product((1e-9, 0.1, 0.5, 0.9, 1 - 1e-7), (1e-6, 0.5, 3.0, 2000.0)))
    actual_df = create_df(
        spark, "p double, mean double", [*cases, (0.99, 0.0)]
    ).withColumn("count", poisson_quantile(F.col("p"), F.col("mean")))
    assert_rows_equal(
        actual_df,
        [*((*case, reference_quantile(*case)) for case in cases), (0.99, 0.0, 0)],
    )


def test_mix_matches_target_weights_and_is_globally_shuffled(skewed):
    weights = fixed_weights({"books": 6, "web": 3, None: 1, "absent": 50})
    mixed_rows = to_dicts(mix_sources(skewed, weights, epochs=2))
    size_by_source = Counter()
    for row in mixed_rows:
        size_by_source[row["source"]] += len(row["text"]) + 1
    assert size_by_source == pytest.approx(
        {"books": 432_000, "web": 216_000, None: 72_000}, rel=0.04
    )

    copy_counts = Counter(
        row["doc_id"] for row in mixed_rows if row["source"] == "books"
    )
    assert sum(
        (copy_counts[doc_id] - 4.8) ** 2 for doc_id in range(0, 30_000, 10)
    ) / 3000 == pytest.approx(4.8, rel=0.1)
    shuffle_keys = [row["shuffle_key"] for row in mixed_rows]
    assert shuffle_keys == sorted(shuffle_keys)
    assert to_dicts(mix_sources(skewed.repartition(7), weights, epochs=2)) == mixed_rows


def test_explode_copies_spreads_skewed_row_across_partitions(spark):
    max_copies = 40 * COPIES_PER_BLOCK + 1
    copies_df = explode_copies(
        create_df(spark, "copies long", [(max_copies,), (0,)]), max_copies
    )
    assert sorted(copies_df.toArrow()["copy"].to_pylist()) == list(range(max_copies))
    assert (
        copies_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < max_copies / 3
    )


def test_mix_handles_edge_cases_and_preserves_columns(odd_docs, no_docs):
    mixed_df = mix_sources(odd_docs, tempered_weights(1), epochs=20)
    assert sorted(mixed_df.columns) == sorted(odd_docs.columns)
    expected = {(*row, "extra") for row in make_edge_case_rows()}
    assert_rows_equal(mixed_df.select(*no_docs.columns, "rate").distinct(), expected)
    assert mix_sources(odd_docs, fixed_weights({})).isEmpty()
    assert mix_sources(no_docs, tempered_weights(0.5)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"web": -1})
