"""Tests for text statistics and learned quality rules."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from martsmith.llm.corpus import read_table
from martsmith.llm.decision_list import Condition, DecisionList, learn_decision_list
from martsmith.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from martsmith.session import materialize
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    reference_tokenize,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = reference_tokenize(text)
    lines = [line for line in (text or "").split("\n") if reference_tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_edge_case_statistics_match_reference(odd_docs):
    expected = [(row[0], *reference_counts(row[1])) for row in make_edge_case_rows()]
    assert_rows_equal(compute_text_statistics(odd_docs).select(COUNT_COLUMNS), expected)


def test_random_text_statistics_match_reference(spark):
    rng = Random(0)
    texts = ["".join(rng.choices("ab#   \n", k=rng.randrange(80))) for _ in range(300)]
    # Use enough distinct trigrams to cause collisions in the hash used as their sort key.
    texts.append(" ".join(map(str, range(400_000))))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        compute_text_statistics(create_documents_df(spark, texts)).select(
            COUNT_COLUMNS
        ),
        expected,
    )


def test_recovers_known_rules_from_noisy_labels(spark):
    def is_positive(x: float, y: float, z: float) -> bool:
        return (x > 0.7 and y <= 0.4) or z <= -0.8

    rng = Random(1)
    points = [(rng.random(), rng.random(), rng.uniform(-1, 1)) for _ in range(3000)]
    rows = [
        (*p, is_positive(*p) != (n % 97 == 0), n % 3 == 0) for n, p in enumerate(points)
    ]
    rows.append((None, float("nan"), float("inf"), False, False))
    schema = "x double, y double, z double, positive boolean, for_pruning boolean"
    examples_df = create_df(spark, schema, rows)
    rules = learn_decision_list(materialize(examples_df.coalesce(1)), ["x", "y", "z"])
    predictions = (
        examples_df.dropna()
        .select("x", "y", "z", rules.first_match().isNotNull())
        .collect()
    )
    assert sum(
        prediction == is_positive(x, y, z) for x, y, z, prediction in predictions
    ) > 0.98 * len(points)
    assert 2 <= len(rules.rules) <= 4


def test_returns_first_matching_rule(spark):
    broad_rule = (Condition("x", True, 1),)
    narrow_rule = (Condition("x", True, 5), Condition("x", False, 7))
    actual_df = create_df(spark, "x int", zip([None, 1, 6, 9])).select(
        "x", DecisionList((narrow_rule, broad_rule)).first_match()
    )
    assert_rows_equal(
        actual_df, [(None, None), (1, None), (6, "x > 5 and x <= 7"), (9, "x > 1")]
    )


def test_learned_rules_generalize_to_held_out_labels(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    docs = (
        read_table(spark, large_dir, "documents").join(labels, "doc_id").repartition(8)
    )
    stats_df = materialize(compute_text_statistics(docs))
    is_held_out = F.col("doc_id") % 4 == 0
    rules = learn_quality_rules(stats_df, labels.filter(~is_held_out))
    predictions_df = apply_quality_rules(stats_df, rules).filter(
        is_held_out & ~F.col("base_failed")
    )
    pass_rates_df = (
        predictions_df.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_applies_only_base_thresholds_without_usable_labels(spark, odd_docs, no_docs):
    labels = create_df(
        spark, "doc_id long, quality int", [(None, 0), (3, None), (50, 1), (50, 0)]
    )
    stats_df = compute_text_statistics(odd_docs)
    rules = learn_quality_rules(stats_df, labels)
    passed_df = apply_quality_rules(stats_df, rules).filter("kept").select("doc_id")
    counts = [(row[0], reference_counts(row[1])) for row in make_edge_case_rows()]
    assert_rows_equal(
        passed_df,
        [(doc_id,) for doc_id, n in counts if n[0] >= 50 and 2 * n[-1] <= n[0]],
    )
    assert "Python" not in get_physical_plan(
        passed_df
    ) and "Exchange" not in get_physical_plan(passed_df)
    assert (
        rules
        == learn_quality_rules(compute_text_statistics(no_docs), labels)
        == DecisionList(())
    )
