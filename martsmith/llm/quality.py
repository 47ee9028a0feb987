"""Quality filtering using document-level text statistics and a learned decision list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.corpus import (
    WORD_PATTERN,
    index_range,
    text_or_empty,
    with_computed_once,
    words,
)
from martsmith.llm.decision_list import DecisionList, learn_decision_list
from martsmith.operators.joins import skew_join
from martsmith.session import materialize

WINDOW_WORDS = 3

# Ratio features for the rules, as (numerator, denominator) counts from ``compute_text_statistics``.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *RATIOS)

_POSITION_MASK = (1 << 31) - 1


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the counts below and the ``RATIOS`` derived from them.

    Words: ``n_words`` and ``n_repeat_words`` (covered by a repeated trigram). Code points in words:
    ``word_chars`` (total), ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_punctuation``.
    Lines: ``n_lines`` (containing a word) and ``n_dup_lines`` (duplicates of an earlier line).

    Null or empty text produces all zeros. Duplicate rows and null ids are preserved, and other
    columns are ignored. Requires no shuffle and takes O(n log n) time for a text of n words.
    """
    text, lines = F.col("text"), F.col("lines")
    df = docs.select("doc_id", text_or_empty().alias("text"))
    df = with_computed_once(
        df, "lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN))
    )
    df = _with_repeated_windows(with_computed_once(df, "words", words(text)))
    repeated_positions = F.transform(
        "repeated", lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeated_positions))),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_punctuation": F.regexp_count(text, F.lit(r"[\p{P}\p{S}]")),
    }
    counts_df = df.select(
        "doc_id", *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    return counts_df.withColumns(
        {
            name: F.col(numerator) / F.greatest(denominator, F.lit(1))
            for name, (numerator, denominator) in RATIOS.items()
        }
    )


def learn_quality_rules(stats_df: DataFrame, labels_df: DataFrame) -> DecisionList:
    """Learn rules that predict ``quality`` 0 from the output of ``compute_text_statistics``.

    Trains on all labelled rows, ignoring null ids and null labels. If an id has several labels,
    the highest is used. No rules are learned unless both classes are present.
    """
    targets_df = (
        labels_df.groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("positive"))
        .dropna()
    )
    examples_df = skew_join(
        stats_df.select("doc_id", *FEATURES), targets_df, ["doc_id"]
    )
    in_pruning_set = F.pmod(F.xxhash64("doc_id"), 3) == 0
    training_df = materialize(
        examples_df.withColumn("for_pruning", in_pruning_set).hint("rebalance")
    )
    return learn_decision_list(training_df, FEATURES)


def apply_quality_rules(
    stats_df: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``rule`` and ``kept`` to the output of ``compute_text_statistics``.

    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    ``rule`` is the first learned rule to reject the text, if any. ``kept`` means neither applies.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < min_words) | is_repetitive
    matched_rule = rules.first_match()
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "rule": matched_rule,
            "kept": ~base_failed & matched_rule.isNull(),
        }
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeated``, the start positions in ``words`` of n-grams that occur more than once.

    Integers sort much faster than strings, so each n-gram is packed into a long (hash in the high
    bits, position in the low bits). Only n-grams with matching hashes are then compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.col("words")[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return (
            F.xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("at")
        )

    packed_ngrams = F.transform(
        index_range(F.size("words") - WINDOW_WORDS + 1), pack_ngram
    )
    df = with_computed_once(df, "tags", F.sort_array(packed_ngrams))
    candidates = _find_adjacent_duplicates(
        F.col("tags"), lambda packed: packed.bitwiseAND(~_POSITION_MASK)
    )
    df = with_computed_once(
        df, "alike", F.sort_array(F.transform(candidates, unpack_ngram))
    )
    duplicates = _find_adjacent_duplicates(F.col("alike"), lambda ngram: ngram["text"])
    return df.withColumn("repeated", duplicates["at"])


def _find_adjacent_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        return key(item).isin(
            key(F.get(items, index - 1)), key(F.get(items, index + 1))
        )

    return F.filter(items, has_adjacent_duplicate)
