"""Decision lists, learned by sequential covering with reduced-error pruning.

Follows Fürnkranz and Widmer (ICML 1994). All counts come from Spark aggregations over the full set
of examples. Only histograms are collected, and their size is bounded by the range of a double.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Candidate thresholds lie between log-scale histogram bins, whose relative width is about 4%.
BINS_PER_DOUBLING = 16


class Condition(NamedTuple):
    """A ``>`` or ``<=`` comparison of a feature with a threshold. Nulls satisfy neither."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        return (F.col(self.feature) > self.threshold).eqNullSafe(self.above)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


class DecisionList(NamedTuple):
    """Rules that predict the positive class, in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build one ``CASE WHEN`` that returns the text of the first matching rule, or null."""
        cases = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            cases = cases.when(_matches_rule(rule), " and ".join(map(str, rule)))
        return cases


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    max_rules: int = 16,
    max_conditions: int = 4,
    min_covered: int = 2,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that predict the boolean ``positive`` label of ``examples``.

    Each rule is grown on the examples whose boolean ``for_pruning`` is false and pruned on the
    rest. The examples it covers are removed before the next rule is learned. Training stops at the
    first rule that covers fewer than ``min_covered`` positives or falls below ``min_precision``.
    No rules are learned unless both classes are present. Ties between conditions are broken by
    feature name.

    The examples are read many times. Pass a scan of stored data, or ``materialize`` them first.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            examples.filter(~F.col("for_pruning")), features, max_conditions
        )
        if not unpruned_rule:
            break
        rule, n_positives, n_covered = _prune_rule(examples, unpruned_rule)
        if n_positives < max(min_covered, min_precision * n_covered):
            break
        rules.append(rule)
        examples = examples.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def _matches_rule(rule: Rule) -> Column:
    return reduce(lambda acc, condition: acc & condition.holds(), rule, F.lit(True))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add conditions by information gain until the rule covers no negatives."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        bins = _compute_histograms(examples.filter(_matches_rule(rule)), features)
        by_feature = groupby(bins, key=lambda row: row.feature)
        splits = [
            split
            for _, group in by_feature
            for split in _candidate_conditions(list(group))
        ]
        gain, is_pure, condition = max(splits, default=(0, False, None))
        if gain <= 0:
            break
        rule += (condition,)
        if is_pure:
            break
    return rule


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return the minimum, maximum and counts of each feature's bins, in ascending order."""
    value = F.col("value")
    values = examples.unpivot(
        "positive",
        [F.col(name).cast("double") for name in features],
        "feature",
        "value",
    )
    bins = (
        values.filter(F.abs(value) < math.inf)
        .groupBy(
            "feature",
            F.signum(value),
            F.floor(F.log2(F.abs(value)) * BINS_PER_DOUBLING),
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count_if("positive").alias("positives"),
            F.count("*").alias("size"),
        )
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low))


def _candidate_conditions(bins: list[Row]) -> Iterator[tuple[float, bool, Condition]]:
    """Yield ``(gain, is_pure, condition)`` for a feature. Pure conditions cover only positives."""
    total_positives = sum(row.positives for row in bins)
    total_rows = sum(row.size for row in bins)
    positives_below = rows_below = 0
    for lower, upper in pairwise(bins):
        positives_below += lower.positives
        rows_below += lower.size
        threshold = _round_number_between(lower.high, upper.low)
        for above, n_positives, n_rows in (
            (False, positives_below, rows_below),
            (True, total_positives - positives_below, total_rows - rows_below),
        ):
            if n_positives:
                gain = n_positives * math.log2(
                    n_positives * total_rows / (n_rows * total_positives)
                )
                yield gain, n_positives == n_rows, Condition(
                    lower.feature, above, threshold
                )


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits (at least two) within ``[low, high)``."""
    rounded = (float(f"{(low + high) / 2:.{digits}e}") for digits in range(1, 17))
    return next((number for number in rounded if low <= number < high), low)


def _prune_rule(examples: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """Return the rule prefix with the lowest pruning-set error, and its positive and row counts.

    Ties are broken by the lowest error on all examples, then by the shortest prefix.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    score = F.when(F.col("positive"), 1).otherwise(-1)
    prefix_stats = (
        examples.select(
            "*",
            F.posexplode(F.array(*map(_matches_rule, prefixes))).alias(
                "_start", "_met"
            ),
        )
        .filter("_met")
        .groupBy(F.col("_start").alias("start"))
        .agg(
            F.sum(F.when(F.col("for_pruning"), score).otherwise(0)).alias(
                "pruning_worth"
            ),
            F.sum(score).alias("worth"),
            F.count_if("positive").alias("positives"),
            F.count("*").alias("size"),
        )
    )
    best = max(
        prefix_stats.collect(),
        key=lambda row: (row.pruning_worth, row.worth, -row.start),
    )
    return prefixes[best.start], best.positives, best.size
