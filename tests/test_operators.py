"""Tests for DataFrame operators, checked against brute force on null, duplicate and skewed keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, count, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martsmith.operators import joins, pieces, rekeying, running
from martsmith.operators.baskets import find_frequent_pairs
from martsmith.operators.columns import (
    MissingColumnsError,
    conform_to_schema,
    with_failing_columns,
)
from martsmith.operators.components import connected_components
from martsmith.operators.duplicates import keep_first, keep_last
from martsmith.operators.merging import apply_row_changes, diff_rows, upsert
from martsmith.operators.ranking import exact_percentile, with_descending_rank
from martsmith.operators.similarity import find_nearest_text, find_one_edit_pairs
from martsmith.operators.transliteration import with_transliteration
from tests.support import assert_rows_equal, to_dicts, create_df, settings

KEYS = ["hot"] * 6 + [None] * 3 + ["", 'a"\\', "😀", "b", "c"]


@pytest.fixture
def keyed(spark):
    rng = Random(0)
    sort_keys = [*rng.sample(range(-1000, 1000), 298), 2**63 - 1, -(2**63)]
    rows = [
        (rng.choice(KEYS), sort_key, rng.choice([None, None, 1, 2, 50]))
        for sort_key in sort_keys
    ]
    return create_df(spark, "key string, place long, value long", rows)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_running_operators_match_builtin_window_functions(keyed):
    value = F.col("value")
    preceding = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows_equal(
        running.with_exclusive_running_sum(keyed, "x", value, ["key"], ["place"]),
        keyed.withColumn("x", F.coalesce(F.sum(value).over(preceding), F.lit(0))),
    )
    sparse_value = F.when(F.col("place") % 40 == 0, F.col("place"))
    assert_rows_equal(
        running.with_previous(keyed, "x", sparse_value, ["key"], ["place"]),
        keyed.withColumn("x", F.last(sparse_value, ignorenulls=True).over(preceding)),
    )


@pytest.mark.parametrize("tasks", [1, 3, 7])
def test_occurrence_number_is_independent_of_partition_count(spark, monkeypatch, tasks):
    monkeypatch.setattr(pieces, "MIN_TASKS", tasks)
    timestamps = [
        datetime(year, 1, 1, microsecond=n)
        for year in (1, 2022, 9999)
        for n in range(40)
    ]
    df = create_df(
        spark, "key string, time timestamp_ntz", product([None, "hot"], timestamps)
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time"))
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        numbered = running.with_occurrence_number(df, "n", ["key"], ["time"])
        assert_rows_equal(numbered, df.withColumn("n", row_number))


def test_rank_and_percentile_match_builtin_functions(keyed):
    non_null_df = keyed.dropna(subset=["value"])
    assert_rows_equal(
        with_descending_rank(non_null_df, "rank", ["key"], "value"),
        non_null_df.withColumn(
            "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
        ),
    )
    assert_rows_equal(
        exact_percentile(
            non_null_df.groupBy("key", "value").count(), "p", ["key"], "value", 50
        ),
        non_null_df.groupBy("key").agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)")
        ),
    )


def test_keep_first_and_keep_last_preserve_nulls(keyed):
    rows = sorted(
        (tuple(row.values()) for row in to_dicts(keyed)), key=lambda row: row[1]
    )
    assert_rows_equal(
        keep_last(keyed, ["key"], ["place"]), {row[0]: row for row in rows}.values()
    )
    assert_rows_equal(
        keep_first(keyed, ["key"], ["place"]),
        {row[0]: row for row in rows[::-1]}.values(),
    )


def test_outer_joins_match_builtin_joins(spark):
    left = create_df(
        spark,
        "a int, b int, x int",
        [(1, 1, 0), (1, 1, 0), (1, None, 1), (2, 2, None)] * 2,
    )
    right = create_df(
        spark, "a int, b int, y int", [(1, 1, 5), (1, None, 6), (3, 3, 7), (3, 3, None)]
    )
    padded = joins.with_missing_keys(right, left, ["a", "b"])
    assert_rows_equal(
        left.join(padded, ["a", "b"]),
        left.dropna(subset="b").join(right, ["a", "b"], "left"),
    )
    full_outer_df = joins.full_outer_join(left, right, ["a", "b"], is_skewed=True)
    assert_rows_equal(full_outer_df, left.join(right, ["a", "b"], "full"))


def test_null_keys_match_only_in_null_safe_joins(spark):
    left = create_df(spark, "key string", [("a",), (None,), ("b",)])
    right = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_rows_equal(
        joins.lookup_join(left, right, ["key"]), [("a", 1), (None, None), ("b", None)]
    )
    assert_rows_equal(joins.skew_join(left, right, ["key"]), [("a", 1)])
    assert_rows_equal(
        joins.skew_join(left, right, ["key"], null_safe=True), [("a", 1), (None, 2)]
    )
    assert_rows_equal(joins.semi_join(left, right.union(right), ["key"]), [("a",)])
    assert_rows_equal(joins.anti_join(left, right, ["key"]), [("b",), (None,)])


def test_upsert_matches_null_keys_and_mixed_integer_types(spark):
    target = create_df(
        spark, "id long, version int", [(n, 1) for n in [None, *range(1000)]]
    )
    changed_ids = [None, *range(0, 1200, 10)]
    changes = create_df(spark, "id int, version int", [(n, 2) for n in changed_ids])
    expected = dict.fromkeys(range(1000), 1) | dict.fromkeys(changed_ids, 2)
    assert_rows_equal(upsert(target, changes, ["id"]), expected.items())


def test_natural_join_requires_a_shared_column(spark):
    left = create_df(spark, "a int, b int", [(1, 2), (1, 3)])
    right = create_df(spark, "b int, c int", [(2, 4)])
    assert_rows_equal(joins.natural_join(left, right), [(2, 1, 4)])
    with pytest.raises(ValueError, match="shared column"):
        joins.natural_join(left, right.drop("b"))


def test_as_of_join_matches_latest_state_at_event_time(spark):
    events = create_df(
        spark,
        "id int, key string, t int",
        [(1, "a", 4), (2, "a", 5), (3, "a", 9), (4, None, 9)],
    )
    states = create_df(
        spark,
        "key string, t int, v string",
        [("a", 5, "x"), ("a", 8, "y"), (None, 0, "z")],
    )
    joined = joins.as_of_join(events, states, ["key"], "t", "id")
    assert_rows_equal(
        joined.select("id", "v"), [(1, None), (2, "x"), (3, "y"), (4, None)]
    )


@pytest.mark.parametrize(
    ("pool", "new_ids"),
    [(range(10, 14), ["U11", "U13"]), (range(10, 13), ["U10", "U10"])],
    ids=["just enough numbers", "too few numbers"],
)
def test_rekeying_duplicates_is_all_or_nothing(spark, caplog, pool, new_ids):
    unchanged_ids = ["U10", None, None, "x12-11", "U011"]
    df = create_df(
        spark, "n long, id string", enumerate([*unchanged_ids, "U10", "U10"])
    )
    rekeyed_df, is_unique = rekeying.rekey_duplicates(df, "id", "n", "U", pool)
    assert_rows_equal(
        rekeyed_df.select("n", "new_id"), enumerate([*unchanged_ids, *new_ids])
    )
    assert is_unique == (len(pool) == 4) == ("free numbers" not in caplog.text)


def test_linear_probing_matches_sequential_assignment(spark):
    rng = Random(0)
    reserved = set(rng.sample(range(3500), 1200))
    starts = [990] * 1100 + [3500] * 3 + [rng.randrange(3500) for _ in range(700)]
    rng.shuffle(starts)

    occupied, expected = set(reserved), []
    for i, start in enumerate(starts):
        slot = next(slot for slot in count(start) if slot not in occupied)
        occupied.add(slot)
        expected.append((i, slot))
    requests = create_df(spark, "turn long, number long", enumerate(starts))
    assert_rows_equal(
        rekeying.assign_by_linear_probing(
            requests, create_df(spark, "number long", zip(reserved)), 3500
        ),
        expected,
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1000, 1050)),
        (7000, 7000),
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    components = defaultdict(set)
    for row in to_dicts(
        connected_components(create_df(spark, "a long, b long", edges))
    ):
        components[row["component"]].add(row["node"])
    expected = [set(chain), set(range(1000, 1050)), {2000, 2001, 2002}]
    assert sorted(components.values(), key=min) == expected


def test_one_edit_pairs_match_brute_force(spark):
    short_names = [
        "".join(chars) for size in range(4) for chars in product("a😀 ", repeat=size)
    ]
    base = "".join(Random(0).choices("abc", k=129))
    long_names = {
        base[:i] + inserted + base[i + num_deleted :]
        for i in (0, 63, 64, 128)
        for inserted in ("", "z")
        for num_deleted in (0, 1)
    }
    groups = {
        "short": short_names,
        None: sorted(long_names | {base + "z"}),
        "alone": ["a"],
    }
    df = create_df(
        spark,
        "city string, name string",
        [(c, n) for c, names in groups.items() for n in names],
    )
    expected = [
        (city, left, right)
        for city, names in groups.items()
        for left, right in combinations(sorted(names), 2)
        if edit_distance(left, right) == 1
    ]
    assert_rows_equal(find_one_edit_pairs(df, "name", ["city"]), expected)


def test_nearest_text_matches_brute_force(spark):
    rng = Random(0)
    queries, targets = (
        {"".join(rng.choices("abé😀", k=rng.randrange(11))) for _ in range(size)}
        for size in (600, 60)
    )
    nearest = {
        query: min((edit_distance(query, target), target) for target in targets)
        for query in queries
    }
    result = find_nearest_text(
        create_df(spark, "query string", zip(queries)),
        create_df(spark, "target string, label string", zip(targets, targets)),
        2,
    )
    assert_rows_equal(
        result,
        [(query, label, dist) for query, (dist, label) in nearest.items() if dist <= 2],
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force(spark, min_baskets):
    rng = Random(0)
    baskets = {
        n: {"hot", *rng.sample("abcdefghijklmnop", rng.randrange(4))} for n in range(60)
    }
    # Some pairs reach a support of three only through the largest baskets; others fall one short.
    baskets |= {
        60: set("abcdefghijklmnopqrstuvwxyz"),
        61: set("abcdefgwxyz"),
        62: set("abcdxyz"),
    }
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (
            a,
            b,
            support,
            item_counts[a],
            item_counts[b],
            support * len(baskets) / item_counts[a] / item_counts[b],
        )
        for (a, b), support in pair_counts.items()
        if support >= min_baskets
    ]
    lines = create_df(
        spark, "basket int, item string", rows * 2 + [(None, "a"), (None, "b")]
    )
    assert_rows_equal(
        find_frequent_pairs(lines, "basket", "item", min_baskets), expected
    )


def test_applying_row_diff_reproduces_new_snapshot(spark):
    old = create_df(spark, "a int, b int", [(1, None), (2, None), (None, 3)])
    new = create_df(spark, "a int, b int", [(1, None), (2, 2), (None, 4)])
    changes = diff_rows(old, new)
    assert changes.count() == 4
    assert_rows_equal(apply_row_changes(old, changes), new)
    assert_rows_equal(upsert(old, new.dropna(subset=["b"]), ["a"]), new)


def test_columns_are_reordered_cast_and_validated_against_schema(spark):
    df = create_df(
        spark, "extra int, n string, text string", [(0, "7", "😀😀"), (0, "x", "abc")]
    )
    schema = {"text": "string", "n": "int"}
    assert to_dicts(conform_to_schema(df.filter("n = '7'"), schema)) == [
        {"text": "😀😀", "n": 7}
    ]
    failures = with_failing_columns(df, schema, 2).select("failing_columns")
    assert_rows_equal(failures, [([],), (["n", "text"],)])
    with pytest.raises(MissingColumnsError, match="lacks the columns n"):
        conform_to_schema(df.drop("n"), schema)


def test_transliterates_unicode_to_ascii(spark):
    transliterations = {
        "Велория": "Veloria",
        "Ελλάδα": "Ellada",
        "Λουξεμβούργο": "Louxembourgo",
        "ニッポン": "nippon",
        "भारत": "bharata",
        "한국": "hangug",
        "中国": "zhongguo",
        "Groß Łódź\nＡ": "Gross Lodz\nA",
        "Co\u0302te d’Or 😀": "Cote d'Or ?",
        "Plain": "Plain",
        "": "",
        None: None,
    }
    df = create_df(spark, "country string", zip([*transliterations] * 2))
    assert_rows_equal(
        with_transliteration(df, "ascii", "country"), [*transliterations.items()] * 2
    )
