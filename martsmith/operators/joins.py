"""Skew-tolerant joins that let adaptive query execution (AQE) spread hot keys across tasks.

Spark splits a skewed partition only if both join inputs come directly from a shuffle, and never
splits the null-supplying side of an outer join. These functions structure their query plans to
work around both restrictions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.running import with_previous
from martsmith.operators.skew import has_hot_key


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def force_shuffle(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Force a join on these keys to shuffle ``df``, even if it is already partitioned by them.

    ``greatest(key, key)`` leaves the values unchanged, but the optimizer doesn't simplify it away.
    """
    return df.withColumns({key: F.greatest(key, key) for key in on})


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join so that Spark can split hot keys in ``left``, or on both sides of an inner join.

    ``right`` is often an aggregate or a join on the same key. Spark would reuse its partitioning,
    which prevents skew splitting, so it goes through ``force_shuffle``. A side that turns out small
    is still broadcast. With ``null_safe``, null keys match each other.
    """
    key_aliases = {key: f"_key_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    aliased_right = force_shuffle(right, on).withColumnsRenamed(key_aliases)
    return left.join(aliased_right, conditions, how).drop(*key_aliases.values())


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Left join ``df``, which may be skewed, to a ``lookup`` table with one row per key."""
    return skew_join(df, lookup, on, "left", null_safe)


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key is in ``right``, once each however many rows match."""
    return skew_join(left, right.select(*on).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key is null or not in ``right``."""
    return skew_join(left, right.select(*on).distinct(), on, "left_anti")


def with_missing_keys(
    df: DataFrame, required_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Append a null-padded row for each non-null key in ``required_keys`` missing from ``df``.

    An inner join with the result acts as a left outer join that tolerates skew on either side.
    """
    return union_by_name(
        [
            df,
            _key_presence_by_side(required_keys, df, on)
            .filter(~F.col("_in_right"))
            .select(*on),
        ]
    )


def full_outer_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], is_skewed: bool | None = None
) -> DataFrame:
    """Full outer join with skew handling on both sides. Detects skew if ``is_skewed`` is None.

    Spark can't split skewed partitions in a native full outer join. If there is a hot key, each
    side is padded with its missing keys and an inner join is used instead.
    """
    if not (has_hot_key([left, right], on) if is_skewed is None else is_skewed):
        return left.join(right, list(on), "full")
    keys = _key_presence_by_side(left, right, on)
    unmatched_keys = keys.filter(F.col("_in_left") != F.col("_in_right"))
    padded_left = union_by_name([left, unmatched_keys.filter("_in_right").select(*on)])
    padded_right = union_by_name([right, unmatched_keys.filter("_in_left").select(*on)])
    joined = padded_left.join(padded_right, list(on))
    return union_by_name([joined, _null_key_rows(left, on), _null_key_rows(right, on)])


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all column names common to both sides."""
    join_keys = [column for column in left.columns if column in right.columns]
    if not join_keys:
        raise ValueError("a natural join needs at least one shared column")
    return left.join(right, join_keys, how)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    on: Sequence[str],
    time_col: str,
    event_id_col: str,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event's ``time_col``.

    States must be unique by key and time, and null times sort first. Events and states are unioned
    into one timeline, so each event matches at most one state.
    """
    value_cols = [column for column in states.columns if column not in (*on, time_col)]
    keyed_states = states.filter(_is_key_not_null(on)).select(
        *on, time_col, F.struct(*value_cols).alias("_state")
    )
    # States have a null event id, so they sort before events with the same time.
    timeline = with_previous(
        union_by_name([events, keyed_states]),
        "_latest",
        F.col("_state"),
        on,
        [time_col, event_id_col],
    )
    return timeline.filter(F.col("_state").isNull()).select(
        *events.columns, "_latest.*"
    )


def _key_presence_by_side(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each distinct non-null key with ``_in_left`` and ``_in_right`` flags."""
    tagged = union_by_name(
        side.select(*on, F.lit(is_left).alias("_is_left")).filter(_is_key_not_null(on))
        for side, is_left in ((left, True), (right, False))
    )
    return tagged.groupBy(*on).agg(
        F.max("_is_left").alias("_in_left"), (~F.min("_is_left")).alias("_in_right")
    )


def _is_key_not_null(on: Sequence[str]) -> Column:
    return reduce(lambda acc, key: acc & F.col(key).isNotNull(), on, F.lit(True))


def _null_key_rows(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.filter(~_is_key_not_null(on))
