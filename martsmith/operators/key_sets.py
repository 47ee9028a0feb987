"""Filter a large table by a set of keys, using a Bloom filter to avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup_join, skew_join, union_by_name
from martsmith.session import materialize

# Maximum number of Bloom filter rows to broadcast, regardless of the number of keys.
SLOTS = 1 << 19


class KeySet:
    """The keys of a materialized table with one row per key, possibly too large to broadcast.

    A plain join would then shuffle the entire other side. Instead, each key sets two bits in one of
    the ``SLOTS`` of a broadcast Bloom filter. Rows it rejects can't match, so only the rest go into
    the exact join. More keys raise the false positive rate but never change the result.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str]):
        self._keys, self._on = keys.select(*on), on
        key_hash = F.xxhash64(*on)
        bits = F.array(*(F.lit(1 << bit).cast("long") for bit in range(63)))
        first_bit, second_bit = (
            bits[F.pmod(F.shiftright(key_hash, shift), 63).cast("int")]
            for shift in (24, 44)
        )
        self._slot = F.pmod(key_hash, SLOTS)
        self._marks = first_bit.bitwiseOR(second_bit)
        slot_masks = keys.groupBy(self._slot.alias("_slot")).agg(
            F.bit_or(self._marks).alias("_marks")
        )
        self._slots = materialize(slot_masks)

    def rows_inside(self, rows: DataFrame) -> DataFrame:
        """Return matching rows, like ``semi_join``. Key column types must match the set's."""
        return skew_join(
            self._sift(rows, "left_semi"), self._keys, self._on, "left_semi"
        )

    def rows_outside(self, rows: DataFrame) -> DataFrame:
        """Return unmatched rows, like ``anti_join``. Materialize ``rows``, as it is read twice."""
        return self.split(rows)[1]

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into matched and unmatched rows, reusing one materialized exact join for both."""
        keys = self._keys.withColumn("_found", F.lit(True))
        is_matched = F.isnotnull("_found")
        candidates = materialize(
            lookup_join(self._sift(rows, "left_semi"), keys, self._on), compact=True
        )
        matched, false_positives = (
            candidates.filter(cond).drop("_found") for cond in (is_matched, ~is_matched)
        )
        return matched, union_by_name([self._sift(rows, "left_anti"), false_positives])

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        might_contain = F.col("_marks").bitwiseAND(self._marks) == self._marks
        return rows.join(
            F.broadcast(self._slots),
            (self._slot == F.col("_slot")) & might_contain,
            how,
        )
