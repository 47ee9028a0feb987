"""Dictionary-encode low-cardinality columns as a single integer to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup_join
from martsmith.session import materialize

CODE_COLUMN = "_code"

# Approximate limit on the number of dictionary entries to broadcast.
MAX_ENTRIES = 100_000


class DictionaryEncoder:
    """Assign a code to each combination of ``columns`` in a materialized table, including nulls.

    If the dictionary is too large to broadcast, encoding and decoding are no-ops.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._columns, self._entries = columns, None
        if columns and _estimate_cardinality(df, columns) <= MAX_ENTRIES:
            # The codes are non-deterministic, so materialize them before anything depends on them.
            entries = df.select(*columns).distinct()
            dictionary = materialize(
                entries.withColumn(CODE_COLUMN, F.monotonically_increasing_id())
            )
            self._entries = F.broadcast(dictionary)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the columns with their code. ``rows`` must come from the original table."""
        if self._entries is None:
            return rows
        return lookup_join(rows, self._entries, self._columns, null_safe=True).drop(
            *self._columns
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Restore the original columns of encoded rows."""
        return (
            rows
            if self._entries is None
            else rows.join(self._entries, CODE_COLUMN).drop(CODE_COLUMN)
        )


def _estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> int:
    return df.agg(F.approx_count_distinct(F.xxhash64(*columns))).first()[0]
