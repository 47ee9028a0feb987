"""Resolve id collisions by assigning unused numbers."""

from __future__ import annotations

import logging
from bisect import bisect_left
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.text import first_digit_run
from martsmith.operators.duplicates import with_first_occurrence
from martsmith.operators.joins import anti_join, union_by_name
from martsmith.operators.numbering import number_rows
from martsmith.session import concurrently, materialize, create_single_row_df

log = logging.getLogger(__name__)

# Default pool of numbers for replacement ids.
FIVE_DIGIT_NUMBERS = range(10_000, 100_000)

# Size of the number range that one task probes. Up to this size, Spark applies a per-key row limit
# before the shuffle.
PROBE_BLOCK = 1000


class RekeyResult(NamedTuple):
    """Rows with ``new_id`` and ``rekeyed``, and whether the non-null new ids are unique."""

    rows: DataFrame
    is_unique: bool


def rekey_duplicates(
    df: DataFrame,
    id_col: str,
    order_col: str,
    prefix: str,
    pool: range = FIVE_DIGIT_NUMBERS,
) -> RekeyResult:
    """Rekey each occurrence of an id after the first as ``prefix`` plus an unused ``pool`` number.

    The i-th duplicate gets the i-th unused number. If there are too few, all ids stay unchanged.
    """
    spark = df.sparkSession
    ids = df.select(order_col, id_col).filter(F.col(id_col).isNotNull())
    duplicate_rows = with_first_occurrence(ids, "_first", [id_col], order_col).filter(
        F.col("_first").isNotNull()
    )
    digits = first_digit_run(F.col(id_col))
    used = ids.select(
        F.when(~digits.startswith("0"), digits.try_cast("long")).alias("id")
    )
    unused = anti_join(
        spark.range(pool.start, pool.stop), used.filter(F.col("id") < pool.stop), ["id"]
    )
    duplicates, available = concurrently(
        spark,
        lambda: number_rows(materialize(duplicate_rows.select(order_col)), [order_col]),
        lambda: number_rows(materialize(unused), ["id"]),
    )
    is_unique = duplicates.size <= available.size
    if is_unique:
        assignments = duplicates.rows.join(available.rows, "position").select(
            order_col, F.col("id").alias("_new")
        )
        result = df.join(assignments, order_col, "left")
    else:
        log.warning(
            "%d repeats of %s but only %d free numbers: ids are left as they are",
            duplicates.size,
            id_col,
            available.size,
        )
        result = df.withColumn("_new", F.lit(None))
    new_id = F.concat(F.lit(prefix), F.col("_new").cast("string"))
    columns = {"new_id": F.coalesce(new_id, id_col), "rekeyed": new_id.isNotNull()}
    return RekeyResult(result.withColumns(columns).drop("_new"), is_unique)


def assign_unused_numbers(
    df: DataFrame, order_col: str, used: DataFrame, start: int
) -> DataFrame:
    """Add ``number``: the smallest values >= ``start`` not in ``used``, assigned by ``order_col``."""
    spark = df.sparkSession
    reserved = used.filter(F.col("number") >= start).select("number").distinct()
    numbered, reserved = concurrently(
        spark, lambda: number_rows(df, [order_col]), lambda: materialize(reserved)
    )
    # This range has a free number for every row, even if all reserved numbers fall inside it.
    candidates = spark.range(start, start + numbered.size + reserved.count()).toDF(
        "number"
    )
    available = number_rows(
        materialize(candidates.join(reserved, "number", "left_anti")), ["number"]
    )
    return numbered.rows.join(available.rows, "position").drop("position")


def find_unused_ranges(used: DataFrame, pool: range = FIVE_DIGIT_NUMBERS) -> DataFrame:
    """Return the gaps in ``used.number`` within ``pool``, and past it up to the largest used number."""
    sentinel = create_single_row_df(used.sparkSession).select(
        F.lit(pool.start - 1).alias("number")
    )
    numbers = union_by_name(
        [
            used.filter(F.col("number") >= pool.start).select("number").distinct(),
            sentinel,
        ]
    )
    numbered = number_rows(materialize(numbers), ["number"]).rows
    next_numbers = numbered.select(
        (F.col("position") - 1).alias("position"), F.col("number").alias("following")
    )
    gap_start = F.col("number") + 1
    gap_end = F.coalesce("following", F.lit(pool.stop)) - 1
    return (
        numbered.join(next_numbers, "position", "left")
        .filter(gap_start <= gap_end)
        .select(
            gap_start.alias("range_start"),
            gap_end.alias("range_end"),
            (gap_end - gap_start + 1).alias("free_count"),
        )
    )


def assign_by_linear_probing(
    requests: DataFrame, reserved: DataFrame, limit: int
) -> DataFrame:
    """Assign each request, in ``turn`` order, the first free number at or above its starting number.

    ``requests`` has a unique ``turn`` and a starting ``number`` of at most ``limit``. ``reserved``
    lists each ``number`` below ``limit`` that is already in use. Returns ``turn`` and the assigned
    ``number``.

    Blocks of numbers are probed in parallel. Requests that find no free number overflow to the next
    block, where they may displace later requests; this repeats until convergence. All numbers from
    ``limit`` onwards are free, so requests that reach it are numbered sequentially.
    """
    number = F.col("number")
    block = F.floor(number / PROBE_BLOCK)
    request_window = Window.partitionBy("number").orderBy("turn")
    reserved = reserved.select("number", block.alias("block"))

    def assign_block(key: tuple, table: pa.Table) -> pa.Table:
        block_start = key[0].as_py() * PROBE_BLOCK
        pairs = list(zip(table["turn"].to_pylist(), table["number"].to_pylist()))
        occupied = {slot for turn, slot in pairs if turn is None}
        free_slots = [
            n
            for n in range(block_start, min(block_start + PROBE_BLOCK, limit))
            if n not in occupied
        ]
        assigned = {}
        for turn, slot in sorted(pair for pair in pairs if pair[0] is not None):
            if (index := bisect_left(free_slots, slot)) < len(free_slots):
                assigned[turn] = free_slots.pop(index)
        return pa.table(
            {
                "turn": pa.array(assigned.keys(), pa.int64()),
                "won": pa.array(assigned.values(), pa.int64()),
            }
        )

    while True:
        # At most PROBE_BLOCK requests per number can fit in a block; the rest overflow unprobed.
        candidates = (
            requests.filter(number < limit)
            .withColumns({"block": block, "place": F.row_number().over(request_window)})
            .filter(F.col("place") <= PROBE_BLOCK)
        )
        blocks = union_by_name([candidates, reserved]).groupBy("block")
        assignments = blocks.applyInArrow(assign_block, "turn long, won long")
        next_block_start = F.least((block + 1) * PROBE_BLOCK, F.lit(limit))
        requests = materialize(
            requests.join(assignments, "turn", "left").select(
                "turn",
                F.coalesce("won", next_block_start).alias("number"),
                F.col("won").isNull().alias("moved"),
            )
        )
        if requests.filter(F.col("moved") & (number < limit)).isEmpty():
            break

    overflow = number_rows(requests.filter(number >= limit), ["turn"]).rows
    return union_by_name(
        [
            requests.filter(number < limit).select("turn", "number"),
            overflow.select("turn", (F.col("position") + limit).alias("number")),
        ]
    )
