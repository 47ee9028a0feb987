"""Context-mixing language model that scores a text by the number of bits needed to encode it.

Training uses every byte of every text. Spark counts the distinct byte events, and the counts are
aggregated into the predictors' fixed-size hash tables. A mixer is then trained online, in a single
pass over each shard of events, and the per-shard mixers are averaged. Scoring does not update the
model, so a text's score does not depend on the other texts in its task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.batches import map_texts, segment_sums, iter_text_chunks
from martsmith.llm.bit_mixer import (
    PREDICTORS,
    BitContexts,
    Mixer,
    Predictors,
    hash_keys,
    count_table_slots,
)
from martsmith.llm.byte_events import extract_byte_events
from martsmith.session import materialize

EVENTS_PER_TABLE_TASK = 1 << 21
EVENTS_PER_SHARD = 1 << 18
EVENTS_PER_UPDATE = 256
EVENTS_PER_LOOKUP = 2048
CELLS_PER_BLOCK = 1 << 16
# Each scoring task memoizes event costs in a direct-mapped cache with 2**MEMO_BITS slots.
MEMO_BITS = 21
SCORED_CHUNK_BYTES = 1 << 19


class ContextModel(NamedTuple):
    """A trained model: the predictors, their broadcast ``counts`` and the mixer."""

    predictors: Predictors
    counts: Broadcast
    mixer: Mixer

    def information(self, text: Column) -> Column:
        """Return a struct of ``bits``, ``n_bytes`` and ``bits_per_byte`` for each full text.

        Bytes are counted as in ``extract_byte_events``, so a null or empty text has one: the
        end-of-text marker. Scoring runs row by row on any DataFrame and needs no shuffle.
        """

        def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cached_events = np.full(1 << MEMO_BITS, -1)
            cached_costs = np.zeros(1 << MEMO_BITS, np.float32)
            for texts in chunks:
                events, offsets = extract_byte_events(texts)
                slots = hash_keys(events, MEMO_BITS)
                costs = cached_costs.take(slots)
                is_miss = cached_events.take(slots) != events
                new_events, inverse = np.unique(events[is_miss], return_inverse=True)
                new_costs = self._costs(new_events)
                costs[is_miss] = new_costs[inverse]
                slots, indices = np.unique(
                    hash_keys(new_events, MEMO_BITS), return_index=True
                )
                cached_events[slots], cached_costs[slots] = (
                    new_events[indices],
                    new_costs[indices],
                )

                bits = segment_sums(costs, offsets, np.float64)
                n_bytes = np.diff(offsets)
                names = ["bits", "n_bytes", "bits_per_byte"]
                yield pa.StructArray.from_arrays([bits, n_bytes, bits / n_bytes], names)

        schema = "bits double, n_bytes long, bits_per_byte double"
        return map_texts(text, score_chunks, schema, SCORED_CHUNK_BYTES)

    def _costs(self, events: np.ndarray) -> np.ndarray:
        costs = np.empty(len(events), np.float32)
        counts = self.counts.value
        for chunk in _iter_slices(len(events), EVENTS_PER_LOOKUP):
            costs[chunk] = self.mixer.costs(
                counts, BitContexts.of(events[chunk], self.predictors)
            )
        return costs


def train_context_model(
    docs: DataFrame, predictors: Predictors = PREDICTORS
) -> ContextModel:
    """Train on the full ``text`` of every row, with two or more ``predictors`` of increasing order.

    Null texts are treated as empty, and rows are not deduplicated. Other columns are ignored. Empty
    input gives a uniform model with a cost of 8 bits per byte.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_events, "event long, uses long"
    )
    events = materialize(
        partial_counts.groupBy("event").agg(F.sum("uses").alias("uses"))
    )
    n_distinct = events.count()
    counts = docs.sparkSession.sparkContext.broadcast(
        _count_bits(events, n_distinct, predictors)
    )
    return ContextModel(
        predictors, counts, _train_mixer(events, n_distinct, predictors, counts)
    )


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batch["text"] for batch in batches):
        events, _ = extract_byte_events(texts)
        yield pa.record_batch(
            list(np.unique(events, return_counts=True)), ["event", "uses"]
        )


def _count_bits(
    events: DataFrame, n_distinct: int, predictors: Predictors
) -> np.ndarray:
    """Count the 0 and 1 bits per slot. Tasks build full tables, which Spark sums block by block."""
    n_cells = 2 * count_table_slots(predictors)

    def build_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_cells, np.int64)
        for batch in batches:
            for chunk in _iter_slices(len(batch), EVENTS_PER_LOOKUP):
                contexts = BitContexts.of(batch["event"][chunk].to_numpy(), predictors)
                freqs = np.repeat(batch["uses"][chunk].to_numpy(), 8)
                for slots in contexts.slots:
                    np.add.at(table, 2 * slots + contexts.values, freqs)
        for chunk in _iter_slices(n_cells, CELLS_PER_BLOCK):
            yield pa.record_batch(
                {"first": [chunk.start], "block": [table[chunk].tobytes()]}
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, block in zip(batch["first"].to_pylist(), batch["block"]):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(
                    block.as_buffer(), np.int64
                )
        for offset, total in totals.items():
            yield pa.record_batch(
                {"first": [offset], "block": [np.float32(total).tobytes()]}
            )

    schema = "first long, block binary"
    tables = events.coalesce(1 + n_distinct // EVENTS_PER_TABLE_TASK).mapInArrow(
        build_table, schema
    )
    counts = np.zeros(n_cells, np.float32)
    for offset, block in (
        tables.repartition("first").mapInArrow(sum_blocks, schema).collect()
    ):
        counts[offset : offset + CELLS_PER_BLOCK] = np.frombuffer(block, np.float32)
    return counts.reshape(-1, 2)


def _train_mixer(
    events: DataFrame, n_distinct: int, predictors: Predictors, counts: Broadcast
) -> Mixer:
    """Train one mixer per shard and average them, weighting each parameter by its usage.

    Events are sorted by a hash of their context, so all bytes that follow the same context are
    trained on together. Seen separately, each would push the weights in a different direction.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("rank", "ascending"), ("event", "ascending")])
        mixer = Mixer(predictors)
        sorted_events = shard["event"].to_numpy()
        freqs = shard["uses"].to_numpy()
        for chunk in _iter_slices(len(shard), EVENTS_PER_UPDATE):
            mixer.learn(
                counts.value,
                BitContexts.of(sorted_events[chunk], predictors),
                freqs[chunk],
            )
        used_indices = np.flatnonzero(mixer.experience)
        columns = [
            used_indices,
            mixer.parameters[used_indices],
            mixer.experience[used_indices],
        ]
        return pa.table(columns, ["place", "value", "experience"])

    n_shards = max(1, math.ceil(n_distinct / EVENTS_PER_SHARD))
    hashed_events = events.withColumn("rank", F.xxhash64(F.shiftright("event", 8)))
    weighted_means = (
        hashed_events.groupBy(F.pmod("rank", n_shards))
        .applyInArrow(train_shard, "place long, value float, experience double")
        .groupBy("place")
        .agg(F.sum(F.col("value") * F.col("experience")) / F.sum("experience"))
    )
    mixer = Mixer(predictors)
    for index, value in weighted_means.collect():
        mixer.parameters[index] = value
    return mixer


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))
