"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Planning shuffles sizes, not tokens. Pieces are hash-partitioned into shards of bounded size, so hot
sources and large duplicate clusters do not cause skew. Each shard packs hard-to-place pieces first.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.copies import explode_copies
from martsmith.operators.joins import lookup_join
from martsmith.session import materialize


class BinConstraints(NamedTuple):
    """Per-bin constraints, in addition to the limit of one piece per duplicate cluster.

    A bin holds up to ``capacity`` tokens from at most ``max_sources`` sources. Each pair in
    ``apart`` is mutually exclusive. Pairing a source with itself limits it to one piece per bin.
    """

    capacity: int
    max_sources: float = math.inf
    apart: tuple[tuple[str | None, str | None], ...] = ()


class _Bin(NamedTuple):
    """The state of a bin, ordered by remaining capacity and then by creation order."""

    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    size: Column,
    cluster: Column,
    constraints: BinConstraints,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each document's ``size`` tokens to bins, returning one row per document piece.

    Only documents that exceed the capacity are split, into full pieces and a remainder. A piece
    covers ``n_tokens`` tokens from ``piece_start`` and is placed at ``bin_offset`` in ``bin_id``.
    Rows also include ``doc_id``, ``source``, ``cluster`` and ``copy``, a zero-based index over
    duplicate rows, all of which are packed. Each shard holds about ``shard_pieces`` pieces.

    A null or negative size is treated as 0 and yields one empty piece. Null clusters never
    conflict, null is its own source, and null ids are preserved. Ties are broken by cluster, source
    and id, and the oldest bin is preferred. Other columns are ignored. Empty input yields no bins.
    """
    if constraints.capacity < 1 or constraints.max_sources < 1:
        raise ValueError("a bin must take at least one token and one source")
    sizes_df = docs.select(
        "doc_id", "source", cluster, F.greatest(size, F.lit(0)).cast("long")
    )
    key_cols = ["doc_id", "source", "cluster", "size"]
    copy_counts_df = materialize(
        sizes_df.toDF(*key_cols).groupBy(*key_cols).agg(F.count("*").alias("copies"))
    )
    last_token_index = F.greatest(F.col("size") - 1, F.lit(0))
    piece_count = F.floor(last_token_index / constraints.capacity) + 1
    total_pieces, max_copies = copy_counts_df.agg(
        F.sum(piece_count * F.col("copies")), F.max("copies")
    ).first()
    num_shards = max(1, math.ceil((total_pieces or 0) / shard_pieces))

    piece_starts = F.sequence(F.lit(0), last_token_index, F.lit(constraints.capacity))
    remaining_tokens = F.col("size") - F.col("piece_start")
    pieces_df = (
        explode_copies(copy_counts_df, max_copies or 0)
        .withColumn("piece_start", F.explode(piece_starts))
        .withColumn("n_tokens", F.least(remaining_tokens, F.lit(constraints.capacity)))
        .withColumn(
            "shard", F.pmod(F.xxhash64(*key_cols, "copy", "piece_start"), num_shards)
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_by_packing_priority(shard)
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        for name, values in zip(
            ("bin", "bin_offset"), zip(*pack_best_fit(*columns, constraints))
        ):
            shard = shard.append_column(name, pa.array(values, pa.int64()))
        return shard

    packed_df = pieces_df.groupBy("shard").applyInArrow(
        pack_shard, f"{pieces_df.schema.toDDL()}, bin long, bin_offset long"
    )
    return packed_df.withColumn(
        "bin_id", F.col("bin") * num_shards + F.col("shard")
    ).select(
        "doc_id",
        "copy",
        "piece_start",
        "n_tokens",
        "bin_id",
        "bin_offset",
        "source",
        "cluster",
    )


def pack_sequences(
    docs: DataFrame, token_ids: Column, cluster: Column, constraints: BinConstraints
) -> DataFrame:
    """Pack ``token_ids`` using the plan from ``pack_documents``, returning one row per bin.

    Each row has ``bin_id``, unpadded ``ids`` and an ordered ``pieces`` array (``doc_id``,
    ``piece_start``, ``n_tokens``) for building attention masks. Null ``token_ids`` are treated as
    empty. Rows with a duplicate or null ``doc_id`` each contribute their own tokens.
    """
    input_df = docs.select(
        "doc_id", "source", cluster, F.coalesce(token_ids, F.array())
    )
    derived_cols = {
        "content": F.concat_ws(":", "doc_id", F.xxhash64("ids")),
        "size": F.size("ids"),
    }
    encoded_df = materialize(
        input_df.toDF("doc_id", "source", "cluster", "ids").withColumns(derived_cols)
    )
    content_keyed_df = encoded_df.withColumn("doc_id", F.col("content"))
    plan_df = pack_documents(
        content_keyed_df, F.col("size"), F.col("cluster"), constraints
    )

    def slice_piece(start: Column) -> Column:
        piece_tokens = F.slice("ids", start + 1, constraints.capacity).alias("ids")
        return F.struct(start.cast("long").alias("piece_start"), piece_tokens)

    piece_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(constraints.capacity)
    )
    pieces_df = encoded_df.select(
        "content", "doc_id", F.inline(F.transform(piece_starts, slice_piece))
    )
    join_keys = ["content", "piece_start"]
    joined_df = lookup_join(
        plan_df.withColumnRenamed("doc_id", "content"),
        pieces_df.dropDuplicates(join_keys),
        join_keys,
    )

    piece_metadata = F.struct("doc_id", "piece_start", "n_tokens").alias("piece")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "n_tokens", piece_metadata, "ids"))
    )
    bins_df = joined_df.groupBy("bin_id").agg(sorted_pieces.alias("held"))
    return bins_df.select(
        "bin_id",
        F.flatten("held.ids").alias("ids"),
        F.col("held.piece").alias("pieces"),
    )


def _sort_by_packing_priority(pieces: pa.Table) -> pa.Table:
    """Sort pieces by token count times the number of pieces in their cluster, descending.

    Each duplicate needs a separate bin, so many small ones would not fit if they were packed last.
    """
    clusters = pieces["cluster"].to_pylist()
    cluster_sizes = {**Counter(clusters), None: 1}
    priority = pieces["n_tokens"].to_numpy() * [
        cluster_sizes[cluster] for cluster in clusters
    ]
    tiebreak_cols = ("cluster", "source", "doc_id", "size", "copy", "piece_start")
    sort_keys = [
        ("demand", "descending"),
        *((name, "ascending") for name in tiebreak_cols),
    ]
    return (
        pieces.append_column("demand", [priority])
        .sort_by(sort_keys)
        .drop_columns("demand")
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    constraints: BinConstraints,
) -> Iterator[tuple[int, int]]:
    """Assign each piece, in order, to the fullest eligible bin and yield its bin number and offset."""
    source_bits = _assign_bit_masks(dict.fromkeys(sources))
    duplicate_clusters = (
        name
        for name, count in Counter(clusters).items()
        if count > 1 and name is not None
    )
    cluster_bits = _assign_bit_masks(duplicate_clusters)
    conflict_masks = dict.fromkeys(source_bits, 0)
    for source_a, source_b in constraints.apart:
        if source_a in source_bits and source_b in source_bits:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]

    bins: list[_Bin] = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        index = bisect_left(bins, (size,))
        while index < len(bins) and (
            bins[index].clusters & cluster_bit
            or bins[index].sources & conflict_masks[source]
            or (bins[index].sources | source_bit).bit_count() > constraints.max_sources
        ):
            index += 1
        target_bin = (
            bins.pop(index)
            if index < len(bins)
            else _Bin(constraints.capacity, len(bins))
        )
        updated_masks = (
            target_bin.sources | source_bit,
            target_bin.clusters | cluster_bit,
        )
        insort(
            bins, _Bin(target_bin.residual - size, target_bin.number, *updated_masks)
        )
        yield target_bin.number, constraints.capacity - target_bin.residual


def _assign_bit_masks(names: Iterable[Hashable]) -> dict[Hashable, int]:
    """Assign each name a unique bit so that the bitmasks are collision-free."""
    return {name: 1 << index for index, name in enumerate(names)}
