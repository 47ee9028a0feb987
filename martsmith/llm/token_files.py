"""ORC storage for token ids, supporting parallel reads and single-document lookups.

Each file has the columns ``doc_id``, ``n_tokens`` and ``ids``, all in ORC's integer run-length
encoding. Data is sorted by ascending ``doc_id`` across files, stripes and row groups. Each stripe
can be read by a separate task, and filters on ``doc_id`` skip stripes and row groups using min/max
statistics and Bloom filters.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.batches import list_offsets
from martsmith.llm.corpus import SMALL_TASK_DOCUMENTS
from martsmith.llm.tokenizing import Encoder
from martsmith.operators.pieces import Pieces
from martsmith.operators.running import with_exclusive_running_sum
from martsmith.session import materialize

SCHEMA = "doc_id long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    stripe_bytes: int = 16 << 20,
    row_group_size: int = 1000,
) -> None:
    """Tokenize ``text`` without truncation and write the ids to ``path``, which must not exist.

    Null or empty text is stored as just the EOS token. Null ids sort first, and rows with the same
    id are all written, ordered by text. Other columns are ignored. Empty input produces a file with
    no rows. The shuffle runs before tokenization because token ids take more space than text.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    partitioner = Pieces(texts_df, ["doc_id"], small_task_rows=SMALL_TASK_DOCUMENTS)
    sorted_df = partitioner.distribute(
        partitioner.label(texts_df)
    ).sortWithinPartitions("doc_id", "text")
    encoded_df = sorted_df.select("doc_id", encoder.ids(F.col("text")).alias("ids"))
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_group_size,
        "orc.create.index": True,
        "orc.row.index.stride": row_group_size,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    output_df = encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )
    output_df.write.options(**options).orc(path, mode="errorifexists")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files at ``path``. Filters on ``doc_id`` are pushed down to the ORC indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def build_token_manifest(tokens_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the ids as little-endian 32-bit integers. When assigning offsets,
    rows with the same ``doc_id`` are ordered by token count and then by checksum.
    """

    @F.arrow_udf("long")
    def crc32_udf(ids: pa.Array) -> pa.Array:
        values = ids.flatten().to_numpy().astype("<i4", copy=False)
        spans = pairwise(list_offsets(ids))
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in spans], pa.int64()
        )

    checksums_df = materialize(
        tokens_df.select("doc_id", "n_tokens", crc32_udf("ids").alias("ids_crc32"))
    )
    single_stream_df = checksums_df.withColumn("stream", F.lit(0))
    offsets_df = with_exclusive_running_sum(
        single_stream_df, "start", F.col("n_tokens"), ["stream"], checksums_df.columns
    )
    return offsets_df.select("doc_id", "start", "n_tokens", "ids_crc32")
