"""Pass Arrow data to NumPy in size-bounded chunks, regardless of the session's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20


def chunks(values: pa.Array, sizes: np.ndarray, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of total size at most ``limit``, excluding each one's first item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // limit, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``limit`` bytes, replacing nulls with empty strings."""
    for batch in batches:
        for texts in chunks(
            batch, pc.binary_length(batch).fill_null(0).to_numpy(), limit
        ):
            yield texts.fill_null("").cast(pa.string())


def map_texts(
    text: Column,
    map_fn: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    result_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``map_fn`` to each task's text chunks in an Arrow UDF, producing one value per text.

    Invalid UTF-8 bytes, which Spark accepts but Arrow rejects, become replacement characters.
    """

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map_fn(iter_text_chunks(batches, limit))

    return map_batches(F.make_valid_utf8(text))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of non-null lists into their flattened values."""
    return lengths_to_offsets(lists.value_lengths().to_numpy())
