"""Encode text as events for a byte-level model, packing each byte and its context into one integer.

Text is normalized by lowercasing ASCII letters, following each word with one space and appending an
end marker. Context extends back to the space before the current word, clamped to between
``MIN_HISTORY`` and ``MAX_HISTORY`` bytes. Events repeat often, so models need only distinct ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from martsmith.llm.batches import lengths_to_offsets, segment_sums, text_bytes

MIN_HISTORY, MAX_HISTORY = 3, 6

# The end marker never occurs in valid UTF-8.
SPACE, END = 0x20, 0xFF

_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(
        f"{ascii_uppercase}\t\n\v\f\r".encode(), f"{ascii_lowercase}     ".encode()
    ),
    np.uint8,
)
_HISTORY_MASKS = np.array(
    [(256 << 8 * length) - 1 for length in range(MAX_HISTORY + 1)]
)


def extract_byte_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the events (current byte in the low bits) and per-text offsets for non-null texts."""
    stream, offsets = _normalize_bytes(texts)
    padded = np.concatenate([np.full(7, END, np.uint8), stream])
    windows = np.ndarray(len(stream), ">i8", padded, strides=(1,))

    positions = np.arange(len(stream), dtype=np.int32)
    prev_bytes = padded[6:-1]
    word_starts = np.maximum.accumulate(
        positions * ((prev_bytes == SPACE) | (prev_bytes == END))
    )
    context_lengths = np.clip(positions - word_starts + 1, MIN_HISTORY, MAX_HISTORY)
    # Truncate the context at the preceding end marker so the previous text doesn't leak into it.
    for i in range(MIN_HISTORY - 1):
        context_lengths[offsets[:-1][np.diff(offsets) > i] + i] = i + 1
    return windows & _HISTORY_MASKS.take(context_lengths), offsets


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    terminators = np.tile([SPACE, END], len(texts))
    stream = np.insert(
        _NORMALIZATION_TABLE[data], np.repeat(offsets[1:], 2), terminators
    )
    is_space = stream == SPACE
    keep_mask = ~(
        is_space & np.concatenate([[True], (is_space | (stream == END))[:-1]])
    )
    lengths = segment_sums(keep_mask, offsets + 2 * np.arange(len(offsets)), np.int32)
    return stream[keep_mask], lengths_to_offsets(lengths)
