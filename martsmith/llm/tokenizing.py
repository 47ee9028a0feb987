"""Tokenize Spark text columns using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from martsmith.llm.batches import lengths_to_offsets, list_offsets, map_texts

# Limits for each Python worker's token id cache: maximum entries and maximum word length.
CACHED_WORDS, CACHED_LENGTH = 600_000, 32

_PROBE_TEXT = "  It's 12 o'clock,\tdear\r\n\r\nCafé!? (a.b) x&&y#z; q: 5$ a%b c*d e$ \x0b\x0c end. "


class Encoder:
    """Tokenizes texts without truncation or special tokens, then appends ``eos_token_id``.

    Null text is treated as an empty string. The tokenizer file is read on the driver and
    broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, eos_token_id: int):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        # Workers reuse broadcast values, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer_json, {}))
        self._end_id = eos_token_id

    def ids(self, text: Column) -> Column:
        """Return an array of token ids for each text."""
        broadcast_state = self._shared
        eos_token_id = self._end_id

        def encode_with_eos(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids, offsets in _encode_chunks(chunks, *broadcast_state.value):
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield pa.ListArray.from_arrays(
                    offsets + np.arange(len(offsets)), ids_with_eos
                )

        return map_texts(text, encode_with_eos, "array<int>")

    def count(self, text: Column) -> Column:
        """Return the token count of each text, including the EOS token."""
        broadcast_state = self._shared

        def count_tokens(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, offsets in _encode_chunks(chunks, *broadcast_state.value):
                yield pa.array(np.diff(offsets) + 1)

        return map_texts(text, count_tokens, "long")


def _encode_chunks(
    chunks: Iterator[pa.Array], tokenizer_json: str, cache: dict[str, bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token ids and per-text offsets for each chunk.

    A tokenizer that drops whitespace and splits letters from punctuation encodes words regardless
    of context. If a probe text confirms this, words are encoded once rather than per occurrence.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe_ids, _ = _encode_by_word(tokenizer, pa.array([_PROBE_TEXT]), {})
    is_context_independent = [probe_ids.tobytes()] == _encode_to_packed_ids(
        tokenizer, [_PROBE_TEXT]
    )
    for texts in chunks:
        if is_context_independent:
            yield _encode_by_word(tokenizer, texts, cache)
        else:
            id_lists = _unpack_ids(_encode_to_packed_ids(tokenizer, texts.to_pylist()))
            yield id_lists.values.to_numpy(), list_offsets(id_lists)


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    spaced_texts = pc.replace_substring_regex(
        texts, "([A-Za-z])([.,!?;:#$%&*])", r"\1 \2"
    )
    words = pc.ascii_split_whitespace(spaced_texts)
    dict_encoded = words.flatten().dictionary_encode()
    unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    packed_ids = np.fromiter(map(cache.get, unique_words), object, len(unique_words))

    is_cache_miss = np.equal(packed_ids, None)
    new_words = unique_words[is_cache_miss].tolist()
    new_ids = _encode_to_packed_ids(tokenizer, new_words)
    packed_ids[is_cache_miss] = np.array(new_ids, object)
    cacheable_entries = (
        entry for entry in zip(new_words, new_ids) if len(entry[0]) <= CACHED_LENGTH
    )
    cache.update(islice(cacheable_entries, CACHED_WORDS - len(cache)))

    ids_per_word = _unpack_ids(packed_ids.tolist()).take(dict_encoded.indices)
    return (
        ids_per_word.flatten().to_numpy(),
        list_offsets(ids_per_word)[list_offsets(words)],
    )


def _encode_to_packed_ids(
    tokenizer: Tokenizer, texts: list[str], batch_size: int = 512
) -> list[bytes]:
    return [
        array("i", encoding.ids).tobytes()
        for start in range(0, len(texts), batch_size)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + batch_size], add_special_tokens=False
        )
    ]


def _unpack_ids(packed_ids: list[bytes]) -> pa.ListArray:
    lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.frombuffer(b"".join(packed_ids), np.int32)
    )
