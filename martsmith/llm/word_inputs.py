"""Word-level and character-level input features for the toxicity network.

Each level provides an embedding trained with the network and a log-count ratio computed from the
training documents (Wang and Manning, ACL 2012). Labels apply to whole documents, in which few words
are offensive; the ratios highlight those words, so the network converges quickly on a small sample.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from itertools import pairwise
from string import punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from martsmith.llm.batches import lengths_to_offsets, list_offsets, text_bytes

EMBEDDING_WIDTH = 4
# Two embeddings, two ratios, and a constant bias input for the network's cells.
INPUT_WIDTH = 2 * EMBEDDING_WIDTH + 3

EMBEDDED_WORDS = 1 << 13
TRIGRAM_BITS = 12
NGRAM_LENGTHS = range(3, 9)
WORDS_PER_SLICE = 1 << 13

# Ratios are smoothed with this many pseudo-documents, and only the excess over the floor is kept.
PRIOR_DOCUMENTS, RATIO_FLOOR = 8, 0.7

_SEPARATORS = (punctuation + whitespace).encode()
_SEPARATOR_TO_SPACE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``uses`` indexes ``distinct``, and ``bounds`` has text offsets."""

    distinct: np.ndarray
    uses: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them on ASCII whitespace and punctuation."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    normalized = pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (offsets, _SEPARATOR_TO_SPACE[data]))
    )
    tokens = pc.ascii_split_whitespace(normalized)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        list_offsets(tokens)
    ]
    return TokenizedTexts(
        encoded.dictionary.to_numpy(zero_copy_only=False),
        encoded.indices.to_numpy(),
        offsets,
    )


def index_words(chunks: Iterable[pa.Array]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary of all chunks, and each text as an array of vocabulary indices."""
    vocab, texts = {}, []
    for words in map(split_words, chunks):
        word_ids = np.int32(
            [vocab.setdefault(word, len(vocab)) for word in words.distinct]
        )
        texts += [
            word_ids[words.uses[start:end]] for start, end in pairwise(words.bounds)
        ]
    return np.array(list(vocab), object), texts


def _iter_ngram_hashes(
    words: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (character n-gram hashes, word indices) for the space-padded words."""
    for start in range(0, len(words), WORDS_PER_SLICE):
        batch = words[start : start + WORDS_PER_SLICE]
        code_points = np.frombuffer(
            f" {'  '.join(batch)} ".encode("utf-32-le"), np.uint32
        )
        padded_lengths = np.fromiter(map(len, batch), np.int64, len(batch)) + 2
        word_ids = np.repeat(np.arange(len(batch)), padded_lengths)
        remaining_chars = np.cumsum(padded_lengths)[word_ids] - np.arange(
            len(code_points)
        )
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for length in range(1, max(lengths) + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length in lengths:
                valid_starts = np.flatnonzero(remaining_chars >= length)
                yield hashes[valid_starts], start + word_ids[valid_starts]


class ToxicityRatios(NamedTuple):
    """Positive log-count ratios, indexed by word and by character n-gram hash."""

    words: pd.Series
    grams: pd.Series

    def of(self, words: np.ndarray) -> np.ndarray:
        """Look up each word's own ratio and the maximum ratio of its n-grams."""
        ratios = np.zeros((len(words), 2), np.float32)
        ratios[:, 0] = self.words.reindex(words, fill_value=0)
        for hashes, word_ids in _iter_ngram_hashes(words, NGRAM_LENGTHS):
            rows = self.grams.index.get_indexer(hashes)
            np.maximum.at(
                ratios[:, 1],
                word_ids[rows >= 0],
                self.grams.to_numpy()[rows[rows >= 0]],
            )
        return ratios


def compute_toxicity_ratios(
    words: np.ndarray, texts: list[np.ndarray], labels: np.ndarray
) -> list[ToxicityRatios]:
    """Compute ratios for unseen texts, clean training texts and toxic training texts, in order.

    Training ratios use leave-one-out counts so that a text's label doesn't leak into its features.
    """
    counts = np.zeros((len(words), 2), np.int32)
    for text, label in zip(texts, labels):
        counts[np.unique(text), label] += 1
    priors = np.float32(PRIOR_DOCUMENTS * (counts.sum(axis=0) + 1) / (counts.sum() + 2))

    def iter_ratio_tables(class_counts: pd.DataFrame) -> Iterator[pd.Series]:
        for held_out in np.float32([[0, 0], [1, 0], [0, 1]]):
            adjusted_counts = np.maximum(
                class_counts.to_numpy(np.float32) - held_out, 0
            )
            log_clean, log_toxic = np.log1p(adjusted_counts / priors).T
            ratios = pd.Series(log_toxic - log_clean - RATIO_FLOOR, class_counts.index)
            yield ratios[ratios > 0]

    def count_ngrams(length: int) -> pd.DataFrame:
        parts = [pd.DataFrame(counts[:0], np.uint64([]))]
        for hashes, word_ids in _iter_ngram_hashes(words, [length]):
            parts.append(
                pd.DataFrame(counts[word_ids], hashes)
                .groupby(level=0, sort=False)
                .sum()
            )
        return pd.concat(parts).groupby(level=0, sort=False).sum()

    ratios_by_length = [
        list(iter_ratio_tables(count_ngrams(length))) for length in NGRAM_LENGTHS
    ]
    ngram_ratios = (
        pd.concat(parts).groupby(level=0).max() for parts in zip(*ratios_by_length)
    )
    return list(
        map(
            ToxicityRatios, iter_ratio_tables(pd.DataFrame(counts, words)), ngram_ratios
        )
    )


class Embeddings:
    """Trainable embeddings for the most frequent training words and hashed character trigrams."""

    def __init__(self, words: np.ndarray, texts: list[np.ndarray]):
        counts = np.bincount(
            np.concatenate([np.int32([]), *texts]), minlength=len(words)
        )
        self._words = pd.Index(
            words[np.argsort(-counts, kind="stable")[:EMBEDDED_WORDS]]
        )
        # The last row is shared by all out-of-vocabulary words.
        self._word_vectors = np.zeros(
            (len(self._words) + 1, EMBEDDING_WIDTH), np.float32
        )
        self._trigram_vectors = np.zeros(
            (1 << TRIGRAM_BITS, EMBEDDING_WIDTH), np.float32
        )

    def encode(self, words: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """Return ``INPUT_WIDTH`` features per word, mean-pooling its trigram embeddings."""
        char_vectors = np.zeros((EMBEDDING_WIDTH, len(words)), np.float32)
        for buckets, word_ids, weights in self._trigrams(words):
            for means, values in zip(char_vectors, self._trigram_vectors.T):
                np.add.at(means, word_ids, values[buckets] * weights)
        word_vectors = self._word_vectors[self._words.get_indexer(words)]
        return np.column_stack(
            [word_vectors, *char_vectors, ratios, np.ones(len(words), np.float32)]
        )

    def descend(self, words: np.ndarray, scaled_grads: np.ndarray) -> None:
        """Apply a gradient descent step. ``scaled_grads`` has one row per encoded word."""
        word_grads, char_grads, _ = np.split(
            scaled_grads, [EMBEDDING_WIDTH, 2 * EMBEDDING_WIDTH], axis=1
        )
        np.subtract.at(self._word_vectors, self._words.get_indexer(words), word_grads)
        for buckets, word_ids, weights in self._trigrams(words):
            np.subtract.at(
                self._trigram_vectors, buckets, char_grads[word_ids] * weights[:, None]
            )

    @staticmethod
    def _trigrams(
        words: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        weights = 1 / np.fromiter(map(len, words), np.float32, len(words))
        for hashes, word_ids in _iter_ngram_hashes(words, [3]):
            yield (hashes >> (64 - TRIGRAM_BITS)).view(np.int64), word_ids, weights[
                word_ids
            ]
