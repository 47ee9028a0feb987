"""Toxicity scoring with a recurrent network over overlapping sliding windows of text.

A text's score is the maximum over its windows, so one offensive passage is detected in a text of
any length. Training uses the same max pooling on a bounded sample: each text's loss is
backpropagated through its highest-scoring window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.batches import lengths_to_offsets, map_texts, iter_text_chunks
from martsmith.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from martsmith.llm.simhash import shingle_hashes
from martsmith.llm.word_inputs import (
    INPUT_WIDTH,
    Embeddings,
    ToxicityRatios,
    compute_toxicity_ratios,
    index_words,
    split_words,
)
from martsmith.operators.joins import semi_join
from martsmith.session import materialize

WINDOW_WORDS, WINDOW_STRIDE = 192, 160
WINDOWS_PER_BATCH = 384
HIDDEN_UNITS = 8
SAMPLE_CHUNK_BYTES = 1 << 18


class TrainingConfig(NamedTuple):
    """Training hyperparameters. ``rows_per_label`` and ``bytes_per_label`` cap the sample size."""

    rows_per_label: int = 4000
    bytes_per_label: int = 8 << 20
    steps: int = 160
    texts_per_label: int = 16
    rate: float = 0.03
    embedding_rate: float = 0.1
    seed: int = 0


class _Windows(NamedTuple):
    """Each window's text index, and its start offset and length in the flattened word array."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, text_offsets: np.ndarray) -> _Windows:
        """Build windows covering all words. A text's last window is shifted back to stay full."""
        sizes = np.diff(text_offsets)
        last_start = np.maximum(sizes - WINDOW_WORDS, 0)
        counts = -(-last_start // WINDOW_STRIDE) + (sizes > 0)
        text_ids = np.repeat(np.arange(len(sizes)), counts)
        offsets = (
            np.arange(len(text_ids)) - lengths_to_offsets(counts)[text_ids]
        ) * WINDOW_STRIDE
        starts = text_offsets[text_ids] + np.minimum(offsets, last_start[text_ids])
        return cls(text_ids, starts, np.minimum(sizes, WINDOW_WORDS)[text_ids])

    def words(self, window_ids: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Return the windows' token ids with shape (time, window). Padding has no effect."""
        timesteps = np.arange(self.lengths[window_ids].max())[:, None]
        return token_ids.take(self.starts[window_ids] + timesteps, mode="clip")

    def logits(
        self, network: Weights, vectors: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the logit of every window, batching windows of similar length."""
        logits = np.empty(len(self.owners))
        by_length = np.argsort(self.lengths, kind="stable")
        for start in range(0, len(by_length), WINDOWS_PER_BATCH):
            batch = by_length[start : start + WINDOWS_PER_BATCH]
            inputs = vectors.take(self.words(batch, token_ids), axis=0)
            logits[batch] = ForwardPass(network, inputs, self.lengths[batch]).logits
        return logits


class ToxicityModel(NamedTuple):
    """A trained network with the embeddings and log-count ratios that encode its inputs."""

    network: Weights
    embeddings: Embeddings
    ratios: ToxicityRatios

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic. Nulls and texts without words score 0.

        Scoring is row-wise, so it works on any DataFrame without a shuffle.
        """

        def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (pa.array(self.score_texts(texts)) for texts in chunks)

        return map_texts(text, score_chunks, "double")

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Compute ``score`` for an Arrow array of non-null texts."""
        words = split_words(texts)
        vectors = self.embeddings.encode(words.distinct, self.ratios.of(words.distinct))
        windows = _Windows.over(words.bounds)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits,
            windows.owners,
            windows.logits(self.network, vectors, words.uses),
        )
        return sigmoid(max_logits)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

    Null ids, null labels and texts without words are ignored. An id with several labels takes the
    highest, and duplicate texts and rows count once. Unless both classes have examples, the model
    scores every text 0. Training is deterministic for the same input rows.
    """
    sample = _sample_training_data(docs, labels, config)
    vocab, texts = index_words(
        iter_text_chunks(sample["text"].chunks, SAMPLE_CHUNK_BYTES)
    )
    targets = sample["toxic"].to_numpy()
    sizes = np.fromiter(map(len, texts), np.int64)
    ratios, *ratios_by_label = compute_toxicity_ratios(vocab, texts, targets)
    rng = np.random.default_rng(config.seed)
    network = init_weights(INPUT_WIDTH, HIDDEN_UNITS, rng)
    embeddings = Embeddings(vocab, texts)
    ids_by_label = [
        np.flatnonzero((targets == label) & (sizes > 0)) for label in (0, 1)
    ]
    if not all(map(len, ids_by_label)):
        return ToxicityModel(
            network | {"bias": np.float32([-np.inf])}, embeddings, ratios
        )

    optimizer = Adam(network)
    training_ratios = np.stack([table.of(vocab) for table in ratios_by_label])
    for step in range(config.steps):
        batch = np.concatenate(
            [rng.choice(ids, config.texts_per_label) for ids in ids_by_label]
        )
        # A word's ratios differ between toxic and clean texts, so key on (word, label).
        keys = np.concatenate(
            [2 * texts[text_id] + targets[text_id] for text_id in batch]
        )
        unique_keys, token_ids = np.unique(keys, return_inverse=True)
        word_ids, word_labels = np.divmod(unique_keys, 2)
        vectors = embeddings.encode(
            vocab[word_ids], training_ratios[word_labels, word_ids]
        )
        grads, vector_grads = _compute_gradients(
            network,
            vectors,
            token_ids,
            lengths_to_offsets(sizes[batch]),
            targets[batch],
        )

        lr_scale = min(1, 2 * (1 - step / config.steps))
        optimizer.step(grads, lr_scale * config.rate)
        embeddings.descend(
            vocab[word_ids], lr_scale * config.embedding_rate * vector_grads
        )
    return ToxicityModel(network, embeddings, ratios)


def _compute_gradients(
    network: Weights,
    vectors: np.ndarray,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Return weight and word vector gradients of the log loss on each text's top-scoring window."""
    windows = _Windows.over(offsets)
    ranking = np.lexsort([windows.logits(network, vectors, token_ids), windows.owners])
    top_windows = ranking[np.cumsum(np.bincount(windows.owners)) - 1]
    input_ids = windows.words(top_windows, token_ids)
    forward = ForwardPass(
        network, vectors[input_ids], windows.lengths[top_windows], learn=True
    )
    grads, input_grads = forward.gradients(
        np.float32(sigmoid(forward.logits) - targets) / len(targets)
    )
    by_feature = input_grads.reshape(-1, INPUT_WIDTH).T
    vector_grads = [
        np.bincount(input_ids.ravel(), values, len(vectors)) for values in by_feature
    ]
    return grads, np.column_stack(vector_grads).astype(np.float32)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample ``text`` and ``toxic`` within the configured limits, selecting and sorting by hash.

    Texts are deduplicated on their minimum shingle hash. Otherwise the model would overfit to the
    rare words in a large group of near-duplicates.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    matched_labels = semi_join(doc_labels, docs, ["doc_id"])
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    clean, toxic = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(id_hash)
        .limit(config.rows_per_label)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    texts = materialize(
        sampled_docs.filter(F.octet_length("text").between(1, config.bytes_per_label))
        .groupBy("toxic", F.array_min(shingle_hashes(F.col("text"), 5)))
        .agg(F.min("text").alias("text"))
        .select("toxic", "text", F.xxhash64("text", "toxic").alias("rank"))
    )
    remaining_bytes = [config.bytes_per_label] * 2
    selected_ranks = []
    sizes = texts.select("rank", "toxic", F.octet_length("text")).collect()
    for rank, label, size in sorted(sizes):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ranks.append(rank)
    ranks = docs.sparkSession.createDataFrame(
        pa.table({"rank": pa.array(selected_ranks, pa.int64())})
    )
    return texts.join(F.broadcast(ranks), "rank", "left_semi").toArrow().sort_by("rank")
