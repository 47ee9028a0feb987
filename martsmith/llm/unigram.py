"""Baseline language model: a unigram model over exact word counts with add-one smoothing.

Texts are ASCII-lowercased and split on ASCII whitespace, and each gets one end-of-text token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.batches import (
    lengths_to_offsets,
    list_offsets,
    map_texts,
    segment_sums,
    iter_text_chunks,
)
from martsmith.llm.corpus import alias_passthrough_columns
from martsmith.session import materialize

# Broadcast limits: number of words and bytes per word. All other words are looked up with a join.
COMMON_WORDS, COMMON_BYTES = 1 << 19, 48

_CHUNK_BYTES = 3 << 20
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score")


class UnigramModel(NamedTuple):
    """Materialized counts (``token``, ``uses``), the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    kinds: int

    def score(self, docs: DataFrame, max_common_words: int = COMMON_WORDS) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability).

        A null or empty text has only the end-of-text token. Rows are scored independently and keep
        their other columns, except any named like the three outputs. Common words would skew a
        join, so they use a broadcast lookup and only rare words are shuffled.
        """
        min_count = self._least_common_uses(max_common_words)
        is_common = (F.col("uses") >= min_count) & (
            F.octet_length("token") <= COMMON_BYTES
        )
        common_counts = docs.sparkSession.sparkContext.broadcast(
            self.counts.filter(is_common).toArrow()
        )
        common_scores = map_texts(
            F.col("text"),
            lambda chunks: (
                _score_common_tokens(texts, common_counts.value) for texts in chunks
            ),
            "n_tokens long, known long, log_sum double, rare array<string>",
            _CHUNK_BYTES,
        )
        df, columns = alias_passthrough_columns(
            docs, {"found": common_scores}, ["text", *_SCORE_COLUMNS]
        )
        df = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
        rare_scores = (
            df.select("row_no", F.explode("found.rare").alias("token"))
            .join(self.counts.filter(~is_common), "token")
            .groupBy("row_no")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("uses") + 1)).alias("log_sum"),
            )
        )
        joined = df.join(rare_scores, "row_no", "left").fillna(0, rare_scores.columns)
        common = F.col("found")
        log_total = math.log10(self.tokens + self.kinds + 1)
        score = common["log_sum"] + F.col("log_sum") - common["n_tokens"] * log_total
        scores = common["n_tokens"], common["known"] + F.col("known"), score
        return joined.withColumns(dict(zip(_SCORE_COLUMNS, scores))).select(
            *columns, *_SCORE_COLUMNS
        )

    def _least_common_uses(self, max_common_words: int) -> int:
        """Use a histogram to find a count threshold met by at most ``max_common_words`` tokens."""
        histogram = self.counts.groupBy(F.floor(4 * F.log2("uses"))).agg(
            F.max("uses"), F.count("*")
        )
        for _, max_count, num_tokens in sorted(histogram.collect(), reverse=True):
            max_common_words -= num_tokens
            if max_common_words < 0:
                return max_count + 1
        return 0


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count the tokens in the ``text`` column. With empty input, every token is unknown."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_chunks(
            (batch["text"] for batch in batches), _CHUNK_BYTES
        ):
            counts = _tokenize(texts).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["token", "uses"])

    partial_counts = docs.select("text").mapInArrow(
        count_tokens, "token string, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("uses").alias("uses"))
    )
    total_tokens, vocab_size = counts.agg(F.sum("uses"), F.count("*")).first()
    return UnigramModel(counts, total_tokens or 0, vocab_size)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty string as the end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


def _score_common_tokens(texts: pa.Array, common_counts: pa.Table) -> pa.StructArray:
    tokens = _tokenize(texts)
    offsets = list_offsets(tokens)
    indices = pc.index_in(tokens.flatten(), common_counts["token"])
    is_rare = indices.is_null()
    counts = (
        common_counts["uses"].combine_chunks().take(indices).fill_null(0).to_numpy()
    )
    n_tokens = np.diff(offsets)
    n_known = segment_sums(counts > 0, offsets, np.int64)
    log_sum = segment_sums(np.log10(counts + 1), offsets, np.float64)
    rare = pa.ListArray.from_arrays(
        lengths_to_offsets(n_tokens - n_known), tokens.flatten().filter(is_rare)
    )
    return pa.StructArray.from_arrays(
        [n_tokens, n_known, log_sum, rare], ["n_tokens", "known", "log_sum", "rare"]
    )
