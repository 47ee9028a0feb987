"""Tests for the unigram baseline and the context-mixing language model."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martsmith.llm.bit_mixer import BitContexts, Mixer
from martsmith.llm.byte_events import extract_byte_events
from martsmith.llm.context_mixing import train_context_model
from martsmith.llm.unigram import train_unigram_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
)
from tests.support import to_dicts

SMALL_TABLES = ((1, 14), (2, 15), (3, 16), (6, 18))


def reference_scores(training_texts: list, texts: list) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*reference_tokenize(lower_ascii(text)), None]

    token_counts = Counter(token for text in training_texts for token in tokenize(text))
    total = token_counts.total() + len(token_counts) + 1
    counts_by_text = (
        [token_counts[token] for token in tokenize(text)] for text in texts
    )
    return [
        (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((n + 1) / total) for n in counts),
        )
        for counts in counts_by_text
    ]


def plain_events(text: str) -> list[int]:
    stream = (
        b"\xff%s\xff"
        % "".join(f"{word} " for word in reference_tokenize(lower_ascii(text))).encode()
    )
    events, word_start = [], 0
    for pos in range(1, len(stream)):
        context_start = max(0, pos - 6, min(pos - 3, word_start))
        events.append(int.from_bytes(stream[context_start : pos + 1]))
        word_start = pos if stream[pos] == 32 else word_start
    return events


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(
        create_documents_df(spark, (generate_text(n, 500) for n in range(200))),
        SMALL_TABLES,
    )


def test_byte_events_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    events, offsets = extract_byte_events(pa.array(["cut off", *texts])[1:])
    events_by_text = [part.tolist() for part in np.split(events, offsets[1:-1])]
    assert events_by_text == list(map(plain_events, texts))


def test_each_predictor_counts_all_training_bits(model):
    training_bytes = sum(len(plain_events(generate_text(n, 500))) for n in range(200))
    assert model.counts.value.sum(dtype=np.float64) == 8 * training_bytes * len(
        SMALL_TABLES
    )


@pytest.mark.parametrize("history", [b"\xff", b"lo k", b"never!"])
def test_next_byte_probabilities_sum_to_one(model, history):
    events = (int.from_bytes(history) << 8) + np.arange(256)
    costs = model.mixer.costs(model.counts.value, BitContexts.of(events, SMALL_TABLES))
    assert np.sum(0.5**costs) == pytest.approx(1, abs=1e-4)


def test_held_out_bit_cost_beats_zlib_shuffled_and_untrained_baselines(spark, model):
    text = generate_text(-1000, 20_000)
    docs = create_documents_df(
        spark, [text, "".join(Random(0).sample(text, len(text)))]
    ).coalesce(1)
    untrained_model = model._replace(mixer=Mixer(SMALL_TABLES))
    bit_cols = [
        variant.information(F.col("text"))["bits"]
        for variant in (model, untrained_model)
    ]
    (trained_bits, untrained_bits), (shuffled_bits, _) = docs.select(bit_cols).collect()
    assert trained_bits < min(
        untrained_bits, shuffled_bits / 2, 8 * len(zlib.compress(text.encode(), 9))
    )


def test_edge_case_scores_equal_sum_of_event_costs(model, odd_docs):
    scored_rows = odd_docs.select("text", model.information(F.col("text"))).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    for text, actual in scored_rows:
        events, counts = np.unique(plain_events(text), return_counts=True)
        bits = (
            model.mixer.costs(model.counts.value, BitContexts.of(events, SMALL_TABLES))
            @ counts
        )
        assert tuple(actual) == pytest.approx((bits, counts.sum(), bits / counts.sum()))


@pytest.mark.parametrize("common_words", [0, 40, 10**6])
def test_unigram_scores_match_reference_for_any_broadcast_size(odd_docs, common_words):
    baseline = train_unigram_model(odd_docs.filter("doc_id > 6 OR text IS NULL"))
    training_texts = [
        text
        for doc_id, text, *_ in make_edge_case_rows()
        if (doc_id or 0) > 6 or text is None
    ]
    rows = to_dicts(
        baseline.score(odd_docs.withColumn("own", F.col("text")), common_words)
    )
    assert len(rows) == len(make_edge_case_rows()) and rows[0]["found"] == "extra"
    for row, expected in zip(
        rows, reference_scores(training_texts, [row["own"] for row in rows])
    ):
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected
        )


def test_models_handle_empty_training_corpus(spark, no_docs):
    docs = create_documents_df(spark, ["Ab  c"])
    information = train_context_model(no_docs, SMALL_TABLES).information(F.col("text"))
    assert tuple(docs.select(information).first()[0]) == pytest.approx((48, 6, 8))
    baseline = train_unigram_model(no_docs)
    assert baseline.score(docs).first()[-3:] == (3, 0, 0.0)
    assert baseline.score(no_docs).isEmpty()
