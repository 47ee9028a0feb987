"""Tests for the toxicity model: gradients, generalization, determinism and missing classes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from martsmith.llm.corpus import read_table
from martsmith.llm.recurrent import ForwardPass, init_weights
from martsmith.llm.toxicity import TrainingConfig, train_toxicity_model
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df

# These insults are made up for the test.
INSULTS = "grubwit snarfnose grubwits"
LABEL_SCHEMA = "doc_id long, toxic int"
SHORT_TRAINING_CONFIG = TrainingConfig(steps=60)


@pytest.fixture(scope="module")
def lessons(spark):
    texts = [
        f"{generate_text(n, 20)} {INSULTS * (n % 5 == 0)} {generate_text(-n, 20)}"
        for n in range(300)
    ]
    return create_documents_df(spark, texts), create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)]
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_toxicity_model(*lessons, SHORT_TRAINING_CONFIG)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = init_weights(3, 4, rng)
    lengths = np.array([6, 2, 1])
    inputs = np.float32(rng.normal(size=(6, 3, 3)))
    logit_grads = np.float32([1, -2, 0.5])
    weight_grads, input_grads = ForwardPass(
        weights, inputs, lengths, learn=True
    ).gradients(logit_grads)
    values_and_grads = [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]
    for values, grads in values_and_grads:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (0.01, -0.02, 0.01):
                values[index] += delta
                losses.append(
                    ForwardPass(weights, inputs, lengths).logits @ logit_grads
                )
            assert grads[index] == pytest.approx(
                (losses[0] - losses[1]) / 0.02, abs=2e-4
            )


def test_character_features_generalize_to_unseen_insult_variants(model):
    toxic_score, benign_score = model.score_texts(
        pa.array(["grubwitted snarfnosed", "flowered valleys"])
    )
    assert toxic_score > 10 * benign_score


def test_training_is_invariant_to_partitioning_and_duplicate_rows(model, lessons):
    docs, labels = lessons
    retrained = train_toxicity_model(
        docs.union(docs).repartition(3), labels.union(labels), SHORT_TRAINING_CONFIG
    )
    assert all(
        np.array_equal(retrained.network[name], model.network[name])
        for name in model.network
    )


def test_scores_are_zero_without_both_label_classes(spark, odd_docs, no_docs):
    labels = create_df(
        spark, LABEL_SCHEMA, [(None, 1), (0, 1), (2, 1), (3, None), (4, 0), (50, 0)]
    )
    for docs in (odd_docs, no_docs):
        score = train_toxicity_model(docs, labels).score(F.col("text"))
        assert_rows_equal(odd_docs.select(score).distinct(), [(0.0,)])
