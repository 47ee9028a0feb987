"""Tests that each corpus pipeline stage takes effect. The insults and access key are fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from martsmith.llm.corpus import DOCUMENT_COLUMNS, read_table
from martsmith.session import materialize
from tests.llm.corpora import create_documents_df, generate_text, write_corpus
from tests.support import to_dicts

TOXIC_DOC_IDS = range(0, 200, 8)
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 2


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = [
        f"{generate_text(n, 30)}{' grubwit snarfnose' * (n in TOXIC_DOC_IDS)}"
        for n in range(200)
    ]
    long_text = generate_text(900, 3000)
    texts += [
        texts[1].encode().upper().decode(),
        long_text,
        f"{long_text} ka",
        f"{generate_text(901, 9)} {FAKE_ACCESS_KEY}",
    ]
    labels = [(n, 1, int(n in TOXIC_DOC_IDS)) for n in range(200)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), create_documents_df(spark, texts), labels
    )


def collect_stage_results(spark, docs, corpus_dir: str) -> list[list[dict]]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(to_dicts(docs))
    return results


def ids(rows: list[dict]) -> list[int]:
    return sorted((row["doc_id"] for row in rows), key=str)


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    non_toxic, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, docs, corpus_dir
    )
    assert set(ids(non_toxic)) == set(range(204)) - set(TOXIC_DOC_IDS)
    assert set(ids(non_toxic)) - set(ids(deduplicated)) == {200, 202}
    (changed_row,) = (row for row in redacted if row not in deduplicated)
    assert changed_row["text"] == f"{generate_text(901, 9)} [REDACTED]" and ids(
        redacted
    ) == ids(deduplicated)
    assert changed_row["n_chars"] == len(changed_row["text"])
    assert all(row in redacted for row in mixed) and len(set(ids(mixed))) < len(mixed)
    assert ids([piece for piece in packed if piece["piece_start"] == 0]) == ids(mixed)
    assert len({(piece["bin_id"], piece["doc_id"]) for piece in packed}) == len(packed)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, odd_docs, stage):
    rows = to_dicts(dict(corpus_pipeline.STAGES)[stage](spark, odd_docs, corpus_dir))
    assert rows and (stage == "packing" or tuple(rows[0]) == DOCUMENT_COLUMNS)


def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path):
    input_dir = write_corpus(tmp_path, no_docs, [])
    output_dir = tmp_path / "prepared"
    assert corpus_pipeline.run_pipeline(spark, input_dir, str(output_dir)).isEmpty()
    assert all((output_dir / name).is_dir() for name, _ in corpus_pipeline.STAGES)
