"""Tests for secret detection and redaction. All credentials, users and hosts are fake."""

from __future__ import annotations

import hashlib
import re
from random import Random

from martsmith.llm.credentials import redact_secrets, find_secret_spans
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 2
FAKE_TOKEN = "madeUP0" * 6

# Maps each input text to its expected (kind, value) matches.
CASES = {
    "user=ann": [],
    "password: hunter2": [],
    "see https://example.org and user=ann": [],
    f"the name {FAKE_TOKEN} is no secret": [],
    "user=ann password='hunter2'": [("user", "ann"), ("password", "hunter2")],
    "user=ann\n\npassword=hunter2": [],
    "[one]\nuser=ann\n[two]\npassword=hunter2": [],
    f"user=ann{' ' * 196}pwd=hunter2": [("user", "ann"), ("password", "hunter2")],
    f"user=ann{' ' * 197}pwd=hunter2": [],
    f"\U0001f600 {FAKE_ACCESS_KEY}\n{FAKE_TOKEN}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_TOKEN),
    ],
    "host: db.example.org:5432, TOKEN = not-a-real-token": [
        ("host", "db.example.org:5432"),
        ("assign", "not-a-real-token"),
    ],
    "at sql://ann:hunter2@db.example.org/x": [
        ("url_user", "ann"),
        ("url_password", "hunter2"),
        ("url_host", "db.example.org"),
    ],
}


def reference_spans(text: str) -> list[str]:
    assignment_pattern = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    return [span for _, _, span in matches]


def generate_random_texts() -> list[str]:
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "AKIA",
        "01234567",
        "abcdef",
    ]
    rng, fragments = Random(0), [
        *fragments,
        "\U0001f600",
        "ZZZZZZ",
        "secret=",
        "user=",
        "z" * 700,
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]


def test_weak_matches_require_nearby_related_credential(spark):
    spans_by_doc = dict(find_secret_spans(create_documents_df(spark, CASES)).collect())
    for doc_id, (text, expected) in enumerate(CASES.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]
        ] == expected
        assert all(span.linked for span in spans_by_doc[doc_id])


def test_redaction_masks_exactly_the_detected_spans(spark):
    texts = [*generate_random_texts(), *CASES]
    docs = create_documents_df(spark, texts)
    expected = []
    for doc_id, spans in find_secret_spans(docs).collect():
        characters = list(texts[doc_id])
        for span in spans:
            characters[span.start : span.end] = "*" * (span.end - span.start)
        expected.append((doc_id, re.sub(r"\*+", "*", "".join(characters))))
    assert_rows_equal(redact_secrets(docs, "*").select("doc_id", "text"), expected)


def test_preserves_row_count_and_columns_for_edge_cases(spark, no_docs):
    secret_rows = [
        (doc_id, f"a {FAKE_ACCESS_KEY}", None, None, None)
        for doc_id in (None, None, 50, 50)
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*make_edge_case_rows(), *secret_rows])
    )
    expected_rows = [
        *make_edge_case_rows(),
        *((doc_id, "a *", *rest) for doc_id, _, *rest in secret_rows),
    ]
    assert_rows_equal(
        redact_secrets(docs, "*"),
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, expected_rows)),
    )
    expected_starts = [
        *((row[0], []) for row in make_edge_case_rows()),
        *((row[0], [2]) for row in secret_rows),
    ]
    assert_rows_equal(
        find_secret_spans(docs).select("doc_id", "spans.start"), expected_starts
    )
    assert find_secret_spans(no_docs).isEmpty() and redact_secrets(no_docs).isEmpty()
