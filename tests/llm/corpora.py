"""Small test corpora. All texts, names and credentials are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row rate size seed draw copies copy shuffle_key words lines tags hashes fingerprint group "
    "score toxic quality spans start end ids n_tokens cluster shard blocks found _piece a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words with a long-tailed frequency distribution."""
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ri po é zü".split()
    word_ids = (str(int(rng.paretovariate(0.35)))[:5] for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "a b c a b c a b\nx\n\nx\n \n \nx ",
    "É İ ß \U0001f600 中文\N{NO-BREAK SPACE}字 \x00 <#> e\N{COMBINING ACUTE ACCENT}. it's 12,5%",
    "\n".join(generate_text(line, 400) for line in range(150)),
    "x" * 30_000,
    "la " * 20_000,
]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, make_document_rows(texts))


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows for ``EDGE_CASE_TEXTS``, plus nulls and duplicate rows, ids and texts."""
    duplicate_row = (50, generate_text(1, 80), "de", "books", 1)
    return [
        *make_document_rows(EDGE_CASE_TEXTS),
        (None, None, None, None, None),
        (None, generate_text(2, 70), None, None, None),
        duplicate_row,
        duplicate_row,
        (50, generate_text(3, 60), "en", None, 2),
        (-(2**63), duplicate_row[1], "fr", "web", 3),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def write_corpus(corpus_dir: Path, docs: DataFrame, labels: Iterable[tuple]) -> str:
    """Write documents and ``(doc_id, quality, toxic)`` labels as Parquet; return the directory."""
    labels_df = create_df(
        docs.sparkSession, "doc_id long, quality int, toxic int", labels
    )
    tables: dict[str, pa.Table] = {
        "documents": docs.toArrow(),
        "labels": labels_df.toArrow(),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
