"""Tests that HTML character reference decoding matches Python's ``html.unescape``."""

from __future__ import annotations

from html import unescape
from html.entities import html5
from random import Random

from pyspark.sql import functions as F

from martsmith.functions.entities import decode_entities
from tests.support import assert_rows_equal, create_df


def assert_decodes(spark, expected: dict) -> None:
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert_rows_equal(
        df.withColumn("decoded", decode_entities(F.col("text"))), expected.items()
    )


def test_decodes_named_entities_alone_and_within_text(spark):
    texts = [
        f"{prefix}&{name}{suffix}"
        for name in html5
        for prefix, suffix in (("", ""), "ax")
    ]
    assert_decodes(spark, {text: unescape(text) for text in texts})


def test_decodes_numeric_references_at_unicode_range_boundaries(spark):
    boundaries = (
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFDEF,
        0xFEFF,
        0xFFFF,
        0x1F600,
        0x1FFFF,
        0x10FFFF,
        2**64,
    )
    code_points = [
        *range(300),
        *(boundary + offset for boundary in boundaries for offset in (-2, -1, 0, 1)),
    ]
    templates = ("&#{};", "&#000000000{}z", "&#x{:x};;", "&#X{:X}")
    texts = [
        template.format(code_point)
        for code_point in code_points
        for template in templates
    ]
    assert_decodes(spark, {text: unescape(text) for text in texts})


def test_handles_malformed_and_double_encoded_references(spark):
    tokens = [*"&&&&#;;x13 é\n😀", "amp", "lt", "not", "in", "38", "&amp;", "&#x27;"]
    rng = Random(0)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)]
    edge_cases = {None: None, f"&#{'9' * 50_000};": "\N{REPLACEMENT CHARACTER}"}
    assert_decodes(spark, {text: unescape(text) for text in texts} | edge_cases)
