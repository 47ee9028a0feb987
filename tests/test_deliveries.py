"""Tests for feed file ingestion, using Python reference parsers and handwritten edge cases.

The malformed files are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martsmith.plans.intake import audit, records
from martsmith.sinks.quarantine import get_quarantined_rows
from martsmith.sources.deliveries import FEED_FILE_SPECS, ORDER_FILES
from martsmith.sources.formats import BINARY_FORMATS, read_grid
from tests import exports
from tests.plain_intake import delivered_orders, validate_file
from tests.support import assert_rows_equal, create_df, read_feed


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def grids(spark):
    def parse_files(file_format: str, contents: list, columns=("a", "b")) -> list:
        content_type = "binary" if file_format in BINARY_FORMATS else "string"
        files_df = create_df(
            spark, f"n int, content {content_type}", enumerate(contents)
        ).repartition(2)
        parsed = files_df.select(
            "n", read_grid(file_format, F.col("content"), columns)
        ).collect()
        return [grid and [grid.header, *grid.rows] for _, grid in sorted(parsed)]

    return parse_files


def test_ingests_order_files_in_all_formats(spark, data_dir):
    assert_rows_equal(
        records.order_shard_intake(spark, data_dir), delivered_orders(data_dir)
    )


def test_ingests_order_workbooks(spark, data_dir):
    files = [
        file
        for file in read_feed(data_dir, "feed_files")
        if file["file_format"] == "xlsx"
    ]
    expected = [
        (file["file_no"], n, *values)
        for file in files
        for n, values in validate_file(file)[2]
    ]
    assert_rows_equal(records.order_workbook_intake(spark, data_dir), expected)


def test_audit_reports_every_file(spark, data_dir):
    first_file_by_content, expected = {}, []
    for file in read_feed(data_dir, "feed_files"):
        status, _, valid_rows, rejected_rows = validate_file(file)
        file_type = file["feed"], file["file_format"]
        content_key = (*file_type, file["body"], file["payload"])
        expected.append(
            (
                file["file_no"],
                *file_type,
                status,
                len(valid_rows),
                len(rejected_rows),
                first_file_by_content.get(content_key),
            )
        )
        first_file_by_content.setdefault(content_key, file["file_no"])
    assert_rows_equal(audit.feed_file_audit(spark, data_dir), expected)


def test_detects_schema_drift(spark, data_dir):
    declared_columns = {spec.feed: set(spec.columns) for spec in FEED_FILE_SPECS}
    expected = []
    for file in read_feed(data_dir, "feed_files"):
        if header := validate_file(file)[1]:
            expected += [
                (
                    file["file_no"],
                    name,
                    file["feed"],
                    "unexpected" if name in header else "missing",
                )
                for name in declared_columns[file["feed"]] ^ set(filter(None, header))
            ]
    assert_rows_equal(audit.feed_schema_drift(spark, data_dir), expected)


def test_rejects_are_quarantined_with_their_reason(spark, awkward_dir, store):
    records.order_shard_intake(spark, awkward_dir, store.folder)
    rejected_df = get_quarantined_rows(store["delivered_orders"].read())
    assert_rows_equal(
        rejected_df.select("file_format", "reason", "raw_fields").distinct(),
        [
            (
                "csv",
                "more fields than the header",
                ["2", "a", "b", "c", "d", "surplus"],
            ),
            ("csv", "no column order_id", None),
            ("csv", "empty file", None),
            ("json", "empty file", None),
            ("json", "not valid JSON by records or by columns", None),
            ("xlsx", "not a readable workbook", None),
            ("parquet", "not a readable Parquet file", None),
            ("pickle", "unsupported format", None),
        ],
    )


@pytest.mark.parametrize("file_format", ["csv", "tsv"])
def test_truncated_delimited_files_match_python_parser(grids, file_format):
    rng = Random(0)
    tokens = ['"', '"', ",", "\t", "\n", "\r\n", " ", "\\", "é", "😀", "\u2028"]
    bodies = []
    for _ in range(400):
        rows = [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
            for _ in "ab"
        ]
        full_body = exports.as_delimited(
            "ab", rows, "," if file_format == "csv" else "\t", "\r\n"
        )
        bodies.append(
            full_body[: rng.randrange(5, len(full_body) + 9)].removesuffix("\r")
        )
    expected = [
        exports.read_file({"file_format": file_format, "body": body}) for body in bodies
    ]
    assert None in expected
    assert grids(file_format, bodies) == [
        grid and [grid[0], *grid[1]] for grid in expected
    ]


CORNER_CASES = {
    "csv": {
        '\ufeff\n\r\n"a",b\n\n""\n \n5" nail,"x"y': [
            ["a", "b"],
            [None],
            [" "],
            ['5" nail', "xy"],
        ],
        "a\nlone\rreturn\r\n": [["a"], ["lone\rreturn"]],
        'a\n"x""': None,
        "\ufeff": [[]],
    },
    "json": {
        '[{"x": 0, "a": ""}, {}, {"b": [1, true], "a": "\\u00e9"}]': [
            ["a", "b", "x"],
            ["", None],
            [None, None],
            ["é", "[1,true]"],
        ],
        '{"b": {"10": 1, "9": null}, "x": {"-1": 0}, "a": {"10": "z"}}': [
            ["a", "b", "x"],
            [None, None],
            [None, None],
            ["z", "1"],
        ],
        '[{"a": 1.50, "b": [1e3, "2.0 \\" 3,"]}, {"a": -0, "b": 12345678901234567890.12}]': [
            ["a", "b"],
            ["1.50", '[1e3,"2.0 \\" 3,"]'],
            ["-0", "12345678901234567890.12"],
        ],
        '{"a": {"0": 0.0001 }}': [["a"], ["0.0001"]],
        '{"a": {0: 1}}': None,
        '[{"a": 01.5}]': None,
        '{"a": {}}': [["a"]],
        '{"a": {"first": 1}}': None,
        '{"a": {"0": 1}, "b": null}': None,
        '{"a": [1]}': None,
        '[{"a": 1}, 2]': None,
        '[{"a": 1}, null]': None,
        '[{"a": 1}] trailing': None,
        '[{"a": 1}], [{"a": 2}]': None,
        "[{'a': 1}]": None,
        "7": None,
    },
    "html": {
        "<!-- <table></table> --><script>'<table>'</script><TABLE x='>'><TR><TH>a<TH>b"
        '<tr><td title="</td>"> x <b>y</b>\n z<td>None</table >': [
            ["a", "b"],
            ["x y z", None],
        ],
        "<table><tr><td>&amp;lt; &eacute;&#32;&#x41;&nbsp;&#60;i> R&D 1 < 2</td></tr>"
        "<tr></tr></table>": [
            ["&lt; é A\u00a0<i> R&D 1 < 2"],
            [],
        ],
        "<table><tr><td>a<table><tr><td>b</td></tr></table></td><td>c</td></tr></table>": [
            ["ab", "c"]
        ],
        "<table><tr><td>a" * 50
        + "</table>" * 49
        + "<td>b</table><table><tr><td>c</table>": [["a" * 50, "b"]],
        "</table><TABLE><tr><td>a<Table><tr><td>b</TABLE>c<table><td>d<table><td>e</table></table>"
        "<td>f<tr><td>&am<b>p;</table></table><table><tr><td>g</table>": [
            ["abcde", "f"],
            ["&amp;"],
        ],
        "<table>"
        + "<tr><td>a<table><tr><td>b</table>" * 20_000
        + "</table>": [["ab"]] * 20_000,
        "<table><tr><td>cut off<table><tr><td>a</td></tr></table>": None,
        "<tablet>no table</tablet>": None,
    },
    "xlsx": {
        exports.build_workbook(
            '<row><c r="B1" t="s"><v>0</v></c></row><row><c r="A2"/></row>'
            '<row><c><v>4.50</v></c><c r="AB3" t="str"><f>A1</f><v> x </v></c></row>',
            "<si><r><t>or</t></r><r><t>der</t></r><rPh><t>hint</t></rPh></si>",
        ): [[None, "order"], ["4.50", *[None] * 26, " x "]],
        exports.build_workbook('<row><c t="s"><v>5</v></c></row>'): None,
        exports.build_workbook('<row><c r="ABCD1"><v>1</v></c></row>'): None,
        exports.build_workbook("<row>"): None,
    },
    "parquet": {
        exports.as_parquet(
            "a", [[np.datetime64(nanos, "ns")] for nanos in (1, 1000)]
        ): [
            ["a"],
            ["1970-01-01 00:00:00.000000001"],
            ["1970-01-01 00:00:00.000001"],
        ],
        exports.as_parquet("abc", [[1, datetime(2024, 1, 2), [3]]]): [
            ["a", "b", "c"],
            ["1", "2024-01-02 00:00:00.000000", "[3]"],
        ],
    },
}


@pytest.mark.parametrize("file_format", CORNER_CASES)
def test_corner_cases(grids, file_format):
    cases = CORNER_CASES[file_format]
    assert grids(file_format, [*cases, None]) == [*cases.values(), None]


@pytest.mark.parametrize(
    ("file_format", "write"),
    [
        ("csv", exports.as_delimited),
        ("json", exports.as_json_records),
        ("json", exports.as_json_columns),
        ("html", exports.as_html),
    ],
)
def test_large_files_and_long_values_are_not_truncated(grids, file_format, write):
    rows = [[f"o{n}", "u", "5days", "2024-01-01"] for n in range(30_000)]
    rows[-1][2] = '"<é>", ' * 50_000 + "end"
    [[_, *parsed_rows]] = grids(
        file_format, [write(ORDER_FILES.columns, rows)], ORDER_FILES.columns
    )
    assert [row[-4:] for row in parsed_rows] == rows
