"""Tests for reading shard files and for building a mart from department folders via the CLI."""

from __future__ import annotations

import gzip
import json
from itertools import count
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martsmith.cli import main
from martsmith.plans.intake.folders import (
    Manifest,
    get_source_file_schema,
    ingest_feeds,
)
from martsmith.plans.mart.refresh_sql import MART_TABLES
from martsmith.session import get_checkpoint_dir
from martsmith.sources.shards import Shard, read_shards, read_shards_in_order
from tests import exports
from tests.support import assert_matches_sql, assert_rows_equal, read_feed, settings

SCHEMA = {"order_id": "string", "delay_in_days": "int"}

WRITERS = {
    "csv": exports.as_delimited,
    "tsv": lambda header, rows: exports.as_delimited(header, rows, "\t", "\r\n"),
    "json": exports.as_json_columns,
    "jsonl": exports.as_json_lines,
    "html": exports.as_html,
    "xlsx": exports.as_workbook,
    "parquet": exports.as_parquet,
}


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(path)


@pytest.fixture
def in_splits(spark):
    """Lower the maximum partition size to force small input splits."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        yield


@pytest.mark.parametrize("is_split", [False, True])
def test_rows_are_numbered_by_shard_file_and_position(
    spark, request, tmp_path, is_split
):
    if is_split:
        request.getfixturevalue("in_splits")
    shards, expected = [], []
    for shard_no, (file_format, write) in enumerate(WRITERS.items(), 1):
        shards.append(Shard(str(tmp_path / file_format), file_format))
        # The larger file must be numbered second, although Spark reads it first.
        for name, size in [("a", 3), ("b", 40)]:
            rows = [[n or None, "x", f'{name} "{n}", <é>'] for n in range(size)]
            write_file(
                tmp_path / file_format / name,
                write(["delay in days", "note", "order_id"], rows),
            )
            expected += [(shard_no, order_id, delay) for delay, _, order_id in rows]
    (tmp_path / "none").mkdir()
    shards += [
        Shard(str(tmp_path / "none"), file_format)
        for file_format in ("csv", "parquet", "html")
    ]

    assert_rows_equal(read_shards(spark, shards, SCHEMA), expected)
    numbered = [(row_no, *row) for row_no, row in enumerate(expected)]
    assert_rows_equal(read_shards_in_order(spark, shards, SCHEMA), numbered)


def test_materialized_records_use_zstd_compression(spark, tmp_path):
    checkpoint_dir = Path(urlsplit(get_checkpoint_dir(spark)).path)
    existing = set(checkpoint_dir.iterdir())
    shard = Shard(
        write_file(tmp_path / "delays", "order_id,delay in days\nkept,3\n"), "csv"
    )
    assert_rows_equal(read_shards_in_order(spark, [shard], SCHEMA), [(0, 1, "kept", 3)])
    files = [
        file
        for new_dir in set(checkpoint_dir.iterdir()) - existing
        for file in new_dir.glob("*.parquet")
    ]
    copies = [file for file in files if "kept" in str(pq.read_table(file).to_pylist())]
    assert {file.suffixes[0] for file in copies} == {".zstd"}


@pytest.mark.parametrize(
    ("file_format", "copies"), [("parquet", 0), ("csv", 1), ("html", 1)]
)
def test_numbering_materializes_records_at_most_once(
    spark, tmp_path, file_format, copies
):
    checkpoint_dir = Path(urlsplit(get_checkpoint_dir(spark)).path)
    existing = set(checkpoint_dir.iterdir())
    content = WRITERS[file_format](list(SCHEMA), [["kept", 3]])
    shard = Shard(write_file(tmp_path / "delays", content), file_format)
    assert_rows_equal(read_shards_in_order(spark, [shard], SCHEMA), [(0, 1, "kept", 3)])
    files = [
        file
        for new_dir in set(checkpoint_dir.iterdir()) - existing
        for file in new_dir.glob("*.parquet")
    ]
    assert (
        sum("kept" in str(pq.read_table(file).to_pylist()) for file in files) == copies
    )


def test_parquet_row_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    table = pa.table({"order_id": [str(n) for n in range(3000)]})
    pq.write_table(table, tmp_path / "orders", row_group_size=100)
    df = read_shards_in_order(spark, [Shard(str(tmp_path), "parquet")], SCHEMA)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_rows_equal(df, [(n, 1, str(n), None) for n in range(3000)])


@pytest.mark.parametrize("file_format", ["csv", "jsonl", "json", "html"])
def test_shard_can_mix_gzipped_and_uncompressed_files(spark, tmp_path, file_format):
    first, second = (
        WRITERS[file_format](list(SCHEMA), [row]) for row in (["é", 1], ["b", 2])
    )
    write_file(tmp_path / "a.gz", gzip.compress(first.encode()))
    write_file(tmp_path / "b", second)
    write_file(tmp_path / "c.gz", gzip.compress(b""))
    df = read_shards_in_order(spark, [Shard(str(tmp_path), file_format)], SCHEMA)
    assert_rows_equal(df, [(0, 1, "é", 1), (1, 1, "b", 2)])


def test_malformed_record_leaves_no_partial_feed(spark, tmp_path):
    # The file is deliberately malformed for this test.
    shard = Shard(write_file(tmp_path / "delays", "order_id\na,surplus\n"), "csv")
    with pytest.raises(Exception, match="more fields"):
        ingest_feeds(
            spark, Manifest({"order_delays": [shard]}), str(tmp_path / "feeds")
        )
    assert not (tmp_path / "feeds" / "order_delays.parquet").exists()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_csv_preserves_row_order_and_embedded_newlines(spark, tmp_path, end):
    values = [' a"\r\n\n"b ', None, "x\\", "\n", "lone\rreturn", '",\n1,2', "plain"]
    rows = [[values[n % 7], n % 3 or None] for n in range(3000)]
    content = exports.as_delimited(list(SCHEMA), rows, end=end)
    shard = Shard(
        write_file(tmp_path / "lines.csv", "\N{BYTE ORDER MARK}" + content), "csv"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = read_shards_in_order(spark, [shard], {"export_index": "bigint", **SCHEMA})
        assert_rows_equal(df, [(n, 1, n, *row) for n, row in enumerate(rows)])


@pytest.mark.parametrize(
    ("file_format", "content", "reason"),
    [
        ("html", "<table><tr><td>", "no complete table"),
        ("csv", 'order_id\n"a', "a quote is never"),
        ("csv", 'order_id\n5" nail\n6" nail', "a quote stands inside"),
        ("csv", 'order_id\n"a' + "\nb" * 600 + '\n"c', "a record of lines is too long"),
        ("csv", "order_id,user_id\na,x,u1", "a record has more fields"),
        ("csv", 'order_id,user_id\n"a\nb",x,u1', "a record has more fields"),
        ("csv", "id,user_id\na,u1", "no column order_id"),
        ("jsonl", '{"id": "a"}', "no column order_id"),
        ("json", '[{"id": "a"}]', "no column order_id"),
        ("json", '[{"order_id": "a"}, {"order_id": "b"}', "not valid JSON"),
        ("parquet", exports.as_parquet(["id"], [["a"]]), "no column order_id"),
    ],
    ids=count(),
)
def test_malformed_file_fails_the_job(spark, tmp_path, file_format, content, reason):
    # The files are deliberately malformed for this test.
    shard = Shard(
        write_file(tmp_path / "cut", content), file_format, max_record_bytes=1000
    )
    with pytest.raises(Exception, match=f"cut: {reason}"):
        read_shards(spark, [shard], SCHEMA).collect()


@pytest.mark.parametrize(
    ("file_format", "write"),
    [
        ("json", exports.as_json_records),
        ("json", exports.as_json_columns),
        (
            "html",
            lambda *table: exports.as_html(*table)
            + exports.as_html(["order_id"], [["no"]]),
        ),
    ],
)
def test_document_spanning_splits_is_read_in_full(
    spark, in_splits, tmp_path, file_format, write
):
    values = [
        'a", "b": {"c',
        None,
        "x\\",
        '\\",',
        "},{",
        ",,,",
        "</tr></table> é &amp;",
    ]
    rows = [[values[n % 7], n % 3 or None, 'in, "name"'] for n in range(600)]
    shard = Shard(
        write_file(tmp_path / "export", write([*SCHEMA, "a, b"], rows)), file_format
    )
    df = read_shards_in_order(spark, [shard], SCHEMA)
    assert_rows_equal(df, [(n, 1, *row[:2]) for n, row in enumerate(rows)])


def test_json_keeps_empty_records_and_index_labels_from_all_columns(
    spark, in_splits, tmp_path
):
    documents = [
        '[{}, {"order_id": "a"}]',
        "[]",
        '{"order_id": {"10": "c", "9": "b"}, "x": {}, "delay in days": {"9000000": 1, "-1": 2}}',
    ]
    for i, document in enumerate(documents):
        write_file(tmp_path / f"{i}.json", document)
    df = read_shards_in_order(spark, [Shard(str(tmp_path), "json")], SCHEMA).drop(
        "shard_no"
    )
    rows = [(None, None), ("a", None), (None, 2), ("b", None), ("c", None), (None, 1)]
    assert_rows_equal(df, [(n, *row) for n, row in enumerate(rows)])


HEAD = "<table><tr><th>order_id</th></tr>"
SECOND_TABLE = "<table><tr><td>other</td></tr></table>"
EDGE_CASE_DOCUMENTS = {
    "html": {
        f"{HEAD}<tr><td>a</td></tr><!-- <tr><td>dead</td></tr> --><tr><td>b</tr></table>": "ab",
        f"{HEAD}<tr><td>c</td></tr><!-- end --></table>{SECOND_TABLE}": "c",
        f"{HEAD}<tr><td>d</td></tr><tr><td>e</table>{SECOND_TABLE}": "de",
        f"{HEAD}<TR><TD>f</TD></TR></TABLE>": "f",
    },
    "json": {'[{"order_id": "g", "tags": [1, 2]}]': "g"},
}


@pytest.mark.parametrize("file_format", EDGE_CASE_DOCUMENTS)
@pytest.mark.parametrize("padding", [0, 65 << 20])
def test_parsed_rows_are_independent_of_document_size(
    spark, tmp_path, file_format, padding
):
    documents = EDGE_CASE_DOCUMENTS[file_format]
    for i, document in enumerate(documents):
        write_file(tmp_path / str(i), document + " " * padding * (i == 0))
    df = read_shards(spark, [Shard(str(tmp_path), file_format)], SCHEMA)
    assert_rows_equal(df.select("order_id"), zip("".join(documents.values())))


@pytest.mark.parametrize("value", ["plain", "two\nlines"])
def test_delimited_files_can_have_different_column_orders(spark, tmp_path, value):
    write_file(tmp_path / "a", f'\norder_id,delay_in_days\n"{value}",1\n\nshort\n')
    write_file(tmp_path / "b", "delay_in_days,order_id\r\n2,b\r\n")
    df = read_shards_in_order(spark, [Shard(str(tmp_path), "csv")], SCHEMA)
    assert_rows_equal(df, [(0, 1, value, 1), (1, 1, "short", None), (2, 1, "b", 2)])


def test_cli_builds_mart_from_department_files(
    spark, sample_dir, store, tmp_path, capsys
):
    formats_by_feed = {
        "product_list": ["xlsx"],
        "user_data": ["json"],
        "user_credit_card": ["parquet"],
        "user_job": ["csv"],
        "merchant_data": ["tsv"],
        "order_data": ["csv", "jsonl", "json", "xlsx", "parquet"],
        "line_item_products": ["csv", "csv", "parquet"],
        "line_item_prices": ["jsonl", "parquet"],
        "order_merchants": ["parquet", "parquet"],
        "order_delays": ["html"],
        "campaign_transactions": ["csv"],
    }
    files = []
    for feed, formats in formats_by_feed.items():
        header = list(get_source_file_schema(feed))
        rows = [[row[name] for name in header] for row in read_feed(sample_dir, feed)]
        shard_size = len(rows) // len(formats) + 1
        files += [
            (
                feed,
                file_format,
                WRITERS[file_format](header, rows[i * shard_size :][:shard_size]),
            )
            for i, file_format in enumerate(formats)
        ]
    files += [
        (file["feed"], file["file_format"], file["body"])
        for file in read_feed(sample_dir, "feed_files")
        if file["feed"] != "order_data" and file["body"]
    ]
    manifest = {}
    for i, (feed, file_format, content) in enumerate(files):
        path = write_file(tmp_path / "Some Department" / f"{i}.{file_format}", content)
        manifest.setdefault(feed, []).append({"path": path, "file_format": file_format})

    feeds_dir = str(tmp_path / "feeds")
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "land",
                write_file(tmp_path / "manifest.json", json.dumps(manifest)),
                "--feeds",
                feeds_dir,
            ]
        )
        main(["refresh", "--feeds", feeds_dir, "--output", store.folder])
        main(["run", "fact_row_funnel", "--feeds", feeds_dir])
    assert "with_campaign" in capsys.readouterr().out
    for table, (_, sql) in MART_TABLES.items():
        assert_matches_sql(store[table].read(), sql, feeds_dir)
    for table in ("product_dimension", "order_dimension", "transaction_fact_table"):
        assert_matches_sql(store[table].read(), MART_TABLES[table][1], sample_dir)
