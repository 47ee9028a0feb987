"""Serializers and plain Python reference parsers for each input file format."""

from __future__ import annotations

import csv
import html
import io
import json
import re
import zipfile
from collections.abc import Sequence
from html.parser import HTMLParser
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

Rows = Sequence[Sequence]


def as_delimited(
    header: Sequence[str], rows: Rows, separator: str = ",", end: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=separator, lineterminator=end)
    writer.writerows(
        [["", *header], *([index, *row] for index, row in enumerate(rows))]
    )
    return buffer.getvalue()


def as_json_records(header: Sequence[str], rows: Rows) -> str:
    return json.dumps([dict(zip(header, row)) for row in rows], indent=1)


def as_json_lines(header: Sequence[str], rows: Rows) -> str:
    return "".join(json.dumps(dict(zip(header, row))) + "\n" for row in rows)


def as_json_columns(header: Sequence[str], rows: Rows) -> str:
    return json.dumps(
        {
            name: dict(enumerate(row[index] for row in rows))
            for index, name in enumerate(header)
        }
    )


def as_html(header: Sequence[str], rows: Rows) -> str:
    def render_cells(values: Sequence) -> str:
        return "".join(
            f"<td>{html.escape('NaN' if v is None else str(v))}</td>" for v in values
        )

    body = "".join(
        f"<tr><th>{index}</th>{render_cells(row)}</tr>\n"
        for index, row in enumerate(rows)
    )
    return f"<p>Export<table border=1><tr><th></th>{render_cells(header)}</tr>\n{body}</table>"


def as_parquet(header: Sequence[str], rows: Rows) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(
            {name: [row[index] for row in rows] for index, name in enumerate(header)}
        ),
        buffer,
    )
    return buffer.getvalue()


def as_workbook(header: Sequence[str], rows: Rows) -> bytes:
    def render_cell(column: int, row_no: int, value: object) -> str:
        text = escape(str(value), {"\r": "&#13;"})
        return f'<c r="{chr(65 + column)}{row_no}" t="inlineStr"><is><t>{text}</t></is></c>'

    xml_rows = (
        "".join(
            render_cell(column, row_no, value)
            for column, value in enumerate(row)
            if value is not None
        )
        for row_no, row in enumerate([header, *rows], 1)
    )
    return build_workbook("".join(f"<row>{row_xml}</row>" for row_xml in xml_rows))


def build_workbook(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first sheet is ``sheet2.xml``, simulating reordered sheets."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_data = f"<sheetData>{sheet_rows}</sheetData>"
    parts = {
        "workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>
            <sheet name="export" r:id="b"/><sheet name="notes" r:id="a"/></sheets></workbook>""",
        "_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{rels_ns}/worksheet" Target="worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>
            </Relationships>""",
        "worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {main_xmlns}>{sheet_data}</worksheet>",
        "sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()


def read_file(file: dict) -> tuple[list, list[list]] | None:
    """Return the header and records of a ``feed_files`` row, or None if it can't be parsed."""
    readers = {
        "csv": lambda: _read_delimited(file["body"], ","),
        "tsv": lambda: _read_delimited(file["body"], "\t"),
        "json": lambda: _read_json(file["body"]),
        "html": lambda: _FirstTableParser.read(file["body"]),
        "xlsx": lambda: _read_workbook(file["payload"]),
        "parquet": lambda: _read_parquet(file["payload"]),
    }
    try:
        header, *records = readers[file["file_format"]]()
    except (ValueError, TypeError, AttributeError, csv.Error, zipfile.BadZipFile):
        return None
    return header, records


def _read_delimited(text: str, separator: str) -> list[list]:
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    records = csv.reader(lines, delimiter=separator, strict=True)
    return [[field or None for field in record] for record in records if record]


def _read_json(text: str) -> list[list]:
    records = document = json.loads(text)
    if isinstance(document, dict):
        index_labels = sorted(
            {label for column in document.values() for label in column}, key=int
        )
        records = [
            {name: column.get(label) for name, column in document.items()}
            for label in index_labels
        ]
    header_sources = [document] if isinstance(document, dict) else records
    header = list({name: None for record in header_sources for name in record.keys()})

    def to_string(value: object) -> str | None:
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )

    return [
        header,
        *([to_string(record.get(name)) for name in header] for record in records),
    ]


def _read_parquet(payload: bytes) -> list[list]:
    table = pq.read_table(io.BytesIO(payload))
    return [table.column_names, *(list(row.values()) for row in table.to_pylist())]


def _read_workbook(payload: bytes) -> list[list]:
    archive = zipfile.ZipFile(io.BytesIO(payload))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    rel_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"]
    )
    sheet_xml = parts[target[1]]
    shared_strings = re.findall("(?s)<si>(.*?)</si>", parts["sharedStrings.xml"])
    rows = []
    for row_xml in sheet_xml.split("<row")[1:]:
        row = [None] * 26
        for letter, attributes, cell_xml in re.findall(
            r'(?s)<c r="([A-Z])([^>/]*)>(.*?)</c>', row_xml
        ):
            cell_xml = (
                shared_strings[int(cell_xml[3:-4])]
                if 't="s"' in attributes
                else cell_xml
            )
            row[ord(letter) - 65] = (
                html.unescape(re.sub("<[^>]*>", "", cell_xml)) or None
            )
        rows.append(row)
    return rows[:1] + [row for row in rows[1:] if any(row)]


class _FirstTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows, self.state = [], "before"

    @classmethod
    def read(cls, text: str) -> list[list]:
        parser = cls()
        parser.feed(text)
        if parser.state != "after":
            raise ValueError("no complete table")
        normalized_rows = [
            [re.sub(r"(?a)\s+", " ", text).strip(" ") for text in row]
            for row in parser.rows
        ]
        return [
            [None if text in ("", "NaN", "None") else text for text in row]
            for row in normalized_rows
        ]

    def handle_starttag(self, tag, attrs):
        if self.state == "before" and tag == "table":
            self.state = "table"
        elif self.state in ("table", "cell") and tag == "tr":
            self.rows.append([])
            self.state = "table"
        elif self.state in ("table", "cell") and tag in ("td", "th"):
            self.rows[-1].append("")
            self.state = "cell"

    def handle_endtag(self, tag):
        if self.state in ("table", "cell") and tag in ("table", "tr", "td", "th"):
            self.state = "after" if tag == "table" else "table"

    def handle_data(self, data):
        if self.state == "cell":
            self.rows[-1][-1] += data
