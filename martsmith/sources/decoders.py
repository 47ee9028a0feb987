"""Arrow UDFs that decode binary payloads for which Spark has no built-in function."""

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Callable
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

Rows = list[list[str | None]]

_CORRUPT_FILE_ERRORS = (
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    pa.ArrowException,
    zipfile.BadZipFile,
    zlib.error,
)


def decode_workbook_rows(payload: Column) -> Column:
    """Decode a workbook's first sheet into rows of raw strings, header first; null if unreadable."""
    return _decode(payload, _read_workbook, pa.list_(pa.list_(pa.string())))


def decode_parquet_rows(payload: Column) -> Column:
    """Decode a Parquet file into rows of strings, column names first; null if unreadable."""
    return _decode(payload, _read_parquet, pa.list_(pa.list_(pa.string())))


def _decode(content: Column, reader: Callable, return_type: pa.DataType) -> Column:
    def read_or_null(value: pa.Scalar):
        try:
            return reader(value.as_py()) if value.is_valid else None
        except MemoryError:
            raise
        except _CORRUPT_FILE_ERRORS:
            return None

    def decode(values: pa.Array) -> pa.Array:
        return pa.array([read_or_null(value) for value in values], return_type)

    return F.arrow_udf(decode, from_arrow_type(return_type))(content)


def _read_parquet(payload: bytes) -> Rows:
    table = pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)
    return [table.column_names, *map(list, zip(*map(_cast_to_strings, table.columns)))]


def _cast_to_strings(column: pa.ChunkedArray) -> list[str | None]:
    if pa.types.is_timestamp(column.type):
        unit = "ns" if column.type.unit == "ns" else "us"
        text = column.cast(pa.timestamp(unit)).cast(pa.string())
        column = pc.replace_substring_regex(text, r"(\.[0-9]{6})000$", r"\1")
    try:
        return column.cast(pa.string()).to_pylist()
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return [None if value is None else str(value) for value in column.to_pylist()]


def _read_workbook(payload: bytes) -> Rows:
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:

        def read_part(target: str) -> ElementTree.Element:
            path = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
            return ElementTree.fromstring(archive.read(path))

        relationships = {
            rel.get("Id"): rel.attrib for rel in read_part("_rels/workbook.xml.rels")
        }
        first_sheet = read_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
        rel_id = [value for name, value in first_sheet.items() if name.endswith("}id")][
            0
        ]
        sheet = read_part(relationships[rel_id]["Target"])
        namespace = sheet.tag.removesuffix("worksheet")
        shared_strings = [
            _extract_rich_text(item, namespace)
            for rel in relationships.values()
            if rel["Type"].endswith("/sharedStrings")
            for item in read_part(rel["Target"]).findall(f"{namespace}si")
        ]
    rows = [
        _parse_sheet_row(row, shared_strings, namespace)
        for row in sheet.iter(f"{namespace}row")
    ]
    return rows[:1] + [row for row in rows[1:] if any(row)]


def _parse_sheet_row(
    row: ElementTree.Element, shared_strings: list[str], namespace: str
) -> list[str | None]:
    values, column_no = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
        inline = cell.find(f"{namespace}is")
        text = (
            cell.findtext(f"{namespace}v")
            if inline is None
            else _extract_rich_text(inline, namespace)
        )
        values[column_no] = (
            shared_strings[int(text)] if text and cell.get("t") == "s" else text
        )
    return [
        values.get(column_no) or None
        for column_no in range(1, max(values, default=0) + 1)
    ]


def _parse_column_number(address: str) -> int:
    """Return a cell address's column number: 1 for A7, 28 for AB3, or 0 for an empty address."""
    number, letters = 0, address.rstrip(string.digits)
    if len(letters) > 3:
        raise ValueError(f"no sheet has a cell {address}")
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate a string item's text and rich text runs, excluding phonetic annotations."""
    return "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
