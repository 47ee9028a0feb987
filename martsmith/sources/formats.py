"""Supported formats for delivered files, and dispatch to their grid parsers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from martsmith.sources.decoders import decode_parquet_rows, decode_workbook_rows
from martsmith.sources.delimited import parse_delimited_grid
from martsmith.sources.grids import make_grid_from_rows
from martsmith.sources.html_tables import parse_html_grid
from martsmith.sources.json_documents import parse_json_grid

SEPARATORS = {"csv": ",", "tsv": "\t"}
BINARY_FORMATS = ("xlsx", "parquet")

# The error reported for each format when parsing returns a null grid.
PARSE_ERROR_REASONS = {
    "csv": "ends inside quotes",
    "tsv": "ends inside quotes",
    "json": "not valid JSON by records or by columns",
    "html": "no complete table",
    "xlsx": "not a readable workbook",
    "parquet": "not a readable Parquet file",
}


def read_grid(
    file_format: str, content: Column, expected_columns: Sequence[str]
) -> Column:
    """Parse a whole file into a grid with at least the ``expected_columns`` present in the file."""
    match file_format:
        case "csv" | "tsv":
            return parse_delimited_grid(content, SEPARATORS[file_format])
        case "json":
            return parse_json_grid(content, expected_columns)
        case "html":
            return parse_html_grid(content)
        case "xlsx":
            return make_grid_from_rows(decode_workbook_rows(content))
        case "parquet":
            return make_grid_from_rows(decode_parquet_rows(content))
    raise ValueError(f"unknown file format {file_format!r}")
