"""Pure-Python reference implementation of the ingestion rules, applied one file at a time."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import datetime

from martsmith.sources.deliveries import FEED_FILE_SPECS
from martsmith.sources.formats import BINARY_FORMATS
from tests import exports
from tests.support import read_feed


def validate_file(file: dict) -> tuple[str, list, list, list]:
    """Return a file's status, header, and accepted and rejected (row index, values) records."""
    schemas = [
        spec.columns
        for spec in FEED_FILE_SPECS
        if spec.feed == file["feed"] and file["file_format"] in spec.formats
    ]
    if not schemas:
        return "unsupported", [], [], []
    if not file["payload" if file["file_format"] in BINARY_FORMATS else "body"]:
        return "empty", [], [], []
    header, rows = exports.read_file(file) or ([], [])
    if schemas[0][0] not in header:
        return "rejected", [], [], []
    accepted, rejected = [], []
    for row_index, row in enumerate(rows):
        values = dict(reversed(list(zip(header, row + [None] * len(header)))))
        has_extra_fields = len(row) > len(header) and file["file_format"] != "html"
        (rejected if has_extra_fields else accepted).append(
            (row_index, [values.get(name) for name in schemas[0]])
        )
    return "loaded", header, accepted, rejected


def try_parse_timestamp(text: str | None) -> datetime | None:
    if re.fullmatch(
        r"(?a)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?", text or ""
    ):
        with suppress(ValueError):
            return datetime.fromisoformat(text)
    return None


def delivered_orders(data_dir: str) -> list[tuple]:
    """Return the rows expected from ingesting all order files."""
    return [
        (
            file["file_no"],
            row_index,
            file["file_format"],
            *values[:3],
            try_parse_timestamp(values[3]),
        )
        for file in read_feed(data_dir, "feed_files")
        if file["feed"] == "order_data"
        for row_index, values in validate_file(file)[2]
    ]
