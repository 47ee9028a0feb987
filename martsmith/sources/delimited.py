"""Parse CSV and TSV text.

A field that starts with a quote may contain separators, line breaks and escaped (doubled)
quotes. A byte order mark and empty lines are skipped, and empty fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.arrays import let
from martsmith.sources.grids import make_grid_from_rows

_BYTE_ORDER_MARK = r"\x{FEFF}"

# All quantifiers are possessive, so matching is linear and long fields can't overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def parse_delimited_grid(text: Column, separator: str) -> Column:
    """Parse a whole file into a grid; null if it has an unclosed quote."""
    field = _field_pattern(separator, closed=False)
    record_pattern = rf"\G(?:\A{_BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({field}(?:{separator}{field})*+)"

    def parse_records(records: Column) -> Column:
        # An unclosed quote consumes the rest of the file, so only the last record needs checking.
        last_record = F.coalesce(F.try_element_at(records, F.lit(-1)), F.lit(""))
        rows = F.transform(records, lambda record: split_record(record, separator))
        return F.when(is_single_record(last_record, separator), rows)

    return make_grid_from_rows(
        let(F.regexp_extract_all(text, F.lit(record_pattern), 1), parse_records)
    )


def split_record(record: Column, separator: str) -> Column:
    """Split a record into an array of unquoted values, converting empty fields to null."""
    pattern = F.lit(f"{separator}({_field_pattern(separator, closed=False)})")
    raw_fields = F.regexp_extract_all(F.concat(F.lit(separator), record), pattern, 1)
    values = F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, separator)
    )
    return F.transform(values, lambda value: F.when(value != "", value))


def is_single_record(text: Column, separator: str) -> Column:
    """Check whether ``text`` is a single record with no unclosed quotes."""
    field = _field_pattern(separator, closed=True)
    return text.rlike(rf"\A{field}(?:{separator}{field})*+\z")


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd quote count, which marks the first or last line of a multiline record."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _field_pattern(separator: str, closed: bool) -> str:
    quoted_prefix = (
        rf'(?:"{_QUOTED_TEXT}"|(?!"))' if closed else rf'(?:"{_QUOTED_TEXT}"?+)?+'
    )
    return rf"{quoted_prefix}(?:[^{separator}\r\n]++|\r(?!\n))*+"


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
