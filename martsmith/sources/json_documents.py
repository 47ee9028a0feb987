"""JSON exports, laid out by records or by columns, one document per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.arrays import let, string_array_literal
from martsmith.sources.grids import make_grid

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark would round-trip numbers through a double, so each is wrapped in markers and parsed as a
# string. The markers use Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARKER = "\ufdd0number\ufdef"
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)


def parse_json_grid(text: Column, expected_columns: Sequence[str]) -> Column:
    """Parse ``[{column: value}]`` or ``{column: {row label: value}}`` into a grid.

    The header lists all columns, ``expected_columns`` first; rows hold only the expected ones.
    Non-string values are kept as JSON text. Returns null for invalid JSON or any other layout.
    """
    expected_names = string_array_literal(expected_columns)
    records = _parse(text, "array<map<string,string>>")
    columns = _parse(text, "map<string,map<string,string>>")
    records_grid = let(records, lambda parsed: _from_records(parsed, expected_names))
    columns_grid = let(columns, lambda parsed: _from_columns(parsed, expected_names))
    return F.when(text.rlike(r"\A\s*+\["), records_grid).otherwise(columns_grid)


def _parse(text: Column, schema: str) -> Column:
    """Parse a document, wrapping it in an array to detect trailing text that Spark would ignore."""

    def unwrap_document(elements: Column) -> Column:
        return F.when(
            (F.array_size(elements) == 2) & F.get(elements, 1).isNull(),
            F.get(elements, 0),
        )

    marked_json = F.regexp_replace(
        text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    wrapped_json = F.concat(F.lit("["), marked_json, F.lit(",null]"))
    return let(
        F.from_json(wrapped_json, f"array<{schema}>", STRICT_JSON_OPTIONS),
        unwrap_document,
    )


def _strip_number_markers(value: Column) -> Column:
    """Restore the original text of the numbers in a parsed value, including nested ones."""
    stripped = F.regexp_replace(
        value, f'"?{_NUMBER_MARKER}([-+.0-9eE]+){_NUMBER_MARKER}"?', "$1"
    )
    return F.when(value.contains(_NUMBER_MARKER), stripped).otherwise(value)


def _from_records(records: Column, expected_names: Column) -> Column:
    def build_grid(names: Column) -> Column:
        return let(
            F.array_intersect(expected_names, names),
            lambda selected: make_grid(
                F.array_union(selected, names),
                F.transform(
                    records,
                    lambda row: F.transform(
                        selected, lambda name: _strip_number_markers(row[name])
                    ),
                ),
            ),
        )

    names = F.array_distinct(
        F.flatten(F.transform(records, lambda record: F.map_keys(record)))
    )
    return F.when(
        F.forall(records, lambda record: record.isNotNull()), let(names, build_grid)
    )


def _from_columns(columns: Column, expected_names: Column) -> Column:
    selected = F.array_intersect(expected_names, F.map_keys(columns))

    def build_grid(labels: Column) -> Column:
        rows = let(
            F.transform(selected, lambda name: _values_by_label(columns[name], labels)),
            lambda values: F.transform(
                labels,
                lambda _, index: F.transform(
                    values, lambda column: _strip_number_markers(column[index])
                ),
            ),
        )
        has_integer_labels = F.forall(
            labels, lambda label: label.rlike(r"\A-?[0-9]+\z")
        )
        return F.when(
            has_integer_labels,
            make_grid(F.array_union(selected, F.map_keys(columns)), rows),
        )

    labels = F.flatten(
        F.transform(F.map_values(columns), lambda column: F.map_keys(column))
    )
    return let(F.array_distinct(labels), build_grid)


def _values_by_label(column: Column, labels: Column) -> Column:
    """Return one value per label, in numeric order. Sorting avoids Spark's linear map lookups."""

    def make_entry(label: Column, index: Column, value: Column) -> Column:
        sort_key = label.try_cast("decimal(38,0)")
        return F.struct(
            sort_key.alias("number"),
            label.alias("label"),
            index.alias("place"),
            value.alias("value"),
        )

    def deduplicate_by_label(entries: Column) -> Column:
        def is_first(entry: Column, index: Column) -> Column:
            return ~entry["label"].eqNullSafe(F.get(entries, index - 1)["label"])

        return F.filter(entries, is_first)

    existing_entries = F.transform(
        F.map_entries(column),
        lambda entry, index: make_entry(entry["key"], index, entry["value"]),
    )
    missing_entries = F.transform(
        F.array_except(labels, F.map_keys(column)),
        lambda label, index: make_entry(label, index, F.lit(None).cast("string")),
    )
    return let(
        F.sort_array(F.concat(existing_entries, missing_entries)), deduplicate_by_label
    )["value"]
