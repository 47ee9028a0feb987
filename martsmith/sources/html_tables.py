"""Parse the first table of each HTML document in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.arrays import let
from martsmith.functions.entities import decode_entities
from martsmith.functions.text import collapse_white_space
from martsmith.sources.grids import make_grid_from_rows

# Placeholders that exporters write for null values.
NULL_VALUES = ("", "NaN", "None")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_NAME_END = r"(?=[\s/>])"
_ANY_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}"
_NON_RENDERED_MARKUP = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_NAME_END}.*?(?:</\1\s*>|\z)"
)


def parse_html_grid(text: Column) -> Column:
    """Parse the first table into a grid; null if the table is missing or unclosed.

    The markup need not be well-formed: end tags of rows and cells may be missing.
    A nested table is flattened into the text of its enclosing cell.
    """
    table_pattern = (
        rf"(?i)\A{_until_tag_pattern('table')}{_element_pattern('table')}</table\s*>"
    )
    row_pattern, cell_pattern = (
        F.lit(rf"(?i)\G{_until_tag_pattern(tag)}{_element_pattern(tag)}")
        for tag in ("tr", "t[dh]")
    )
    cleaned_html = let(
        F.regexp_replace(text, _NON_RENDERED_MARKUP, ""), _flatten_nested_tables
    )
    table = F.get(F.regexp_extract_all(cleaned_html, F.lit(table_pattern), 1), 0)
    return make_grid_from_rows(
        F.transform(
            F.regexp_extract_all(table, row_pattern, 1),
            lambda markup: F.transform(
                F.regexp_extract_all(markup, cell_pattern, 1), _extract_cell_text
            ),
        )
    )


def _until_tag_pattern(tag: str) -> str:
    """Build a regex that matches everything before the next ``tag``."""
    return rf"(?:[^<]++|<(?!{tag}{_NAME_END}))*+"


def _element_pattern(tag: str) -> str:
    """Build a regex for a start tag, capturing everything up to the next same-name tag as group 1."""
    return rf"<{tag}{_NAME_END}{_ATTRIBUTES}({_until_tag_pattern('/?' + tag)})"


def _flatten_nested_tables(text: Column) -> Column:
    """Replace the tags of tables nested at any depth in the first table with ``span`` tags.

    The text is split before each table tag. A tag's index among its own type (opening or closing)
    implies how many of the other type precede it, giving the depth after it without a running sum.
    """

    def flatten_segments(segments: Column, tag_prefix: str, depth_delta: int) -> Column:
        def flatten_segment(segment: Column, index_in_type: Column) -> Column:
            index, markup = segment["at"], segment["markup"]
            depth = depth_delta * (2 * index_in_type + 1 - index)
            inner = F.regexp_replace(
                markup, rf"(?i)</?t(?:able|[rdh]){_NAME_END}", "<span"
            )
            outer = F.regexp_replace(markup, r"(?i)\A</table", "<span")
            flattened = (
                F.when(depth > 1, inner).when(depth == 1, outer).otherwise(markup)
            )
            return F.struct(index.alias("at"), flattened.alias("markup"))

        matching = F.filter(
            segments, lambda segment: segment["markup"].rlike(rf"(?i)\A{tag_prefix}")
        )
        return F.transform(matching, flatten_segment)

    def flatten_and_reassemble(segments: Column) -> Column:
        combined = F.concat(
            flatten_segments(segments, "<table", 1),
            flatten_segments(segments, "</table", -1),
        )
        return F.array_join(F.sort_array(combined)["markup"], "")

    trimmed_html = F.regexp_replace(text, rf"(?i)\A{_until_tag_pattern('table')}", "")
    indexed_segments = F.transform(
        F.split(trimmed_html, rf"(?i)(?=</?table{_NAME_END})"),
        lambda markup, index: F.struct(index.alias("at"), markup.alias("markup")),
    )
    has_nested_table = text.rlike(
        rf"(?i)\A{_until_tag_pattern('table')}<{_until_tag_pattern('/?table')}<table"
    )
    return F.when(
        has_nested_table, let(indexed_segments, flatten_and_reassemble)
    ).otherwise(text)


def _extract_cell_text(markup: Column) -> Column:
    decoded = F.array_join(F.transform(F.split(markup, _ANY_TAG), decode_entities), "")
    text = F.when(markup.contains("<") | markup.contains("&"), decoded).otherwise(
        markup
    )
    return let(
        collapse_white_space(text),
        lambda value: F.when(~value.isin(*NULL_VALUES), value),
    )
