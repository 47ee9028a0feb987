"""HTML entity decoding that follows the same rules as Python's ``html.unescape``."""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.arrays import let
from martsmith.functions.text import replace_in_order

# Entities emitted by exporters. The ampersand comes last to prevent double decoding.
BASIC_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&amp;": "&"}

_OTHER_ENTITY = f"&(?!{'|'.join(entity[1:] for entity in BASIC_ENTITIES)})[#A-Za-z]"
# Legacy entity names match without a semicolon, regardless of what follows them.
_LEGACY_ENTITY_NAMES = "|".join(name for name in html5 if not name.endswith(";"))
# Eight digits already exceed the Unicode range, so extra digits are matched but not captured.
_NUMERIC_ENTITY = r"(?i)\A&#(?:0*([0-9]{1,8})[0-9]*|x0*([0-9a-f]{1,8})[0-9a-f]*);?"
# Numeric entities in this range map to Windows-1252 characters.
_WINDOWS_1252_RANGE = range(0x80, 0xA0)
_UNPRINTABLE = r"[\x01-\x08\x0B\x0E-\x1F\x7F\p{IsNoncharacter_Code_Point}]"


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities, leaving unknown names unchanged."""

    def decode_segment(segment: Column) -> Column:
        return F.coalesce(
            _decode_numeric_entity(segment), _decode_named_entity(segment), segment
        )

    fully_decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), decode_segment), ""
    )
    basic_decoded = replace_in_order(text, BASIC_ENTITIES)
    return F.when(text.rlike(_OTHER_ENTITY), fully_decoded).otherwise(basic_decoded)


def _decode_named_entity(segment: Column) -> Column:
    """Return ``segment`` with its leading named entity decoded, or null if it has none."""
    entity_map = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")

    def decode_prefix(name: Column) -> Column:
        return F.concat(
            F.try_element_at(entity_map, name), F.substr(segment, F.length(name) + 2)
        )

    names = (
        F.regexp_extract(segment, rf"\A&({pattern})", 1)
        for pattern in ("[A-Za-z0-9]+;", _LEGACY_ENTITY_NAMES)
    )
    return F.get(
        F.array_compact(
            F.transform(F.array_remove(F.array(*names), ""), decode_prefix)
        ),
        0,
    )


def _decode_numeric_entity(segment: Column) -> Column:
    """Return ``segment`` with its leading numeric entity decoded, or null if it has none."""
    decimal, hexadecimal = (
        F.regexp_extract(segment, _NUMERIC_ENTITY, group) for group in (1, 2)
    )
    code_point = (
        F.when(decimal != "", decimal)
        .otherwise(F.conv(hexadecimal, 16, 10))
        .cast("long")
    )
    decoded = F.concat(
        let(code_point, _code_point_to_char),
        F.regexp_replace(segment, _NUMERIC_ENTITY, ""),
    )
    return F.when(segment.rlike(_NUMERIC_ENTITY), decoded)


def _code_point_to_char(number: Column) -> Column:
    is_unicode = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    hex_with_bom = F.format_string(
        "0000FEFF%08X", F.when(is_unicode, number).otherwise(0xFFFD)
    )
    character = F.translate(
        F.decode(F.unhex(hex_with_bom), "UTF-32"),
        "".join(map(chr, _WINDOWS_1252_RANGE)),
        "".join(unescape(f"&#{code_point};") for code_point in _WINDOWS_1252_RANGE),
    )
    return F.regexp_replace(character, _UNPRINTABLE, "")
