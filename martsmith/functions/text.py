"""General-purpose text cleaning expressions."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ligatures that expand to two ASCII letters.
LIGATURE_EXPANSIONS = {"ß": "ss", "æ": "ae", "Æ": "AE"}

_ACCENTED_LETTER_NAME = re.compile(
    r"(LATIN (?:SMALL|CAPITAL) LETTER (?:[A-Z]|AE)) WITH (?!SMALL LETTER)"
)


def title_case(text: Column) -> Column:
    """Convert every run of letters to title case, e.g. "It'S 3D".

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def title_key(text: Column, is_titled: bool = False) -> Column:
    """Build a key that is equal for two strings if and only if their title-cased forms are equal.

    ASCII text only needs lowercasing, which is much cheaper than ``title_case``.
    """
    normalized = (
        text if is_titled else F.when(is_ascii(text), text).otherwise(title_case(text))
    )
    return F.when(is_ascii(normalized), F.lower(normalized)).otherwise(normalized)


def map_or_null(value: Column, mapping: Mapping) -> Column:
    """Map values by exact match, returning null for values not in ``mapping``."""
    lookup = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup, value)


def recode(value: Column, mapping: Mapping) -> Column:
    """Map values by exact match, leaving values not in ``mapping`` unchanged."""
    return F.coalesce(map_or_null(value, mapping), value)


def replace_in_order(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace literal substrings in order, applying each replacement to the previous result."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def replace_original_substrings(
    text: Column, replacements: Mapping[str, str]
) -> Column:
    """Like ``replace_in_order``, but skip substrings that don't occur in the original text."""
    result = text
    for old, new in replacements.items():
        search = F.when(text.contains(old), old).otherwise("")
        result = F.replace(result, search, F.lit(new))
    return result


def zero_pad(number: Column, width: int) -> Column:
    """Format an integer, zero-padded after any sign to ``width``. Never truncates."""
    return F.when(number.isNotNull(), F.format_string(f"%0{width}d", number))


def first_digit_run(text: Column) -> Column:
    """Extract the first run of ASCII digits, or an empty string if there is none."""
    return F.regexp_extract(text, "[0-9]+", 0)


def first_number(text: Column, max_digits: int = 18) -> Column:
    """Parse the first run of digits. Return null if it is missing or longer than ``max_digits``."""
    digits = F.regexp_extract(
        text, rf"\A[^0-9]*+([0-9]{{1,{max_digits}}}+)(?![0-9])", 1
    )
    return F.nullif(digits, F.lit("")).cast("long")


def collapse_white_space(text: Column) -> Column:
    """Trim ASCII whitespace and collapse each internal run to a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def strip_parentheses(text: Column) -> Column:
    """Remove everything from the first '(' to the last ')', plus any preceding whitespace."""
    # Anchor the pattern so a long non-matching string is scanned once, not once per character.
    return F.regexp_replace(text, r"(?sU)\A((?:\s*+[^(\s])*+)\s*+\(.*\)", "$1")


def repair_mojibake(text: Column) -> Column:
    """Repair UTF-8 text that was incorrectly decoded as Latin-1, leaving other text unchanged."""
    decoded = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(~text.rlike(r"[^\x00-\xFF]"), decoded), text)


def is_ascii(text: Column) -> Column:
    """Check whether the text is ASCII, i.e. every character is encoded as a single byte."""
    return F.octet_length(text) == F.length(text)


def fold_accents(text: Column) -> Column:
    """Strip accents and strokes, precomposed or combining, from Latin letters only."""
    accented, unaccented = _accented_latin_letters()
    composed_only = F.regexp_replace(text, r"(?<=\p{IsLatin})\p{M}+", "")
    folded = replace_in_order(
        F.translate(composed_only, accented, unaccented), LIGATURE_EXPANSIONS
    )
    return F.when(is_ascii(text), text).otherwise(folded)


@cache
def _accented_latin_letters() -> tuple[str, str]:
    """Return the letters that Unicode names 'LATIN ... LETTER X WITH ...' and their base forms."""
    base_letters = {}
    for letter in map(chr, range(0x80, 0x10000)):
        if match := _ACCENTED_LETTER_NAME.match(unicodedata.name(letter, "")):
            base_letters[letter] = unicodedata.lookup(match[1])
    return "".join(base_letters), "".join(base_letters.values())
