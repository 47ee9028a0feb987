"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and the fingerprint is their element-wise sum modulo a
power of two (Bellare and Micciancio, Eurocrypt 1997). It depends on paragraph counts but not on
their order, and a stored fingerprint can be updated incrementally without reading the rest of the
document.

A paragraph's vector components are zero-centred and use half the bit width of a lane. The sum is
thus also a random projection of the paragraph counts, which ``estimate_similarity`` relies on.

These are row-wise column functions that work on any DataFrame without a shuffle. They resist
accidental collisions, but are not secure against adversarial input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.arrays import let

LANES = 64
LANE_BITS = 32

_MODULUS = 1 << LANE_BITS
_LANE_DIGITS = LANE_BITS // 4


def multiset_fingerprint(text: Column, separator: str = r"\r?\n") -> Column:
    """Split ``text`` on ``separator`` and hash the paragraphs into an array of ``LANES`` integers.

    Empty paragraphs are ignored. Null or empty text produces an all-zero fingerprint.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(acc: Column, digest: Column) -> Column:
        def update_lane(value: Column, lane: Column) -> Column:
            return value + F.shiftright(F.xxhash64(lane, digest), 64 - LANE_BITS // 2)

        return F.transform(acc, update_lane)

    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.transform(F.aggregate(digests, zeros, add_digest), _to_unsigned_lane)


def add_paragraphs(fingerprint: Column, added_fingerprint: Column) -> Column:
    """Return ``fingerprint`` with the paragraphs hashed in ``added_fingerprint`` added."""
    return F.zip_with(
        fingerprint,
        added_fingerprint,
        lambda value, delta: _to_unsigned_lane(value + delta),
    )


def remove_paragraphs(fingerprint: Column, removed_fingerprint: Column) -> Column:
    """Return ``fingerprint`` with the paragraphs hashed in ``removed_fingerprint`` removed."""
    return F.zip_with(
        fingerprint,
        removed_fingerprint,
        lambda value, delta: _to_unsigned_lane(value - delta),
    )


def estimate_similarity(left_fingerprint: Column, right_fingerprint: Column) -> Column:
    """Estimate the paragraph overlap between two fingerprints, from 0 to 1.

    Approximates the cosine similarity of the paragraph counts, with a standard error of up to 1/8.
    Equal fingerprints score exactly 1, even for empty texts. Empty against non-empty text scores 0.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    def cosine_similarity(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        estimate = F.try_divide(
            dot(left, right), F.sqrt(dot(left, left) * dot(right, right))
        )
        clamped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
        return F.when(left == right, 1.0).otherwise(clamped)

    return let(
        F.array(
            F.transform(left_fingerprint, _to_signed_lane),
            F.transform(right_fingerprint, _to_signed_lane),
        ),
        cosine_similarity,
    )


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a fixed-width lowercase hex string."""
    hex_lanes = F.transform(
        fingerprint, lambda value: F.lpad(F.hex(value), _LANE_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint from a string produced by ``to_hex``."""
    hex_lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0)
    return F.transform(hex_lanes, lambda value: F.conv(value, 16, 10).cast("long"))


def _to_unsigned_lane(value: Column) -> Column:
    return value.bitwiseAND(_MODULUS - 1)


def _to_signed_lane(value: Column) -> Column:
    return (_to_unsigned_lane(value + _MODULUS // 2) - _MODULUS // 2).cast("double")
