"""Helpers for array column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Without this, an expression referenced inside a lambda is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def drop_first(items: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(items, 2, F.array_size(items))


def array_literal(values: Sequence, array_type: str) -> Column:
    """Build a constant array of any length as a single literal. It may be empty or nested."""
    return F.from_json(F.lit(json.dumps(list(values))), array_type)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant array of strings."""
    return array_literal(values, "array<string>")
