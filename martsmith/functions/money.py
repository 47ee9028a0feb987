"""Prices and sums as exact decimals, so that totals don't depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(38,2)"


def to_price(value: Column) -> Column:
    """Round a double to cents (half to even). Return null if it is non-finite or overflows."""
    return (F.rint(value * 100) / 100).try_cast(PRICE_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 instead of null when there are none."""
    return amount_or_zero(F.sum(amount))
