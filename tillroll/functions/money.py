"""Exact rounding of money and ratios: half away from zero, from decimals.

Floating-point division followed by ``round`` can land on the wrong side of
a half. These helpers divide in scaled integers instead, so the result is the
exact quotient rounded half away from zero, then given as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def money(amount: Column) -> Column:
    """Round an exact decimal amount to 2 places, half away from zero, as double."""
    return F.round(amount, 2).cast("double")


def _scaled(value: Column, scale: int) -> Column:
    return (value * F.lit(10 ** scale)).cast(_INT)


def exact_ratio(num: Column, den: Column, factor: int = 1, places: int = 2,
                scale: int = 3) -> Column:
    """round(factor * num / den, places) computed exactly; NULL when den is 0 or NULL.

    ``num`` and ``den`` are exact decimals or integers with at most ``scale``
    decimal places.
    """
    n = _scaled(num, scale) * F.lit(factor)
    d = _scaled(den, scale)
    a = F.abs(n) * F.lit(2 * 10 ** places) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    quotient = ((a - (a % b)) / b).cast(_INT)
    signed = quotient * F.signum(n).cast("int") * F.signum(d).cast("int")
    result = (signed.cast("decimal(38,0)") / F.lit(10 ** places)).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(result)


def percent(num: Column, den: Column) -> Column:
    """100 x num / den rounded to 2 places, half away from zero."""
    return exact_ratio(num, den, factor=100)
