"""Exact money arithmetic.

Ledger amounts are ``decimal(18,2)``. Pro-rata shares such as
``taken / shares * amount`` must round half-up to the cent on the exact
quotient. Spark's decimal division first rounds the quotient to a fixed
scale, which can round twice; :func:`prorate` divides integers instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .calendar import as_col

MONEY = "decimal(18,2)"


def _integer(c: Column, scale: int) -> Column:
    """A decimal of the given scale as an exact integer-valued decimal."""
    return (c * F.lit(10 ** scale)).cast("decimal(38,0)")


def _floor_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for integer-valued decimals ``a >= 0``, ``b > 0``.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the division that
    follows is exact whatever scale Spark gives the quotient.
    """
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def prorate(part, whole, amount) -> Column:
    """``part / whole * amount`` rounded half-up to 2 places.

    For non-negative shares ``part`` and ``whole`` (scale 2) and a
    non-negative ``amount`` (scale 2). A zero or null ``whole`` gives 0.
    """
    part, whole, amount = as_col(part), as_col(whole), as_col(amount)
    num = _integer(part * amount, 4)   # (part * amount) * 10^4
    den = _integer(whole, 2)           # whole * 10^2
    # cents = round_half_up(num / den) = floor((2 * num + den) / (2 * den))
    cents = _floor_div(num * 2 + den, den * 2)
    value = F.when(den > 0, (cents / 100).cast(MONEY))
    return F.coalesce(value, F.lit(0).cast(MONEY))


def times_rounded(qty, price) -> Column:
    """``qty * price`` rounded half-up to 2 places (the product is exact)."""
    return F.round(as_col(qty) * as_col(price), 2).cast(MONEY)


def mean_rounded(total, count, scale: int) -> Column:
    """``total / count`` rounded half-up to 2 places, for a ``total`` of at most
    ``scale`` decimal places that is not negative."""
    num, den = _integer(as_col(total), scale), as_col(count).cast("decimal(10,0)") * 10 ** scale
    return (_floor_div(num * 200 + den, den * 2) / 100).cast(MONEY)
