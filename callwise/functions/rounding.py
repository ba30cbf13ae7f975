"""Exact decimal rounding, halves away from zero.

Ratios, shares and averages are rounded from the exact quotient of two exact
numbers (counts, or sums of cents), never from a binary double, so a value
such as 0.0005 or 1.2495 rounds the same way on every engine and every
partitioning. The quotient is taken with integral decimal arithmetic:
``round(n / d, s) = sign(n) * floor((2 * 10^s * |n| + d) / (2 * d)) / 10^s``
for ``d > 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _integral(c: Column, unit_scale: int) -> Column:
    return (c * F.lit(10 ** unit_scale)).cast(_WIDE)


def div_half_up(num: Column, den: Column, scale: int, unit_scale: int = 0) -> Column:
    """Exact ``round(num / den, scale)``, halves away from zero, as a decimal.

    ``num`` and ``den`` are exact numbers with at most ``unit_scale`` decimal
    places. NULL when ``den`` is 0 or NULL, or ``num`` is NULL; ``den`` must
    not be negative.
    """
    n = _integral(num, unit_scale)
    d = _integral(den, unit_scale)
    wide_n = F.abs(n) * F.lit(2 * 10 ** scale) + d
    wide_d = d * F.lit(2)
    whole = (wide_n - wide_n % wide_d) / wide_d  # exact: the remainder is removed first
    q = (whole / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed)


def ratio_half_up(num: Column, den: Column, scale: int, unit_scale: int = 0) -> Column:
    """``div_half_up`` as a double, for ratios of counts and of money sums."""
    return div_half_up(num, den, scale, unit_scale).cast("double")


def round_half_up(value: Column, scale: int, unit_scale: int) -> Column:
    """Round an exact decimal with ``unit_scale`` places to ``scale`` places."""
    return div_half_up(value, F.lit(1), scale, unit_scale).cast("double")
