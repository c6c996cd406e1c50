"""Exact half-up rounding of ratios, as column expressions.

Prices per square metre, shares and growth rates are ratios of exact sums.
Rounding them through a double or a truncated decimal can flip the second
decimal place, so the rounded value is computed with exact integral
division: ``round(n / d, 2) = sign * ((200|n| + |d|) div (2|d|)) / 100``.
Half-way values round away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def integral_div(left, right) -> Column:
    """Exact integral part of ``left / right`` (SQL ``div``) for exact numbers."""
    return F.call_function("div", _col(left), _col(right))


def ratio_round2(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded half up to two places, as double.

    Null when either side is null or the denominator is zero.  Both sides
    must be exact numbers (integers or decimals).
    """
    n = _col(numerator)
    d = _col(denominator)
    negative = (n < 0) != (d < 0)
    hundredths = integral_div(F.lit(200) * F.abs(n) + F.abs(d),
                              F.lit(2) * F.abs(d))
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return (F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None))
            .otherwise(signed.cast("double") / F.lit(100.0))
            .cast("double"))


def exact_ratio(numerator, denominator) -> Column:
    """Unrounded ``numerator / denominator`` as a decimal; null on zero."""
    return F.try_divide(_col(numerator), _col(denominator))
