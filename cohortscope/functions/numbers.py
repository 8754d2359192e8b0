"""Guarded division.

Spark's ANSI mode raises on division by zero even for doubles, so every ratio
goes through ``try_divide``: a NULL or zero divisor yields NULL.  Exact decimal
sums are cast to double once, right before the division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ratio_or_infinity(numerator: Column | str, denominator: Column | str) -> Column:
    """Like :func:`ratio`, but a zero divisor gives +/- infinity (NULL for 0 / 0)."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return (
        F.when(den.isNull() | num.isNull(), F.lit(None).cast("double"))
        .when(den != 0, F.try_divide(num, den))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
