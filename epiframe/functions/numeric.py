"""Sums, division and rounding as the analyses define them.

* A sum is NULL as soon as one term is NULL (``strict_sum``), in groups and in
  windows alike; Spark's ``sum`` would skip the NULL instead.
* Division follows IEEE rules: ``x/0`` is +Inf or -Inf and ``0/0`` is NaN
  (``ieee_divide``). Under ANSI mode Spark's ``/`` raises on a zero divisor.
* Rounding goes to the nearest value with halves to even, decided on the exact
  value of the double (``round_half_even``): 2.5 -> 2, 3.125 -> 3.12 (exactly a
  half) but 2.675 -> 2.67 (the double is just below the half). Spark's
  ``bround`` decides on the shortest decimal text of the double instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

_INF = float("inf")
_NAN = float("nan")
# Veltkamp splitting constant 2**27 + 1: splits a double into two halves whose
# products with a small integer are exact.
_SPLITTER = 134217729.0
# Beyond 2**52 every double is an integer, so nothing is left to round.
_EXACT_LIMIT = 2.0**52


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: Column | str, window: Window | None = None) -> Column:
    """Sum that is NULL when any term is NULL (and when there are no terms)."""
    c = _col(c)
    n_values = F.count(c)
    n_rows = F.count(F.lit(1))
    total = F.sum(c)
    if window is not None:
        n_values, n_rows, total = n_values.over(window), n_rows.over(window), total.over(window)
    return F.when(n_values == n_rows, total)


def ieee_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``a / b`` in doubles: NULL if either side is NULL, +-Inf for ``x/0``, NaN for ``0/0``."""
    a = _col(numerator).cast("double")
    b = _col(denominator).cast("double")
    # Spark orders NaN above every number, so NaN is tested before the sign.
    by_zero = (
        F.when(F.isnan(a), F.lit(_NAN))
        .when(a > 0, F.lit(_INF))
        .when(a < 0, F.lit(-_INF))
        .otherwise(F.lit(_NAN))
    )
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(
        b == 0, by_zero
    ).otherwise(a / b)


def round_half_even(x: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves to even, on the double's exact value.

    ``y = x * 10**digits`` is rounded by IEEE multiplication; its exact error
    ``e`` is recovered with Dekker's product (the scale has fewer than 27 bits,
    so it needs no split). Only when the fraction of ``y`` is exactly one half
    does ``e`` decide the direction; a zero ``e`` is a true tie and goes to the
    even neighbour. NULL, NaN, +-Inf and values too large to carry a fraction
    pass through unchanged. Whole numbers need no scale, so there ``rint``, which
    evaluates ``x`` once, gives the same.
    """
    if digits < 0 or digits > 15:
        raise ValueError("digits must be between 0 and 15")
    x = _col(x).cast("double")
    if digits == 0:
        # Adding 0.0 turns a rounded -0.0 into 0.0.
        return F.rint(x) + F.lit(0.0)
    scale = float(10**digits)
    y = x * F.lit(scale)
    split = x * F.lit(_SPLITTER)
    x_hi = split - (split - x)
    x_lo = x - x_hi
    error = (x_hi * F.lit(scale) - y) + x_lo * F.lit(scale)
    lower = F.floor(y).cast("double")
    fraction = y - lower
    lower_is_odd = F.pmod(lower, F.lit(2.0)) == 1.0
    go_up = (fraction > 0.5) | (
        (fraction == 0.5) & ((error > 0) | ((error == 0) & lower_is_odd))
    )
    rounded = (lower + F.when(go_up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)
    passthrough = x.isNull() | F.isnan(x) | (F.abs(y) >= F.lit(_EXACT_LIMIT))
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    return F.when(passthrough, x).otherwise(rounded + F.lit(0.0))


def round_half_even_py(x: float | None, digits: int = 0) -> float | None:
    """The same rule on a Python float; used to state expected values in tests."""
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    from fractions import Fraction

    exact = Fraction(x) * (10**digits)
    lower = math.floor(exact)
    frac = exact - lower
    if frac > Fraction(1, 2) or (frac == Fraction(1, 2) and lower % 2 == 1):
        lower += 1
    return lower / (10**digits) + 0.0
