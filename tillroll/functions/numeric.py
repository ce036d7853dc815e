"""Exact half-up rounding and percentages.

Averages and rates in the reports are ratios of exact sums (integer amounts,
counts, 0/1 flags). Rounding the floating-point quotient can land on the
wrong side of a tie (1.005 is stored as 1.00499...), so ratios are rounded
with decimal arithmetic instead: ``round(n / d, p)`` half away from zero is
``sign(n) * floor((2 * 10^p * |n| + d) / (2 * d)) / 10^p``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerators are carried with this many decimals; 0/1 flags, counts and
# integer amounts are exact, and fractional inputs keep six places.
_NUM_SCALE = 6


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative decimal(38,0) a and positive b, exactly.

    Decimal division keeps only six fractional digits, which can round a
    quotient just below an integer up to it; one correction step using the
    exact remainder fixes that.
    """
    q = F.floor(a / b)
    r = a - q * b
    return F.when(r < 0, q - 1).when(r >= b, q + 1).otherwise(q)


def half_up_div_decimal(numerator, denominator, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a decimal.

    NULL when either side is NULL or the denominator is 0. The numerator may
    carry up to six decimals; the denominator is an integer (a count, an
    integer sum, or a whole-number total of either sign).
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    unit = 10 ** _NUM_SCALE
    # The sign moves to the numerator so the division below always has a
    # positive divisor.
    d_sign = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1))
    n_int = (n.cast(f"decimal(38,{_NUM_SCALE})") * F.lit(unit) * d_sign).cast("decimal(38,0)")
    d_int = (F.abs(d.cast("decimal(38,0)")) * F.lit(unit)).cast("decimal(38,0)")
    two_scale = F.lit(2 * 10 ** places).cast("decimal(38,0)")
    q = _floor_div(
        (two_scale * F.abs(n_int) + d_int).cast("decimal(38,0)"),
        (F.lit(2).cast("decimal(38,0)") * d_int).cast("decimal(38,0)"),
    )
    signed = F.when(n_int < 0, -q).otherwise(q).cast("decimal(38,0)")
    value = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(value)


def half_up_div(numerator, denominator, places: int = 2) -> Column:
    """Like :func:`half_up_div_decimal`, returned as a double."""
    return half_up_div_decimal(numerator, denominator, places).cast("double")


def percent_of(part, whole) -> Column:
    """Unrounded ``100 * part / whole`` as a double; NULL when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(F.lit(100.0) * p.cast("double"), w.cast("double"))
