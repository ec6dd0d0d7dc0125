"""Exact decimal ratios and null-safe comparisons."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unscaled(c: Column, scale: int) -> Column:
    return (c.cast("decimal(38,%d)" % scale) * F.lit(10 ** scale)).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, places: int, *, num_scale: int = 0,
                  den_scale: int = 0, factor: int = 1, precision: int = 20) -> Column:
    """``round(factor * num / den, places)`` rounded half up exactly; NULL when den is 0.

    The quotient is taken on unscaled integers, so no intermediate rounding of the
    division can move a value across a half-way point.
    """
    n = _unscaled(num, num_scale) * F.lit(factor)
    d = _unscaled(den, den_scale)
    shift = den_scale - num_scale + places
    if shift >= 0:
        n = n * F.lit(10 ** shift)
    else:
        d = d * F.lit(10 ** (-shift))
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    d_abs = F.abs(d)
    sign = (F.signum(n) * F.signum(d)).cast("decimal(1,0)")
    # Integral division on exact decimals: (x - x mod y) / y is an exact integer.
    x = F.abs(n) * F.lit(2) + d_abs
    y = d_abs * F.lit(2)
    q = ((x - x % y) / y).cast("decimal(38,0)") * sign
    scaled = q * F.lit(Decimal(1).scaleb(-places)) if places > 0 else q
    return F.when(d != F.lit(0), scaled.cast(f"decimal({precision},{places})"))


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating two NULLs as equal."""
    return ~a.eqNullSafe(b)
