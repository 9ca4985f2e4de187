"""Exact decimal arithmetic for money and ratios.

Spark divides decimals at a reduced scale, so rounding its quotient again can
round twice.  These helpers divide unscaled integers and round half away from
zero exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c: str | Column, scale: int) -> Column:
    """The value times 10**scale as a long; exact for values of at most that scale."""
    return (_col(c) * F.lit(10**scale)).cast("long")


def half_up_quotient(a: Column, b: Column) -> Column:
    """round(a / b) half away from zero for long columns; null when b is 0 or null."""
    num = F.lit(2) * F.abs(a) + F.abs(b)
    den = F.lit(2) * F.abs(b)
    mag = F.call_function("div", num.cast("long"), den.cast("long"))
    signed = F.when(F.signum(a) * F.signum(b) < 0, -mag).otherwise(mag)
    return F.when(b.isNull() | (b == 0), F.lit(None).cast("long")).otherwise(signed.cast("long"))


def from_unscaled(q: Column, scale: int, precision: int) -> Column:
    """An unscaled long back to decimal(precision, scale)."""
    if scale == 0:
        return q.cast(T.DecimalType(precision, 0))
    step = F.lit(f"0.{'0' * (scale - 1)}1").cast(T.DecimalType(scale, scale))
    return (q.cast(T.DecimalType(20, 0)) * step).cast(T.DecimalType(precision, scale))


def ratio_half_up(
    num: str | Column,
    den: str | Column,
    out_scale: int,
    precision: int,
    num_scale: int = 2,
    den_scale: int = 0,
    times: int = 1,
) -> Column:
    """round(times * num / den, out_scale), half away from zero, as decimal(precision, out_scale).

    ``num_scale`` and ``den_scale`` are the scales of the inputs (0 for counts).
    A zero or null divisor gives null.
    """
    a = unscaled(num, num_scale)
    b = unscaled(den, den_scale)
    e = out_scale + den_scale - num_scale
    if times != 1:
        a = a * F.lit(times)
    if e >= 0:
        a = a * F.lit(10**e)
    else:
        b = b * F.lit(10 ** (-e))
    return from_unscaled(half_up_quotient(a, b), out_scale, precision)
