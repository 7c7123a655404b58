"""Exact money and percentage arithmetic on integer minor units.

Money is rounded half away from zero; percentages and mean gaps are rounded
half to even. Both are computed from an exact integer quotient and remainder,
so that ties are decided exactly rather than on a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def minor_to_major(c: Column) -> Column:
    """Minor units to major units as a double (display only)."""
    return c.cast("double") / F.lit(100.0)


def _idiv(a: Column, b: Column) -> Column:
    """Floor of a / b for a >= 0 and b > 0, exact, as decimal(38,0)."""
    return ((a - F.pmod(a, b)) / b).cast(_DEC)


def div_half_up(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number (bigint); den > 0."""
    n = num.cast(_DEC)
    d = den.cast(_DEC)
    mag = _idiv(F.abs(n) * 2 + d, d * 2)
    return (mag * F.signum(n).cast(_DEC)).cast("bigint")


def ratio_half_even(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half to even at ``scale`` decimals, as a double.

    Null when den is 0 or null.
    """
    factor = 10**scale
    n = num.cast(_DEC) * F.lit(factor).cast(_DEC)
    d = den.cast(_DEC)
    an = F.abs(n)
    ad = F.abs(d)
    q = _idiv(an, ad)
    r = F.pmod(an, ad)
    up = (r * 2 > ad) | ((r * 2 == ad) & (F.pmod(q, F.lit(2)) == 1))
    mag = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, mag.cast("double") * sign / F.lit(float(factor)))


def pct_half_even(num: Column, den: Column) -> Column:
    """100 * num / den rounded half to even at 2 decimals; null when den is 0."""
    return ratio_half_even(num.cast(_DEC) * F.lit(100).cast(_DEC), den, 2)


def round_half_even_whole(num: Column, den: Column) -> Column:
    """num / den rounded half to even to a whole number (bigint); den > 0."""
    an = F.abs(num.cast(_DEC))
    d = den.cast(_DEC)
    q = _idiv(an, d)
    r = F.pmod(an, d)
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    mag = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return (mag * F.signum(num).cast(_DEC)).cast("bigint")
