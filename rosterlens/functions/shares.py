"""Percent shares with exact half-to-even rounding.

Reports use several orders of operations for a share, and each order gives
different bits in double precision, so each is its own function. Rounding is
half to even on the scaled double (``rint(x * 10**d) / 10**d``), which is not
what Spark's ``round`` (half up) or ``bround`` (on the decimal value) do.
A null or zero divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(n: Column, t: Column) -> Column:
    return F.when(t != 0, n.cast("double") / t.cast("double"))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, on the scaled value."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def scaled_pct(n: Column, t: Column, digits: int = 1) -> Column:
    """``round(100 * n / t, digits)``: scale the count first, then divide."""
    return round_half_even(F.when(t != 0, (F.lit(100) * n).cast("double") / t.cast("double")), digits)


def pct_of_rounded_ratio(n: Column, t: Column, digits: int = 2) -> Column:
    """``round(n / t, digits) * 100``: round the ratio, then scale to percent."""
    return round_half_even(_div(n, t), digits) * F.lit(100)


def pct_rounded(n: Column, t: Column, digits: int = 2) -> Column:
    """``round(n / t * 100, digits)``: divide, scale, then round."""
    return round_half_even(_div(n, t) * F.lit(100), digits)


def ratio_pct(n: Column, t: Column) -> Column:
    """``n / t * 100`` unrounded."""
    return _div(n, t) * F.lit(100)


def pct_scaled_first(n: Column, t: Column) -> Column:
    """``100 * n / t`` unrounded."""
    return F.when(t != 0, (F.lit(100) * n).cast("double") / t.cast("double"))
