"""Rounding and safe arithmetic.

Published figures round to two decimals with ties to even, the way a scaled ``rint``
does: ``rint(x * 100) / 100``. Spark's ``round`` sends ties away from zero and
``bround`` rounds the decimal expansion, and both disagree with that on values such as
0.125 or 18.445, so neither is used for these figures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str) -> Column:
    """Round to a whole number, ties to even, as a double (``-0.0`` becomes ``0.0``)."""
    return F.rint(_col(c).cast("double")) + F.lit(0.0)


def round_even_long(c: Column | str) -> Column:
    """Round to a whole number, ties to even, as a bigint."""
    return F.rint(_col(c).cast("double")).cast("long")


def r2(c: Column | str) -> Column:
    """Round to two decimals, ties to even, on the scaled value."""
    return F.rint(_col(c).cast("double") * 100.0) / 100.0 + F.lit(0.0)


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """A ratio of non-negative whole numbers to two decimals, half away from zero.

    Rounds once, in whole numbers; null when the denominator is null or zero.
    """
    twice = F.lit(2) * denominator
    hundredths = F.call_function("div", F.lit(200) * numerator + denominator, F.when(twice != 0, twice))
    return (hundredths.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(18,2)")


def percent_change(change: Column | str, base: Column | str) -> Column:
    """``r2(change / base * 100)``; null when the base is null or zero."""
    b = _col(base).cast("double")
    return r2(F.when(b != 0, _col(change).cast("double") / b * 100.0))


def clip(c: Column | str, low: float, high: float) -> Column:
    """Limit a value to ``[low, high]``; null stays null."""
    x = _col(c)
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(low)), F.lit(high)))
