"""Column expressions shared by the operators that stay within Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row.

    Higher-order functions evaluate the columns their lambdas mention again for every
    element. Bound to a lambda's own variable, an array is built only once.
    """
    return F.transform(F.array(value), body)[0]


def windows(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words in an array; none if it is shorter."""

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))

    return let(words, lambda w: F.when(F.size(w) >= size, hashed(w)).otherwise(F.array().cast("array<bigint>")))
