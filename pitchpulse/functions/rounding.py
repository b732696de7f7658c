"""Rounding that agrees with Python's ``round(x, d)`` on doubles.

Python rounds the exact binary value of ``x`` to ``d`` decimals, ties to even.
Spark's ``round``/``bround`` round a decimal image of ``x`` instead, so they
differ on values such as 2.675 (binary value 2.67499999...). Here the product
``x * 10**d`` is rounded with ``rint`` and, when that product lands exactly on a
half, the rounding error of the product (recovered with Dekker's exact
multiplication split) decides the direction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: splits a double into two halves of at most 26 significant bits.
_SPLITTER = 134217729.0


def py_round(x: Column | str, digits: int) -> Column:
    """Round a double column to ``digits`` decimals exactly as Python's ``round``.

    ``x`` is used several times; pass a plain column reference (materialise a
    computed input with ``withColumn`` first) so the expression stays cheap.
    """
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    k = F.lit(float(10**digits))
    p = x * k
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * k - p) + lo * k
    nearest = F.rint(p)
    on_half = F.abs(p - nearest) == F.lit(0.5)
    n = F.when(on_half & (err != F.lit(0.0)), p + F.signum(err) * F.lit(0.5)).otherwise(nearest)
    return n / k
