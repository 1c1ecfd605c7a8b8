"""The digamma and trigamma functions as Spark column expressions.

For x > 0 the recurrence psi(x) = psi(x + 6) - sum_{j<6} 1 / (x + j) moves
the argument to where the asymptotic series

    psi(y) ~ ln y - 1/(2y) - 1/(12y^2) + 1/(120y^4) - 1/(252y^6) + 1/(240y^8) - 1/(132y^10)

is accurate to well below 1e-12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHIFT = 6


def digamma_col(x: Column) -> Column:
    shift = None
    for j in range(SHIFT):
        term = F.lit(1.0) / (x + F.lit(float(j)))
        shift = term if shift is None else shift + term
    y = x + F.lit(float(SHIFT))
    inv2 = F.lit(1.0) / (y * y)
    tail = F.lit(1.0 / 240) - inv2 / F.lit(132.0)
    tail = F.lit(1.0 / 252) - inv2 * tail
    tail = F.lit(1.0 / 120) - inv2 * tail
    tail = F.lit(1.0 / 12) - inv2 * tail
    return F.log(y) - F.lit(0.5) / y - inv2 * tail - shift


def trigamma_col(x: Column) -> Column:
    shift = None
    for j in range(SHIFT):
        xj = x + F.lit(float(j))
        term = F.lit(1.0) / (xj * xj)
        shift = term if shift is None else shift + term
    y = x + F.lit(float(SHIFT))
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    tail = F.lit(1.0 / 42) - inv2 / F.lit(30.0)
    tail = F.lit(1.0 / 30) - inv2 * tail
    tail = F.lit(1.0 / 6) - inv2 * tail
    return inv + F.lit(0.5) * inv2 + inv * inv2 * tail + shift
