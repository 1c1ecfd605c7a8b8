"""Correcting a model's log odds for a day that it misjudges."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENALTY = 5.0


def corrected(log_odds: Column, a: float, b: float) -> Column:
    return 1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * log_odds)))


def log_loss(log_odds: Column, label: Column) -> Column:
    """log(1 + exp(x)) - y * x, which neither overflows nor takes the log of 0."""
    return F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds))) - label * log_odds


def fit_correction(rows: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-10) -> tuple[float, float]:
    """(a, b) for which log odds of a + b * s lose least over ``rows`` (s, label).

    The loss is the summed log loss plus ``penalty`` * (b - 1) ** 2, which has one
    minimum, found by Newton steps that are halved while they don't lower it. Where all labels are
    equal, or there are none, nothing can be learned: (0, 1).
    """
    s, y = F.col("s"), F.col("label")
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    a, b = 0.0, 1.0
    if low == high:
        return a, b

    def measured(a: float, b: float) -> tuple[float, ...]:
        p = corrected(s, a, b)
        q = p * (1 - p)
        sums = rows.agg(F.sum(log_loss(F.lit(a) + F.lit(b) * s, y)), F.sum(p - y), F.sum((p - y) * s), F.sum(q), F.sum(q * s), F.sum(q * s * s)).first()
        return sums[0] + penalty * (b - 1) ** 2, sums[1], sums[2] + 2 * penalty * (b - 1), sums[3], sums[4], sums[5] + 2 * penalty
    loss, *slopes = measured(a, b)
    for _ in range(100):
        in_a, in_b, aa, ab, bb = slopes
        area = aa * bb - ab * ab
        if area <= 0:
            break
        step_a, step_b = (bb * in_a - ab * in_b) / area, (aa * in_b - ab * in_a) / area
        if max(abs(step_a), abs(step_b)) < tolerance * (1 + math.hypot(a, b)):
            break
        share = 1.0
        found = measured(a - step_a, b - step_b)
        while not found[0] <= loss + 1e-12 * abs(loss) and share > 1e-6:  # true for NaN too
            share /= 2
            found = measured(a - share * step_a, b - share * step_b)
        a, b = a - share * step_a, b - share * step_b
        loss, *slopes = found
    return a, b
