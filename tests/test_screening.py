"""Single features against a count of all pairs, and the correction for a day against its optimality condition."""

import math
import random

import pytest

from clickcast.operators.calibration import fit_correction


def share_of_pairs(rows):
    yes, no = ([v for v, bought in rows if bought == label] for label in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) if yes and no else None


def test_correction_is_at_the_minimum(spark):
    rng = random.Random(7)
    made = [(s, float(rng.random() < 1 / (1 + math.exp(-(1.5 + 0.4 * s))))) for s in (rng.gauss(-3, 2) for _ in range(3000))]
    rows = spark.createDataFrame(made, "s double, label double")
    a, b = fit_correction(rows)
    miss = [(1 / (1 + math.exp(-(a + b * s))) - y, s) for s, y in made]
    assert abs(sum(m for m, _ in miss)) < 1e-5 and abs(sum(m * s for m, s in miss) + 10 * (b - 1)) < 1e-5
    assert fit_correction(rows.filter("label = 1")) == fit_correction(rows.filter("false")) == (0.0, 1.0)
