import numpy as np
import pytest

from clickcast.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"  # an extra column with a clashing name


def whitened(spark, vectors, **options):
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)
    return {r.vec_id: r for r in whitening.whiten(rows, **options).collect()}


def brute_force(vectors):
    """Distinct steps, their covariance, and every row's centred steps."""
    steps = np.array([[int(np.floor(64 * float(np.float32(c)))) for c in v] for v in vectors])
    fit = np.unique(steps, axis=0)
    return fit, np.cov(fit.T, bias=True), steps - fit.mean(axis=0)


def test_components_match_a_plain_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    vectors += vectors[:40] * 3  # repeated vectors count once
    fit, cov, centred = brute_force(vectors)
    values, directions = np.linalg.eigh(cov)
    found = whitened(spark, vectors, components=4)
    assert len(found) == len(vectors)
    for component in range(4):
        expected = centred @ directions[:, -1 - component] / np.sqrt(values[-1 - component])
        got = np.array([found[i].whitened[component] for i in range(len(vectors))])
        assert np.allclose(got, expected, atol=1e-9) or np.allclose(got, -expected, atol=1e-9)
        assert found[0].explained[component] == pytest.approx(values[-1 - component] / values.sum())
    n, sums = len(fit), fit.sum(axis=0)
    steps = (centred + fit.mean(axis=0)).round().astype(int)
    assert all(int(found[i].deviation) == sum(int(n * a - b) ** 2 for a, b in zip(steps[i], sums)) for i in found)
    assert {r.n for r in found.values()} == {n} and found[0].identity_error < 1e-9


def test_unusable_rows_are_left_out(spark):
    good = [[0.0, 1.0], [1.0, 0.5], [0.3, 0.2]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0, 3.0]]
    found = whitened(spark, good + odd)
    assert set(found) == {0, 1, 2} and found[0].n == 3 and len(found[0].whitened) == 2


def test_directions_without_variance_are_no_components(spark):
    assert len(whitened(spark, [[0.5, float(i), 2.0 * i] for i in range(9)])[0].whitened) == 1
    same = whitened(spark, [[0.5, 1.0]] * 3)
    assert len(same) == 3 and same[0].whitened == [] and same[0].n == 1
    assert whitened(spark, []) == {}


def test_large_entries_stay_exact(spark):
    found = whitened(spark, [[2.0 ** 40, 0.0], [0.0, 1.0], [-(2.0 ** 40), 3.0]])
    assert int(found[0].deviation) == (3 * 2 ** 46) ** 2 + 256 ** 2
