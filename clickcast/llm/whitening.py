"""Whitened principal components of embeddings, from exactly summed squares.

Entries are rounded down to whole steps, so that every sum is an exact
integer. For each dimension, and for the sum of each two dimensions, the
squares of the centred values are added up; the covariance of two dimensions
is half of what the variance of their sum has beyond their own variances. Only
these sums, as many as the dimensions have pairs, reach the driver, where the
eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.session import stored_for_now


@dataclass(frozen=True)
class Whitening:
    """The fitted map: whole part and rest of each dimension's mean, and one column per component."""

    n: int
    whole: np.ndarray
    rest: np.ndarray  # of the dimension's sum, from 0 to n - 1
    scaled: np.ndarray  # unit eigenvectors over the root of their eigenvalues
    explained: list[float]
    identity_error: float = 0.0

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.whole - self.rest / max(1, self.n)) @ self.scaled

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """Sum of (n * value - sum of all values) ** 2 over the dimensions, exactly."""
        apart = steps - self.whole
        most = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        apart = apart.astype(whole_number_type(apart.shape[1] * most ** 2)) * self.n - self.rest
        return (apart * apart).sum(axis=1)


def whole_number_type(largest: int) -> type:
    """64-bit integers where they hold ``largest``, else Python's own."""
    return np.int64 if largest < 1 << 63 else object


def in_steps(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``vectors`` with x, every entry times ``scale`` rounded down, without rows that lack a finite entry."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.filter(finite & (F.size(v) > 0)).withColumn("x", F.transform(v, lambda c: F.floor(c.cast("double") * scale)))


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, size: int, values: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The ``size`` exact sums that ``values`` gives for blocks of x, over all rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=object)
        for batch in batches:
            if len(batch):
                total += values(matrix(batch.column("x")))
        yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(total.tolist(), pa.decimal128(38, 0))], ["at", "part"])
    parts = rows.select("x").mapInArrow(partial, "at int, part decimal(38,0)").groupBy("at").agg(F.sum("part").alias("total"))
    found = dict(parts.collect())
    return [int(found.get(i, 0)) for i in range(size)]


def squares(apart: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of the sum of every two dimensions (0 and 1, 0 and 2, ...)."""
    apart = apart.astype(whole_number_type(4 * int(np.abs(apart).max()) ** 2 * len(apart)))
    own = (apart * apart).sum(axis=0)
    pairs = [np.square(apart[:, i + 1:] + apart[:, i:i + 1]).sum(axis=0) for i in range(apart.shape[1] - 1)]
    return np.concatenate([own, *pairs]).astype(object)


def covariance(sums_of_squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """Covariances from what ``squares`` adds up for values whose sums are ``rest``."""
    size = len(rest)
    own = [n * q - r * r for q, r in zip(sums_of_squares, rest)]
    out, pair = np.diag([v / n ** 2 for v in own]), iter(sums_of_squares[size:])
    for i in range(size):
        for j in range(i + 1, size):
            both = n * next(pair) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n ** 2)
    return out


def fit(steps: DataFrame, components: int) -> Whitening:
    """Learn the map from the distinct vectors x of ``steps``, which must be of one length.

    Directions without variance, beyond rounding, are no components.
    """
    with stored_for_now(steps.select("x").distinct(), "whitening") as vectors:
        n, size = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
        if not n:
            return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), [])
        sums = summed(vectors, size, lambda x: x.astype(object).sum(axis=0))
        whole, rest = np.array([s // n for s in sums]), [s % n for s in sums]
        cov = covariance(summed(vectors, size * (size + 1) // 2, lambda x: squares(x - whole)), rest, n)
        values, directions = np.linalg.eigh(cov)
        top = [k for k in reversed(range(size)) if values[k] > size * np.finfo(float).eps * values[-1]][:components]
        found = Whitening(n, whole, np.array(rest), directions[:, top] / np.sqrt(values[top]),
                          [float(values[k] / np.trace(cov)) for k in top])
        return Whitening(**{**vars(found), "identity_error": identity_error(vectors, found)})


def identity_error(vectors: DataFrame, found: Whitening) -> float:
    """How far the covariance of the whitened vectors, measured on them, is from the identity."""
    size = len(found.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if len(batch):
                white = found.apply(matrix(batch.column("x")))
                total += np.vstack([white.sum(axis=0), white.T @ white])
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "part"])
    if not size:
        return 0.0
    parts = vectors.mapInArrow(products, "at int, part double").groupBy("at").agg(F.sum("part")).orderBy("at").collect()
    mean, *rest = np.array([p[1] for p in parts]).reshape(size + 1, size) / found.n
    return float(np.abs(np.array(rest) - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Per usable row its id, n, deviation, whitened, explained and identity_error.

    Entries count in steps of 1 / ``scale``. The map is learned from each
    distinct vector once, n in all. whitened and explained are arrays with one
    value per component, by falling variance: the row's place on it in
    standard deviations, and its share of the whole variance. deviation is the
    exact sum of (n * x - sum of x) ** 2 over the dimensions.

    Rows whose vector is null, empty, or has an entry that is null or not
    finite are left out, and so are those of another length than most have
    (of equally frequent lengths the longer one counts). With fewer than two
    distinct vectors there are no components and the arrays are empty.
    """
    steps = in_steps(vectors, vector_col, scale).select(F.col(id_col).alias("id"), "x")
    length = steps.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    steps = steps.filter(F.size("x") == (length[0] if length else 0))
    found = fit(steps, components)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("x"))
                yield pa.record_batch([batch.column("id"), pa.array(found.deviations(x).tolist(), pa.decimal128(38, 0)),
                                       pa.array(list(found.apply(x)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])
    kind = steps.schema["id"].dataType.simpleString()
    return steps.mapInArrow(applied, f"id {kind}, deviation decimal(38,0), whitened array<double>").select(
        F.col("id").alias(id_col), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(found.explained).cast("array<double>").alias("explained"), F.lit(found.identity_error).alias("identity_error"))
