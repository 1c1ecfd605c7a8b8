"""A quality classifier learned from trusted good documents and unlabelled text.

Rejected documents are too varied to collect, so none are needed: the model
minimises the non-negative unbiased risk of positive-unlabelled learning. The
unlabelled text stands in for the bad class once the share of good documents
in it, the class prior, is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE = 20_000
PART = 40  # lines

BYTE_CLASSES = np.zeros((256, 7), dtype=np.float64)
for column, members in enumerate([range(65, 91), range(97, 123), range(48, 58), b" \t\r\n", b".,;:'\"()-?", range(128, 256)]):
    BYTE_CLASSES[list(members), column] = 1
BYTE_CLASSES[:, 6] = 1 - BYTE_CLASSES.sum(axis=1)  # symbols that running text seldom has


def part_features(text: str) -> list[float]:
    """Shares of character classes and of repetition in one part of a document."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    shares = np.bincount(raw, minlength=256) @ BYTE_CLASSES / max(1, len(raw))
    words = text.split()
    n = max(1, len(words))
    return [*shares, sum(map(eq, words, words[1:])) / n, len(set(words)) / n, len(text) / n / 10]


def features(text: str | None) -> np.ndarray:
    """What the model sees of a text: its whole, its worst parts, and its length.

    The text is read in parts of ``PART`` lines; means and extremes over the
    parts show a spoilt passage in a long document. Null counts as empty.
    """
    lines = (text or "").split("\n")
    parts = np.array([part_features("\n".join(lines[i:i + PART])) for i in range(0, len(lines), PART)])
    return np.concatenate([parts.mean(axis=0), parts.max(axis=0), [np.log1p(len(text or "")) / 10]])


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def margin(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(((x - self.centre) / self.scale).clip(-8, 8) @ a + b) @ c + d

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x).clip(-30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 1500,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 1) -> QualityModel:
    """Minimise prior * R(positive as good) + max(0, R(unlabelled as bad) - prior * R(positive as bad)).

    R is the mean logistic loss, so scores estimate probabilities. Where the
    second term turns negative, the step goes against it, as a model that
    only memorises the positives would drive it there.
    """
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    start = (rng.normal(size=(both.shape[1], hidden)) / both.shape[1] ** 0.5, np.zeros(hidden),
             rng.normal(size=hidden) / hidden ** 0.5, np.zeros(1))
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, start)
    good, mixed = (((x - model.centre) / model.scale).clip(-8, 8) for x in (positive, unlabelled))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in start]
    for step in range(1, steps + 1):
        p = good[rng.integers(len(good), size=2048)]
        u = mixed[rng.integers(len(mixed), size=2048)]
        x = np.concatenate([p, u])
        a, b, c, d = model.weights
        h = np.tanh(x @ a + b)
        f = h @ c + d
        chance = 1 / (1 + np.exp(-f.clip(-30, 30)))
        as_bad = np.logaddexp(0, f)
        slope = np.empty(len(x))
        slope[len(p):] = chance[len(p):] / len(u)
        slope[:len(p)] = -prior * chance[:len(p)] / len(p)
        if as_bad[len(p):].mean() < prior * as_bad[:len(p)].mean():
            slope = -slope
        else:
            slope[:len(p)] += prior * (chance[:len(p)] - 1) / len(p)
        inner = np.outer(slope, c) * (1 - h ** 2)
        for w, g, (m, v) in zip(model.weights, (x.T @ inner, inner.sum(axis=0), h.T @ slope, slope.sum(keepdims=True)),
                                moments, strict=True):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * min(1, 2 - 2 * step / steps) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return pd.Series([features(t) for t in texts], dtype=object)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample: int = SAMPLE) -> QualityModel | None:
    """Fit a model on at most ``sample`` trusted good rows and as many unlabelled ones.

    ``labels`` names trusted rows (1 good, 0 bad); their mean label estimates
    the class prior and only good ones are learned from. Both samples are the
    rows with the smallest id hashes, so they don't depend on partitioning.
    None if there are no good labels.
    """
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_good"))
    prior = known.agg(F.avg("_good")).first()[0]
    if not prior:
        return None
    order = F.xxhash64(F.col(id_col))
    trusted = known.filter("_good = 1").orderBy(order, id_col).limit(sample).select(id_col)

    def vectors(rows: DataFrame) -> np.ndarray:
        found = rows.select(id_col, text_features(text_col)).collect()
        return np.array([r[1] for r in sorted(found)])  # the same order, so the same model, in every run
    ids = docs.select(id_col).orderBy(order, id_col).limit(sample)
    texts = docs.select(id_col, text_col)
    positive, unlabelled = (vectors(texts.join(F.broadcast(chosen), id_col, "left_semi")) for chosen in (trusted, ids))  # ``sample`` ids at most
    return fit(positive, unlabelled, min(float(prior), 0.99)) if len(positive) else None


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability that ``text`` is good, from 0 to 1; 0.5 for every text without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([features(t) for t in texts])) if len(texts) else [], dtype="float64")
    return score(text)
