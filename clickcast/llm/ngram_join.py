"""Groups of documents whose n-gram sets have a high Jaccard similarity, exactly.

N-grams are ordered by hash, and the order is cut into fragments. Two sets
that differ in fewer n-grams than there are fragments have one in common, so
equal fragments give the candidates. For a candidate pair the overlap is
counted fragment by fragment and summed.

Large groups of near copies are joined through their smallest sets instead of
in pairs; see ``grouping``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.grouping import SKETCH_WORDS, linked_groups, named_in, shared_lists
from clickcast.session import ensure_checkpoint_dir

U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)
PARTIAL = 16  # fragments in which a pair's overlap is counted
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x5851F42D4C957F2D
    up, down = np.full(size, base, dtype=np.uint64), np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of ``words`` words.

    A-Z are lower-cased and words are what space, tab and line characters
    separate. With fewer words the whole sequence is one n-gram; without any
    the set is empty.
    """
    raw = np.frombuffer(b" " + (text or "").encode().lower() + b" ", dtype=np.uint8)
    space = IS_SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(1 << (len(raw) - 1).bit_length())
    sums = np.cumsum(BYTE_VALUES[raw] * up[:len(raw)])
    word = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    n = min(words, len(word))
    total = np.full(len(word) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total * STEP + word[i:len(word) - n + 1 + i])
    return np.unique(total)


@cache
def bands(percent: int) -> list[tuple[int, int, int, int]]:
    """Ranges of set sizes (first, last) for pairs whose smaller set is in one, with fragments and spare.

    Such a pair differs in fewer fragments than there are, by more than ``spare``.
    """
    out, first = [], 1
    while first < 1 << 40:
        last = max(first, first * 3 // 2)
        apart = (last + last * 100 // percent) * (100 - percent) // (100 + percent)
        spare = apart // 10 + 1
        out.append((first, last, apart + 1 + spare, spare))
        first = last + 1
    return out


def fragment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's fragments: similar sets share at least one.

    A fragment that is empty in both sets says nothing. Where a set has more
    of those than are spare, its first n-grams serve as keys too: if both sets
    have too many, they share one of these.
    """
    n, keys, sparse = len(grams), [], False
    least = -(-n * percent // 100)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(grams ^ STEP))])
    for number, (first, last, parts, spare) in enumerate(bands(percent)):
        if first > n:
            break
        if last < least:
            continue
        at = np.searchsorted(((grams >> U64(32)) * U64(parts)) >> U64(32), np.arange(parts + 1))
        place = mix(np.arange(parts, dtype=np.uint64) + U64(number << 40))
        full = at[1:] > at[:-1]
        keys.append(mix(sums[at[1:]] - sums[at[:-1]] + place)[full])
        sparse |= parts - np.count_nonzero(full) > spare
    if sparse:
        keys.append(mix(grams[:n - least + 1]))
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """The set's sketch as ``grouping`` compares it: each n-gram flips one bit."""
    bits = np.bincount((grams >> U64(32)) % U64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common n-grams of two sorted sets: partial counts over the fragments, summed."""
    cuts = (np.arange(1, PARTIAL, dtype=np.uint64) * U64((1 << 64) // PARTIAL))
    return sum(len(np.intersect1d(x, y, assume_unique=True))
               for x, y in zip(np.split(a, np.searchsorted(a, cuts)), np.split(b, np.searchsorted(b, cuts))))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles and component_id.

    Two documents link when their n-gram sets' Jaccard similarity is at least
    ``percent`` / 100; component_id is the smallest id reachable by links.
    Texts that are null or have no words link with nothing. Rows that repeat
    an id are treated alike if their texts are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n": [len(s) for s in sets],
                                "x": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                                "y": [int(mix(s * STEP).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                                "sketch": [parity_sketch(s) for s in sets]})
    sets = texts.mapInPandas(digests, "id long, n long, x long, y long, sketch array<long>").checkpoint()
    equal = sets.filter("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("same"))
    same = sets.join(equal, ["n", "x", "y"]).select("id", "n", "same").checkpoint()  # the first document with an equal set

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                grams = [ngram_set(t, words) for t in part["text"]]
                found = [fragment_keys(g, percent).view(np.int64) for g in grams]
                sizes = [len(f) for f in found]
                yield pd.DataFrame({"key": np.concatenate(found), "id": part["id"].to_numpy().repeat(sizes),
                                    "n": np.array([len(g) for g in grams]).repeat(sizes)})
    first = same.select("id", "same")
    members = texts.mapInPandas(keys, "key long, id long, n long")
    rows = (shared_lists(members, ["key"]).join(first.filter("id = same").select("id").distinct(), "id")
            .select("key", "id", "n").distinct().checkpoint())
    sketches = sets.select("id", "sketch").dropDuplicates(["id"])
    found = linked_groups(rows, sketches, lambda pairs: compare(pairs, texts, words), percent)
    return (sets.select("id", "n").join(first.distinct(), "id", "left")
            .join(found.withColumnRenamed("node", "same"), "same", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "same", "id").alias("component_id")))


def compare(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``pairs`` with the sizes of both sets, how much they have in common and what the leader lacks."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            rows = []
            for group, doc, leader, text, other in batch.itertuples(index=False, name=None):
                a = ngram_set(text, words)
                b = known[leader] if leader in known else known.setdefault(leader, ngram_set(other, words))
                more = np.setdiff1d(a, b, assume_unique=True).view(np.int64)
                rows.append((group, doc, leader, len(a), len(b), overlap(a, b), more))
            yield pd.DataFrame(rows, columns=["group", "id", "leader", "n", "leader_n", "common", "more"])
    texts = named_in(pairs, texts).dropDuplicates(["id"]).checkpoint()  # only texts in a pair move
    return (pairs.join(texts, "id")
            .join(texts.select(F.col("id").alias("leader"), F.col("text").alias("other")), "leader")
            .select("group", "id", "leader", "text", "other")
            .mapInPandas(counted, "group long, id long, leader long, n long, leader_n long, common long, more array<long>"))
