"""Draw documents that look like a target text collection.

Every run of words counts in one of a fixed number of buckets. A bucket's gain
says how much more frequent it is in the target than in the corpus; the sum of
a document's gains is its weight. Gumbel noise from a hash of the id turns
taking the highest scores into a draw without replacement by weight, and a
distributed radix sort ranks them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.radix_sort import with_rank
from clickcast.session import ensure_checkpoint_dir

BUCKETS = 10_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def feature_hashes(text: str | None, runs: int) -> Iterator[int]:
    """CRC-32 of every run of 1 to ``runs`` consecutive words joined by one space, repeats included.

    Words are unbroken runs of ASCII letters and digits and of all characters
    beyond ASCII; only A-Z are lower-cased.
    """
    started: list[int] = []  # hashes of the runs that end at the last word, the longest first
    for word in WORD.finditer((text or "").encode().lower()):
        started = [crc32(word[0], crc32(b" ", h)) for h in started[-runs + 1:]] if runs > 1 else []
        started.append(crc32(word[0]))
        yield from started


def bucket_counts(text: str | None, runs: int) -> np.ndarray:
    """The buckets of a text's features, one entry for each."""
    return np.fromiter(feature_hashes(text, runs), dtype=np.int64) % BUCKETS


def bucket_totals(texts: DataFrame, text_col: str, runs: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(bucket_counts(text.as_py(), runs), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in texts.select(text_col).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weights(text: Column, gains: np.ndarray, runs: int) -> Column:
    """Struct of n_features, n_words and weight, the sum of the gains."""
    @F.pandas_udf("n_features long, n_words long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [bucket_counts(t, runs) for t in texts]
            words = [len(f) if runs == 1 else sum(1 for _ in WORD.finditer((t or "").encode().lower())) for t, f in zip(texts, found)]
            yield pd.DataFrame({"n_features": [len(f) for f in found], "n_words": words, "weight": [int(gains[f].sum()) for f in found]},
                               dtype="int64")
    return weigh(text)


def gumbel_noise(id_col: str, seed: int) -> Column:
    """1,000 times a Gumbel variable that depends on the seed and the id only."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10).cast("double")
    return -1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, runs: int = 1, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, n_features, weight, score and rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    those with the highest scores, ties by smaller id; rank numbers them from
    1 and is null for the rest. Null and empty texts have no features and the
    weight 0. Rows with a null id get no score and are never drawn. A row that
    repeats an id counts as a document of its own. An empty target favours
    what is rare in the corpus.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_totals(docs, text_col, runs), bucket_totals(target, target_text_col, runs))
    scored = (docs.select(F.col(id_col).alias("id"), weights(F.col(text_col), gains, runs).alias("w")).select("id", "w.*")
              .withColumn("score", F.col("weight") + F.floor(gumbel_noise("id", seed))).checkpoint())
    eligible = F.col("id").isNotNull() & (F.col("n_words") >= min_words)
    ranked = with_rank(scored.filter(eligible).withColumn("fall", -F.col("score")), ["fall", "id"])
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = scored.filter(~eligible).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.withColumn("rank", rank).select(*columns).union(rest.select(*columns))
