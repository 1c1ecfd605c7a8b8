import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.llm import radix_sort, resampling


def plain_resample(docs, target, runs, percent=10, min_words=20):
    """The same draw in plain Python."""
    def buckets(text):
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                            for n in range(1, runs + 1) for i in range(len(words) - n + 1)]
    found = {i: buckets(text) for i, text in docs}
    s, t = Counter(b for _, all_ in found.values() for b in all_), Counter(b for text in target for b in buckets(text)[1])

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = {}
    for i, (_, all_) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, all_))
        out[i] = [len(all_), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in out if found[i][0] >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[:percent * len(order) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("runs", [1, 2, 3])
def test_draw_matches_plain_python(spark, runs):
    words = "River stone Über 42 house; the-cat ÉTÉ runs _ over x".split()
    docs = [(i, " ".join(words[(i * j + j * j) % len(words)] for j in range(i % 60))) for i in range(-20, 300)]
    docs += [(1000, None), (1001, ""), (1002, "? !"), (1003, "word " * 50_000)]
    target = ["the cat runs over the house", None, "42 été"]
    got = resampling.resample(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string"),
                              spark.createDataFrame([(t,) for t in target], "text string"), runs=runs)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == plain_resample(docs, target, runs)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(1, text)] * 20 + [(None, text)], "doc_id long, text string")
    got = resampling.resample(docs, none).collect()
    assert len(got) == 21 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]


def test_rank_orders_by_all_keys(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK_BITS", 5)  # several blocks in a partition
    keys = [(i * 7919 % 101 - 50, (-1) ** i * (i * 104_729 % 70_001) * 10 ** 14) for i in range(3000)]
    rows = spark.createDataFrame(keys, "a int, b long").withColumn("text", F.lit("x"))
    got = radix_sort.with_rank(rows, ["a", "b"]).orderBy("rank").collect()
    assert [(r.a, r.b) for r in got] == sorted(keys) and [r["rank"] for r in got] == list(range(1, 3001))


def test_rank_of_equal_rows(spark):
    rows = spark.createDataFrame([(5,)] * 40, "a int").repartition(7)
    assert sorted(r["rank"] for r in radix_sort.with_rank(rows, ["a"]).collect()) == list(range(1, 41))
