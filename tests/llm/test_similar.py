"""Similarity joins against comparing every pair."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import components, grouping, ngram_join
from clickcast.session import ensure_checkpoint_dir


def made_up_copies(seed=4):
    """Invented texts: groups of copies with few to many changed words, and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two", "É a b c", "é a b c", "a a a a a a", "x " * 300]
    for size in (4, 12, 30, 90, 250):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + size // 25)):
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
                if rng.random() < 0.4:
                    copy = copy[rng.randrange(3):] + rng.choices(vocabulary, k=rng.randrange(3))
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(3 * i + 1, t, i) for i, t in enumerate(texts)]


def brute_force(rows, words, percent):
    sets = {}
    for doc, text, _ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[doc] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    component = {d: d for d in sets}

    def top(d):
        while component[d] != d:
            d = component[d]
        return d
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                component[y] = x
    return {d: (len(sets[d]), top(d)) for d in sets}


@pytest.mark.parametrize(("words", "percent", "seed", "short", "few"),
                         [(3, 90, 4, 12, 0), (5, 80, 5, 2, 1 << 19), (3, 80, 6, 2, 100), (3, 90, 7, 2, 1 << 19)])
def test_groups_equal_brute_force(spark, monkeypatch, words, percent, seed, short, few):
    monkeypatch.setattr(grouping, "SHORT", short)  # more lists go through a leader
    monkeypatch.setattr(grouping, "FEW_PAIRS", few)
    rows = made_up_copies(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    out = ngram_join.similar_groups(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(rows, words, percent)
    assert len(out) == len(rows)


def sketches(spark, sets):
    known = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, a array<long>")
    return known.select("id", grouping.sketch(F.transform("a", lambda x: F.xxhash64(x))).alias("sketch"))


def compared_sets(spark, sets, pairs_seen):
    """A ``compare`` for ``linked_groups`` over plain sets that also notes how many pairs it gets."""
    known = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, a array<long>")

    def compare(pairs):
        pairs_seen.append(pairs.count())
        return pairs.join(known, "id").join(known.selectExpr("id AS leader", "a AS b"), "leader").selectExpr(
            "group", "id", "leader", "CAST(size(a) AS long) AS n", "CAST(size(b) AS long) AS leader_n",
            "size(array_intersect(a, b)) AS common", "array_except(a, b) AS more")
    return compare


def test_sets_with_little_of_a_large_leader_are_not_paired(spark):
    sets = {0: set(range(200))} | {i: {0, 1} | {1000 * i + k for k in range(8)} for i in range(1, 101)}
    sets[101] = sets[7] | {5}
    rows = [(key, i, len(s)) for i, s in sets.items() for key in s if sum(key in x for x in sets.values()) > 1]
    seen = []
    ensure_checkpoint_dir(spark)
    rows = spark.createDataFrame(rows, "key long, id long, n long")
    found = grouping.linked_groups(rows, sketches(spark, sets), compared_sets(spark, sets, seen), 80)
    assert {r.node: r.component for r in found.collect()} == {7: 7, 101: 7}
    assert sum(seen) < 500


def test_long_lists_are_paired_in_blocks(spark, monkeypatch):
    rng = random.Random(5)
    sets = {i: set(rng.sample(range(14), 7)) for i in range(60)}
    in_one_row, pair = [], grouping.short_pairs

    def noted(rows, keys, percent):
        in_one_row.append(rows.agg({"members": "max"}).first()[0] or 0)
        return pair(rows, keys, percent)
    monkeypatch.setattr(grouping, "SHORT", 16)
    monkeypatch.setattr(grouping, "BLOCK", 5)
    monkeypatch.setattr(grouping, "short_pairs", noted)
    ensure_checkpoint_dir(spark)
    rows = spark.createDataFrame([(key, i, len(s)) for i, s in sets.items() for key in s], "key long, id long, n long")
    found = grouping.linked_groups(rows, sketches(spark, sets), compared_sets(spark, sets, []), 75).collect()
    found = {r.node: r.component for r in found}
    alike = {(a, b) for a in sets for b in sets if a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert max(in_one_row) <= 5
    assert set(found) == {a for a, _ in alike} and all(found[a] == found[b] for a, b in alike)


def test_sketches_differ_in_no_more_bits_than_their_sets_in_elements(spark):
    rng = random.Random(8)
    sets = []
    for size in (0, 1, 5, 40, 300):
        a = {rng.getrandbits(64) - (1 << 63) for _ in range(size)}
        b = set(list(a)[size // 3:]) | {rng.getrandbits(64) - (1 << 63) for _ in range(rng.randrange(1, 40))}
        sets.append((list(a), list(b), len(a ^ b)))
    apart = grouping.bits_apart(grouping.sketch(F.col("a")), grouping.sketch(F.col("b")))
    rows = spark.createDataFrame(sets, "a array<long>, b array<long>, apart int").select("apart", apart.alias("bits")).collect()
    assert all(0 < r.bits <= r.apart for r in rows)
    for a, b, n in sets:
        x, y = (ngram_join.parity_sketch(np.array(s, dtype=np.int64).view(np.uint64)) for s in (a, b))
        assert 0 < sum(bin(int(v) & (1 << 64) - 1).count("1") for v in x ^ y) <= n


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert ngram_join.similar_groups(spark.createDataFrame([], schema)).count() == 0
    out = ngram_join.similar_groups(spark.createDataFrame([(2, "a b"), (2, "a b"), (1, "a b")], schema)).collect()
    assert [r.component_id for r in out] == [1, 1, 1]


def test_similar_sets_share_a_fragment_key_and_keys_stay_few():
    rng = np.random.default_rng(3)
    similar = 0
    for case in range(3000):
        percent = (80, 90)[case % 2]
        a = np.unique(rng.integers(0, 1 << 63, size=rng.integers(1, (8, 60, 900)[case % 3]), dtype=np.uint64) << np.uint64(1))
        changed = rng.integers(0, len(a) // 4 + 1)
        new = rng.integers(0, 1 << 63, size=rng.integers(0, changed + 1), dtype=np.uint64) << np.uint64(1)
        b = np.unique(np.concatenate([rng.permutation(a)[changed - len(new):], new]))
        common = len(np.intersect1d(a, b))
        if common * 100 >= (len(a) + len(b) - common) * percent:
            similar += 1
            keys = ngram_join.fragment_keys(a, percent)
            assert len(keys) <= len(a) + 2
            assert len(np.intersect1d(keys, ngram_join.fragment_keys(b, percent)))
    assert similar > 1000


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (201, 200)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 200: 200, 201: 200}
