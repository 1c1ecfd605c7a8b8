"""Sharding and exact duplicates against plain Python."""

import itertools
import random
import re
import zlib

import numpy as np

from clickcast.llm import exact_dedup, sharding

DOCS = "doc_id long, text string, unit int, recipe string"


def made_up_docs(spark, n=400):
    rng = random.Random(3)
    base = [" ".join(rng.choices(["one", "two.", "three", "four!"], k=rng.choice([0, 3, 40, 2500]))) for _ in range(60)]
    rows = [(7 * i, rng.choice(base).replace(" ", rng.choice([" ", "\n", "\t "]), 3), i, "x") for i in range(n)]
    return rows + [(-1, None, 0, None), (-2, "", None, None), (-3, " ", 1, "y"), (-4, "\n\t", 1, "y")]


def test_smallest_capacity_equals_brute_force():
    rng = random.Random(2)
    for _ in range(80):
        sizes = np.array([rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))])
        shards = rng.randrange(1, 5)
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        want = min(max(sizes[a:b].sum() for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)
        owner = sharding.minimax_cuts(sizes, shards)
        assert sharding.smallest_capacity(sizes, shards) == want
        assert max(np.bincount(owner, weights=sizes)) == want and (np.diff(owner) >= 0).all() and owner.max() < shards


def test_shards_hold_whole_groups_in_gapless_slots(spark):
    rows = made_up_docs(spark)
    out = sharding.shard_by_bytes(spark.createDataFrame(rows, DOCS), shards=5).collect()
    text = {r[0]: r[1] or "" for r in rows}
    assert sorted(r.doc_id for r in out) == sorted(text)
    home, slots = {}, {}
    for r in out:
        assert r.size == len(text[r.doc_id].encode()) + 8 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
        assert home.setdefault(text[r.doc_id], r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(spark.createDataFrame([], DOCS)).count() == 0


def test_exact_groups_equal_plain_grouping(spark):
    rows = made_up_docs(spark)
    out = exact_dedup.exact_groups(spark.createDataFrame(rows, DOCS)).collect()
    normal = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    groups = {}
    for doc, text in normal.items():
        groups.setdefault(text, []).append(doc)
    assert len(out) == len(rows)
    for r in out:
        group = groups[normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
    assert exact_dedup.exact_groups(spark.createDataFrame([], DOCS)).count() == 0
