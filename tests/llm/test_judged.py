"""Learned operators on invented documents, by held-out accuracy, and the pipeline."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickcast.llm import fingerprints, quality, secret_scan


def sentence(rng, words=12):
    return " ".join(rng.choice(["river", "stone", "quiet", "walks", "under", "the", "a", "of", "garden", "seven"]) + rng.choice(["", "s", "ly"]) for _ in range(words))


def made_up_docs(n=400, seed=2):
    """Invented texts; every fourth is spoilt. Keys and passwords in them are made up for the test."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = "\n".join(sentence(rng) + "." for _ in range(rng.randrange(1, 9)))
        if i % 4 == 3:
            text = rng.choice([text.upper().replace(" ", "!! "), " ".join(w for w in text.split() for _ in range(5)), text.replace(" ", "&&& ")])
        digits = "".join(rng.choices("0123456789", k=16))
        key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=15)) + "7"
        secret = {0: f"AKIA{key}", 1: f"password={rng.randrange(16**17, 16**18):x}a"}.get(i % 5)
        text += f" {secret}" if secret else f" {digits} or name.{i % 90 + 10}@mail3.example.com"
        rows.append((i, text, "en", f"src{i % 7}", len(text), int(i % 4 != 3), secret and secret.split("=")[-1]))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality int, secret string"
    return spark.createDataFrame(made_up_docs() + [(1000, None, None, None, None, None, None), (1001, "", "en", "x", 0, None, None)], schema)


def test_quality_on_held_out_documents(docs):
    labels = docs.filter("doc_id % 3 > 0 AND quality IS NOT NULL").select("doc_id", "quality")
    model = quality.learn(docs.drop("quality"), labels)
    rows = docs.withColumn("score", quality.quality_score(F.col("text"), model)).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.quality is not None and r.doc_id % 3 == 0]
    assert np.mean([(r.score >= 0.7) == r.quality for r in held_out]) > 0.95
    assert quality.learn(docs, labels.limit(0)) is None


def test_secrets_are_told_from_lookalikes(docs):
    found = secret_scan.scan(docs, path_col="source").collect()
    secrets = {(r.doc, r.candidate) for r in found if r.secret_probability >= 0.5}
    assert secrets == {(r[0], r[6]) for r in made_up_docs() if r[6]}
    assert len(found) > len(secrets)
    texts = {r[0]: r[1] for r in made_up_docs()}
    assert all(texts[r.doc][r.start:].startswith(r.candidate) for r in found)
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert not [r for r in clean.collect() if r.secret and r.secret in r.text]


def test_named_values_of_any_length_and_characters_are_found(spark, docs):
    # All of these passwords and keys are made up for the test.
    secrets = {2000: ("login with password=Summer2024, please", "Summer2024"), 2001: ('api_key = "KdPwQzRtVbNmXcLfGhJs"', "KdPwQzRtVbNmXcLfGhJs"),
               2002: ("auth token: hj!4k@Lm#9$xy", "hj!4k@Lm#9$xy"), 2003: ('{"password": "gR8$ t!x@2"}', "gR8$ t!x@2"), 2004: ("<pwd>q#7Zt</pwd>", "q#7Zt")}
    plain = {2010: "the token is valid and the secret of it is kept", 2011: "Reset your password here or ask for the password again"}
    rows = [(i, t) for i, (t, _) in secrets.items()] + list(plain.items())
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [r for r in secret_scan.scan(texts).collect() if r.doc >= 2000]
    assert {(i, s) for i, (_, s) in secrets.items()} <= {(r.doc, r.candidate) for r in found if r.secret_probability >= 0.5}
    assert all(dict(rows)[r.doc][r.start:].startswith(r.candidate) for r in found)
    clean = {r.doc_id: r.text for r in secret_scan.redact(texts).filter("doc_id >= 2000").collect()}
    assert clean == {i: t.replace(s, "[secret]") for i, (t, s) in secrets.items()} | plain


def test_scanning_a_table_without_candidates(docs):
    assert secret_scan.scan(docs.filter("doc_id >= 1000")).count() == 0
    assert secret_scan.redact(docs.filter("doc_id >= 1000")).count() == 2


def generalised_jaccard(a, b):
    def weights(text):
        w = text.split()
        grams = [tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))]
        return {g: grams.count(g) for g in grams}
    x, y = weights(a), weights(b)
    return sum(min(x.get(g, 0), y.get(g, 0)) for g in x) / sum(max(x.get(g, 0), y.get(g, 0)) for g in {**x, **y})


def test_fingerprints_estimate_generalised_jaccard(spark):
    rng = random.Random(9)
    rows, want = [], {}
    for i in range(120):
        base = sentence(rng, 80)
        a = base + " " + " ".join([sentence(rng, 10)] * rng.randrange(4))
        b = base + " " + " ".join([a[-60:]] * rng.randrange(4)) + " " + sentence(rng, rng.randrange(60))
        rows += [(i, 0, a), (i, 1, b)]
        want[i] = generalised_jaccard(a, b)
    codes = fingerprints.fingerprint_codes(spark.createDataFrame(rows, "id long, version int, text string"), ["id", "version"])
    both = codes.groupBy("id").pivot("version", [0, 1]).agg(F.first("codes"))
    got = {r.id: r.near for r in both.select("id", fingerprints.likeness(F.col("0"), F.col("1")).alias("near")).collect()}
    errors = np.array([got[i] - want[i] for i in want])
    assert abs(errors.mean()) < 0.03 and np.abs(errors).max() < 0.3


def test_samples_of_weighted_terms_agree_as_often_as_their_generalised_jaccard(spark):
    weights = {"a": (3, 9), "b": (5, 1), "c": (0, 4), "d": (8, 8)}
    rows = [(draw, side, term, w[side]) for draw in range(4000) for term, w in weights.items() for side in (0, 1) if w[side]]
    least = (spark.createDataFrame(rows, "draw int, side int, term string, weight long").groupBy("draw").pivot("side", [0, 1])
             .agg(F.min(fingerprints.weighted_sample(F.col("weight"), "term", "draw"))))
    agreed = least.filter(F.col("0") == F.col("1")).count() / 4000
    assert agreed == pytest.approx(sum(map(min, weights.values())) / sum(map(max, weights.values())), abs=0.03)


def test_fingerprints_weigh_passages_repeated_hundreds_of_times(spark):
    rng = random.Random(4)
    rows, want = [], []
    for i in range(40):
        passage, shared = sentence(rng, 6), sentence(rng, 150)
        a, b = (" ".join([shared] + [passage] * rng.choice([0, 100, 200, 400])) for _ in range(2))
        rows += [(i, 0, a), (i, 1, b)]
        want.append(generalised_jaccard(a, b))
    codes = fingerprints.fingerprint_codes(spark.createDataFrame(rows, "id long, version int, text string"), ["id", "version"])
    both = codes.groupBy("id").pivot("version", [0, 1]).agg(F.first("codes"))
    got = {r.id: r.near for r in both.select("id", fingerprints.likeness(F.col("0"), F.col("1")).alias("near")).collect()}
    errors = np.array([got[i] - w for i, w in enumerate(want)])
    assert abs(errors.mean()) < 0.03 and np.abs(errors).max() < 0.3


def test_edited_fingerprints(spark):
    rows = [(5, "a b c d e f g h"), (9, None), (11, ""), (30, "a b c d e f g h"), (31, "x")]
    out = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(out) == [5, 9, 11, 30, 31]
    assert out[5].fingerprint == out[30].fingerprint and out[9].fingerprint == out[11].fingerprint
    assert out[9].near_next == out[9].near_edited == 1.0 and out[30].near_next == 0.0
    import hashlib
    assert out[30].edited_sha256 == hashlib.sha256(b"a b c d e f x").hexdigest()


def test_findings_of_a_text_with_very_many_candidates(spark):
    """Invented hexadecimal strings, one line of 30,000 and one after another candidate that holds it."""
    keys = [f"{i:08x}a7c1{i * 7919:012x}" for i in range(30_000)]
    text = "é " + " ".join(keys)
    inner = "path/abcdef0123456789abc abcdef0123456789abc"
    docs = spark.createDataFrame([(1, text), (2, inner)], "doc_id long, text string")
    found = {(r.doc, r.candidate): r.start for r in secret_scan.findings(docs).collect()}
    assert found == {(1, k): 2 + 25 * i for i, k in enumerate(keys)} | {(2, c): inner.split().index(c) * 25 for c in inner.split()}
