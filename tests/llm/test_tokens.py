"""Encoding, counting and packing against the tokenizer libraries themselves."""

import functools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import packing, pieces, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with odd spacing, special strings, rare scripts and unbroken runs.
TEXTS = ["", None, " ", "a", "a  b", " a b ", "a\n b\t c\r\n", "a\n \nb", "x   ", "one two  three\n\n  four", "▁x ▁ y",
         "it's <|endoftext|> and <|endoftext|>done", "<s> </s> <unk>", "\U0001f600 é́ \x00\x1c a 　 b  c",
         "你好 мир", "z" * 3000, "word " * 3000, "1234 5,6;7", "a\x1c b", "a", "don't we'll"]


def sample_texts():
    rng = random.Random(5)
    return TEXTS + ["".join(rng.choices("ab \n.é'₁8", k=rng.randrange(60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(sample_texts())), "doc_id long, text string").withColumn("source", F.lit("x"))


@functools.cache
def byte_level():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_piece_ids_and_text_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    rows = docs.withColumn("ids", pieces.piece_ids(F.col("text"), model)).withColumn(
        "back", pieces.piece_text(F.col("ids"), model)).collect()
    assert len(rows) == len(sample_texts())
    for row in rows:
        assert row.ids == library.encode(row.text or ""), repr(row.text)
        assert row.back == library.decode(row.ids), repr(row.text)


def test_decoding_ids_that_are_no_text():
    vocabulary = pieces.PieceVocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    for ids in ([], [3 + 0xE2, 3 + 0x82], [3 + 0xE2, 264], [264, 3 + 0xFF, 3 + 0xC3, 3 + 0xA9], [259, 264]):
        assert vocabulary.decode(ids) == vocabulary.library.decode(ids), ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(docs, name):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(FOLDER, name)
    rows = token_counts.count_tokens(docs, path, limit=20).collect()
    for row in rows:
        text = row.text or ""
        want = (len(byte_level().encode(text, add_special_tokens=False).ids) if name.endswith(".json")
                else len(SentencePieceProcessor(model_file=path).encode(text)))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (want, len(text.encode()), want > 20), repr(text)


def test_packing_keeps_every_token_once_and_fills_sequences(docs):
    rows = packing.pack_documents(docs, FOLDER, capacity=64).collect()
    library, texts = byte_level(), sample_texts()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    assert sorted(by_doc) == list(range(len(texts)))
    for doc, mine in by_doc.items():
        ids = np.array(library.encode(texts[doc] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        mine.sort(key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(len(mine))) and all(r.length == 64 for r in mine[1:])
        assert sum(r.length for r in mine) == len(ids)
        for r in mine:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for mine in by_sequence.values():
        mine.sort(key=lambda r: r.offset)
        assert [r.offset for r in mine] == [sum(r.length for r in mine[:i]) for i in range(len(mine))]
        assert sum(r.length for r in mine) <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 1


def fewest_by_brute_force(lengths, capacity):
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms)}.values():
            if rooms[i] >= lengths[at]:
                place(at + 1, rooms[:i] + [rooms[i] - lengths[at]] + rooms[i + 1:])
        place(at + 1, rooms + [capacity - lengths[at]])
    place(0, [])
    return best


def test_plan_is_optimal_on_small_cases():
    rng = random.Random(1)
    for _ in range(60):
        lengths = sorted((rng.randrange(1, 20) for _ in range(rng.randrange(1, 10))), reverse=True)
        counts = {x: lengths.count(x) for x in lengths}
        for plan in (packing.best_fit(counts, 20), packing.plan_sequences(counts, 20)):
            held = sorted((x for pattern, times in plan for x in pattern * times), reverse=True)
            assert held == lengths and all(sum(p) <= 20 for p, _ in plan)
        assert sum(t for _, t in plan) == fewest_by_brute_force(lengths, 20)


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0
