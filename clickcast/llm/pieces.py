"""Byte-pair encoding and decoding with sentencepiece vocabularies.

The encoder keeps an agenda of adjacent symbol pairs, best score first and
leftmost among equals, and joins pairs until none of them is a piece. Pieces
never run on into the next word of such a vocabulary, so each word is encoded
once per worker and checked against the sentencepiece library when it is.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.llm.segments import SegmentCodes

MARK = "▁"  # stands for a space
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
TEXTS_AT_ONCE = 256

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceVocabulary:
    """Merge-type pieces of a sentencepiece model file, with the library as a check."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = p = SentencePieceProcessor(model_file=path)
        every = range(p.vocab_size())
        names = [p.id_to_piece(i) for i in every]
        hidden = [p.is_control(i) or p.is_unknown(i) or p.is_unused(i) for i in every]
        self.piece = {names[i]: (-p.get_score(i), i) for i in every if not hidden[i] and not p.is_byte(i)}
        if any(MARK in name.lstrip(MARK) for name in self.piece):
            raise ValueError("this vocabulary has pieces that span words")
        self.byte = {int(names[i][3:-1], 16): i for i in every if p.is_byte(i)}
        self.unknown = p.unk_id()
        text = [" ⁇ " if p.is_unknown(i) else "" if hidden[i] else names[i].replace(MARK, " ") for i in every]
        self.spelling = [bytes([int(names[i][3:-1], 16)]) if p.is_byte(i) else text[i].encode() for i in every]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word with its leading marks, by merging the best pair again and again."""
        piece = self.piece
        symbols: list[str] = list(word)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = [(piece[pair][0], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in piece]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == len(symbols) or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been joined to another symbol
            symbols[left], symbols[right] = pair, ""
            after[left] = follows = after[right]
            if follows < len(symbols):
                before[follows] = left
                if (joined := pair + symbols[follows]) in piece:
                    heappush(agenda, (piece[joined][0], left, joined))
            if before[left] >= 0 and (joined := symbols[before[left]] + pair) in piece:
                heappush(agenda, (piece[joined][0], before[left], joined))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in piece:
                ids.append(piece[symbol][1])
            elif self.byte:
                ids += [self.byte[b] for b in symbol.encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return ids

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers; ValueError where the library's differ."""
        ids = [self.encode_word(MARK + word) for word in words]
        known = self.library.encode(words, num_threads=1)
        if any(a != b for word, a, b in zip(words, ids, known) if word):  # the library has no mark for an empty text
            raise ValueError("the agenda and the sentencepiece library encode a word differently")
        return [np.array(x, dtype="<i4").tobytes() for x in ids]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "each-byte").removeprefix(" ")


def words_of(text: str) -> list[str]:
    """Words of ``text``, each without the first of its leading marks."""
    if not text:
        return []
    if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in WORD.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


@cache
def word_codes(model: str) -> tuple[PieceVocabulary, SegmentCodes]:
    """The vocabulary and the words met so far, kept for all tasks of a Python worker."""
    vocabulary = PieceVocabulary(model)
    return vocabulary, SegmentCodes(vocabulary.encode_words)


def encoded(model: str, batches: Iterator[pd.Series]) -> Iterator[list[list[int]]]:
    """Ids of every text of each batch; null counts as empty."""
    codes = word_codes(model)[1]
    for texts in batches:
        ids: list[list[int]] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            cut = [words_of(t or "") for t in texts.iloc[at:at + TEXTS_AT_ONCE]]
            code = codes.of(cut)
            ids += [np.frombuffer(b"".join(map(code, words)), dtype="<i4").tolist() for words in cut]
        yield ids


def piece_ids(text: Column, model: str) -> Column:
    """Ids of ``text`` as array<int>, without begin or end ids; null counts as empty.

    ``model`` is the path of a sentencepiece model file on every executor.
    """
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in encoded(model, batches):
            yield pd.Series(ids, dtype=object)
    return encode(text)


def piece_text(ids: Column, model: str) -> Column:
    """The text that an array of ids stands for; null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = word_codes(model)[0]
        for batch in batches:
            yield pd.Series([vocabulary.decode([] if x is None else list(x)) for x in batch], dtype=object)
    return decode(ids)


def round_trip_digests(text: Column, model: str) -> Column:
    """Encode ``text`` and decode the ids again, keeping only digests.

    A struct of n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded text in UTF-8), for checks of a corpus
    whose ids needn't be kept.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = word_codes(model)[0]
        decimal = [str(i) for i in range(len(vocabulary.spelling))]

        def digest(text: str) -> str:
            return hashlib.sha256(text.encode()).hexdigest()
        for ids in encoded(model, batches):
            yield pd.DataFrame({"n_tokens": [len(x) for x in ids],
                                "ids_sha256": [digest(",".join(map(decimal.__getitem__, x))) for x in ids],
                                "decoded_sha256": [digest(vocabulary.decode(x)) for x in ids]})
    return digests(text)
