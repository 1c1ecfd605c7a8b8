"""Token counts of texts without keeping the tokens.

The counts are those of the ``tokenizers`` or ``sentencepiece`` library for
the whole text. Texts travel in Arrow batches; inside a batch they are cut at
safe boundaries and the library encodes each new segment once, in lists
balanced by size, and returns lengths only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.segments import SegmentCodes, cut_at_spaces

TEXTS_AT_ONCE = 256


def byte_level_lengths(path: str):
    """Function from a list of strings to their token counts, for a tokenizers JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)

    def lengths(segments: list[str]) -> list[int]:
        return [len(x) for x in tokenizer.encode_batch_fast(segments, add_special_tokens=False)]
    return lengths


def piece_lengths(path: str):
    """Function from a list of strings to their token counts, for a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_file=path)
    return lambda segments: [len(x) for x in processor.encode(segments, num_threads=1)]


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text`` (null counts as empty) without added special tokens.

    ``vocabulary`` is the path of a byte-level ``.json`` file of the
    tokenizers library, or of a sentencepiece ``.model`` file, on every
    executor. Special strings inside a text are handled as the library does
    by default.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if vocabulary.endswith(".model"):
            lengths = piece_lengths(vocabulary)
            for texts in batches:
                yield pd.Series([n for t in texts for n in lengths([t or ""])], dtype="int64")
            return
        lengths = byte_level_lengths(vocabulary)
        first, later = SegmentCodes(lengths), SegmentCodes(lambda words: lengths([" " + w for w in words]))
        for texts in batches:
            counts: list[int] = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                cut = [cut_at_spaces(t or "") for t in texts.iloc[at:at + TEXTS_AT_ONCE]]
                heads = first.of([[c[0]] for c in cut])
                tails = later.of([c[1:] for c in cut])
                counts += [heads(c[0]) + sum(map(tails, c[1:])) for c in cut]
            yield pd.Series(counts, dtype="int64")
    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, text_col: str = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Every row stays, repeated rows too; a null text counts as empty. Columns
    of these names that ``docs`` already has are replaced.
    """
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
            .withColumn("n_tokens", token_count(F.col(text_col), vocabulary))
            .withColumn("over_limit", F.col("n_tokens") > limit))
