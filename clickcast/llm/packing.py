"""Pack documents into as few fixed-length token sequences as can be found.

Only the number of pieces of each length matters for the plan, and there are
no more lengths than a sequence has tokens. The plan is made from that small
table by bin completion; Spark numbers the pieces of each length and every
piece looks up its own place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.segments import SegmentCodes, cut_at_spaces
from clickcast.session import ensure_checkpoint_dir

TEXTS_AT_ONCE = 256
SPREAD = 256
Pattern = tuple[tuple[int, ...], int]  # lengths that share a sequence, and how many sequences are filled so


# The plan ------------------------------------------------------------------------

def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing: longest pieces first, each where the least room is left."""
    by_room: dict[int, list[Pattern]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        placed: list[tuple[int, Pattern]] = []
        while left:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                each = capacity // length
                for size, times in ((each, left // each), (left % each, 1)):
                    if size and times:
                        placed.append((capacity - size * length, ((length,) * size, times)))
                break
            lengths, times = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            fit = min(room // length, -(-left // times))
            used = min(times, left // fit)
            if used < times:
                by_room.setdefault(room, []).append((lengths, times - used))
            by_room.setdefault(room - fit * length, []).append((lengths + (length,) * fit, used))
            left -= fit * used
        for room, pattern in placed:
            by_room.setdefault(room, []).append(pattern)
    return [pattern for patterns in by_room.values() for pattern in patterns]


def completions(counts: Counter, room: int, nodes: int = 300, keep: int = 3) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room``, least waste first, larger pieces first among equals.

    A filling to which another piece could be added is dominated, and so are
    all others once one leaves no room. ``nodes`` bounds the search.
    """
    lengths = sorted(x for x, n in counts.items() if n and x <= room)
    found: dict[tuple[int, ...], int] = {}
    stack: list[tuple[tuple[int, ...], int, int]] = [((), room, len(lengths) - 1)]
    while stack and nodes:
        chosen, left, at = stack.pop()
        nodes -= 1
        at = min(at, bisect_right(lengths, left) - 1)
        while at >= 0 and chosen.count(lengths[at]) >= counts[lengths[at]]:
            at -= 1
        if at < 0:
            if not any(x <= left and counts[x] > chosen.count(x) for x in lengths[:1]):
                found[chosen] = left
            if not left:
                break
            continue
        if chosen or at:
            stack.append((chosen, left, at - 1))
        stack.append((chosen + (lengths[at],), left - lengths[at], at))
    return sorted(found, key=lambda x: (found[x], len(x)))[:keep] or [()]


def plan_sequences(counts: dict[int, int], capacity: int, nodes: int = 10_000) -> list[Pattern]:
    """Patterns that hold every piece, in as few sequences as the search finds.

    Branch and bound over fillings of the sequence that holds the longest
    piece left. The best-fit solution is the first incumbent; a branch ends
    when it has wasted more than a better solution could. ``nodes`` bounds
    the branches tried.
    """
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    best = best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    stack: list[tuple[Counter, tuple, int, int]] = [(Counter(counts), (), 0, 0)]
    while stack and fewest > least and nodes:
        left, made, used, waste = stack.pop()
        nodes -= 1
        if waste > (fewest - 1) * capacity - total:
            continue
        if not left:
            if used < fewest:
                best, fewest = [], used
                while made:
                    made, pattern = made
                    best.append(pattern)
            continue
        longest = max(left)
        left[longest] -= 1
        options = completions(left, capacity - longest)
        left[longest] += 1
        for option in reversed(options):
            need = Counter((longest, *option))
            times = min(left[x] // n for x, n in need.items())
            after = Counter({x: n - times * need[x] for x, n in left.items() if n > times * need[x]})
            stack.append((after, (made, ((longest, *option), times)), used + times,
                          waste + times * (capacity - longest - sum(option))))
    return best


def places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """By length: rows of (first rank, first sequence, sequences, offset), by rank."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter = Counter()
    sequence = 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rows.setdefault(length, []).append((ranks[length], sequence, times, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: np.array(x, dtype=np.int64).T for length, x in rows.items()}


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id", length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset; lengths from 1 to ``capacity``.

    Within a sequence the offsets are gapless from 0. An empty table stays
    empty. ``pieces`` is read twice, so pass a stored or checkpointed table.
    """
    cell = F.pmod(F.xxhash64(id_col), F.lit(SPREAD)).cast("int")
    pieces = pieces.withColumn("_cell", cell)
    cells = pieces.groupBy(length_col, "_cell").agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in cells.groupBy(length_col).agg(F.sum("_n")).collect()}
    table = places(plan_sequences(counts, capacity))
    before = Window.partitionBy(length_col).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.row_number().over(Window.partitionBy(length_col, "_cell").orderBy(id_col)) - 1
    ranked = (pieces.withColumn("_rank", rank).join(starts, [length_col, "_cell"])
              .withColumn("_rank", F.col("_rank") + F.col("_start")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(lengths)), dtype=np.int64)
        for length, at in lengths.groupby(lengths).indices.items():
            first, sequence, _, offset = table[int(length)]
            rank = ranks.to_numpy()[at]
            row = np.searchsorted(first, rank, side="right") - 1
            out[:, at] = sequence[row] + rank - first[row], offset[row]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})
    return (ranked.withColumn("_place", place(length_col, "_rank"))
            .select(*[c for c in pieces.columns if c != "_cell"], "_place.sequence_id", "_place.offset"))


# Pieces of documents -------------------------------------------------------------

def byte_level_codes(folder: str):
    """Function from a list of strings to their ids as bytes (unsigned 32-bit, little-endian).

    Ids are those of ``byte_bpe_50k.json``. Strings of Latin characters go
    through tiktoken with the same ranks, which is several times faster;
    others, and those that may hold a special token, through tokenizers.
    """
    import base64
    import tiktoken
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    fast = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def codes(segments: list[str]) -> list[bytes]:
        ids = [fast(x) if x and max(x) < "ɐ" and "<|" not in x else
               tokenizer.encode(x, add_special_tokens=False).ids for x in segments]
        return [np.array(x, dtype="<u4").tobytes() for x in ids]
    return codes


def piece_checksums(text: Column, folder: str, capacity: int, end_id: int = 0) -> Column:
    """For a text: its number of tokens with the end id, then the CRC-32 of each piece's ids."""
    @F.pandas_udf("array<long>")
    def checksums(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes, end, full = byte_level_codes(folder), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        first, later = SegmentCodes(codes), SegmentCodes(lambda words: codes([" " + w for w in words]))
        for texts in batches:
            out = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                cut = [cut_at_spaces(t or "") for t in texts.iloc[at:at + TEXTS_AT_ONCE]]
                heads, tails = first.of([[c[0]] for c in cut]), later.of([c[1:] for c in cut])
                for c in cut:
                    ids = heads(c[0]) + b"".join(map(tails, c[1:])) + end
                    cuts = [0, *range(len(ids) % full or full, len(ids) + 1, full)]
                    out.append([len(ids) // 4, *(zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:]))])
            yield pd.Series(out, dtype=object)
    return checksums(text)


def pack_documents(docs: DataFrame, folder: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize and pack every row of ``docs``: one row per piece.

    Columns: the id, piece (from 0), start (tokens of the document before
    it), length, ids_crc32, sequence_id and offset. A text's tokens are
    followed by id 0; a null text counts as empty and so has one token. Only
    documents longer than ``capacity`` are cut, all pieces but the first
    being full. ``folder`` holds the tokenizer files on every executor.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sums = F.col("sums")
    first = sums[0] - (F.size(sums) - 2) * capacity
    pieces = (docs.select(F.col(id_col), piece_checksums(F.col(text_col), folder, capacity).alias("sums"))
              .select(id_col, first.alias("first"), F.posexplode(F.slice("sums", F.lit(2), F.size("sums") - 1))
                      .alias("piece", "ids_crc32"))
              .select(id_col, "piece",
                      F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
                      .cast("long").alias("start"),
                      F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity).cast("long").alias("length"),
                      "ids_crc32").checkpoint())
    return pack(pieces, capacity, id_col)
