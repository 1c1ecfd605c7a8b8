"""Remove lines that repeat or nearly repeat others, across all documents.

A line is the set of its five-word shingles; one of fewer words is a single
shingle and matches equal lines only. Shingles are ordered by rarity,
and two lines whose Jaccard similarity reaches the threshold share one of
their rarest: that is the prefix filter. Pairs whose lengths, or the places of the
shared shingle in them, rule the similarity out are dropped. What is left is
compared in full, and of each group of matching lines the first stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.grouping import linked_groups, named_in, shared_lists, sketch
from clickcast.operators.joins import stored_and_sent_if_small
from clickcast.session import ensure_checkpoint_dir

WORDS = 5
BUCKET_BITS = 14


def filled_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines that aren't blank: doc, line_no (from 0), line without outer spaces, and id, its hash.

    Tabs and other white characters count as spaces.
    """
    text = F.col(text_col)
    for white in "\t\v\f\r":
        text = F.replace(text, F.lit(white), F.lit(" "))
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = lines.select("doc", "line_no", F.trim("line").alias("line"))
    return lines.filter("line != ''").withColumn("id", F.xxhash64("line"))


def long_lines(lines: DataFrame) -> DataFrame:
    """Those of at least five words, which can match lines with other words."""
    return lines.filter(F.substring_index("line", " ", WORDS - 1) != F.col("line"))


def split_words(lines: DataFrame) -> DataFrame:
    return lines.select("id", F.split("line", " ").alias("words"))


def shingle(at: Column) -> Column:
    return F.xxhash64(*[F.get("words", at + i) for i in range(WORDS)])


def shingles() -> Column:
    """Distinct shingle hashes of ``words``."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("words") - WORDS), shingle))


def rarity_ranks(words: DataFrame) -> Column:
    """Array that ranks the values of a hash's upper bits by how many shingles have them, fewest first.

    Its size is fixed, so it can stand in the query whatever the corpus. A
    very frequent shingle lifts its bucket and so comes late in the order.
    """
    places = words.select("words", F.explode(F.sequence(F.lit(0), F.size("words") - WORDS)).alias("at"))
    bucket = F.shiftrightunsigned(shingle(F.col("at")), 64 - BUCKET_BITS).cast("int")
    counts = dict(places.groupBy(bucket.alias("bucket")).count().collect())
    order = sorted(range(1 << BUCKET_BITS), key=lambda b: (counts.get(b, 0), b))
    ranks = [0] * len(order)
    for rank, b in enumerate(order):
        ranks[b] = rank - len(order) // 2  # signed, as it becomes the upper part of a long
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")


def rarest_shingles(lines: DataFrame, percent: int) -> DataFrame:
    """Rows (id, n, sketch, rarest): each line's rarest shingles, as many as the threshold needs, and a sketch of all."""
    words = split_words(lines)
    ranks = rarity_ranks(words)
    low = (1 << (64 - BUCKET_BITS)) - 1

    def ranked(h: Column) -> Column:
        rank = F.get(ranks, F.shiftrightunsigned(h, 64 - BUCKET_BITS).cast("int"))
        return F.shiftleft(rank, 64 - BUCKET_BITS).bitwiseOR(h.bitwiseAND(low))
    grams = words.select("id", F.sort_array(F.transform(shingles(), ranked)).alias("grams"))
    n = F.size("grams")
    first = F.slice("grams", F.lit(1), (n - F.ceil(n * percent / 100.0 - 1e-9) + 1).cast("int"))
    return grams.select("id", n.cast("long").alias("n"), sketch(F.col("grams")).alias("sketch"), first.alias("rarest"))


def matching_lines(lines: DataFrame, percent: int) -> DataFrame:
    """(node, component) for the ids of lines that match a line with other words."""
    rarest = rarest_shingles(lines, percent).checkpoint()
    rows = shared_lists(rarest.select("id", "n", F.posexplode("rarest").alias("at", "key")), ["key"]).distinct().checkpoint()
    sketches = rarest.select("id", "sketch").join(rows.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).checkpoint()

    def compare(pairs: DataFrame) -> DataFrame:
        texts = named_in(pairs, lines.select("id", "line")).dropDuplicates(["id"])  # only lines in a pair move
        met = split_words(texts).select("id", shingles().alias("grams")).checkpoint()
        others = met.select(F.col("id").alias("leader"), F.col("grams").alias("others"))
        return pairs.join(met, "id").join(others, "leader").select(
            "group", "id", "leader", F.size("grams").cast("long").alias("n"), F.size("others").cast("long").alias("leader_n"),
            F.size(F.array_intersect("grams", "others")).alias("common"), F.array_except("grams", "others").alias("more"))
    return linked_groups(rows, sketches, compare, percent)


def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with lines to remove: doc and removed, their numbers from 0 in order.

    Lines match when they have equal words or a similarity of at least
    ``percent`` / 100, directly or through other lines. The first of a group,
    by id and line number, stays. Blank lines, and so null and empty texts,
    are left alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = filled_lines(docs, id_col, text_col)
    found = matching_lines(long_lines(lines), percent)
    places = (lines.select("doc", "line_no", "id").join(found, F.col("id") == F.col("node"), "left")
              .select("doc", "line_no", F.coalesce("component", "id").alias("same")).checkpoint())
    firsts = (places.groupBy("same").agg(F.min(F.struct("doc", "line_no")).alias("first"), F.count("*").alias("lines"))
              .filter("lines > 1").select("same", "first"))
    later = places.join(firsts, "same").filter(F.struct("doc", "line_no") != F.col("first"))
    return later.groupBy("doc").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))


def without_places(elements: Column, places: Column) -> Column:
    """``elements`` without those at ``places``, sorted and from 0: the runs between them, one after the other."""
    ends = F.concat(F.array(F.lit(-1)), places, F.array(F.size(elements)))

    def runs(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(x["ends"]) - 2), lambda i: F.slice(
            x["elements"], F.get(x["ends"], i) + 2, F.get(x["ends"], i + 1) - F.get(x["ends"], i) - 1))
    # in an array of one, so that the text is split once and not for each run
    return F.flatten(F.flatten(F.transform(F.array(F.struct(elements.alias("elements"), ends.alias("ends"))), runs)))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from the text, and removed_lines, how many were.

    Every row and column stays, but for a column removed_lines; see ``repeated_lines`` for what counts as a
    repeat. Of a text all of whose lines are repeats only blank lines are left.
    """
    found = stored_and_sent_if_small(repeated_lines(docs, percent, id_col, text_col))
    removed = found["removed"]
    text = F.when(removed.isNull(), docs[text_col]).otherwise(F.array_join(without_places(F.split(docs[text_col], "\n"), removed), "\n"))
    kept = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed_lines"]
    return docs.join(found, docs[id_col] == found["doc"], "left").select(*kept, F.coalesce(F.size(removed), F.lit(0)).alias("removed_lines"))
