"""Connected groups of similar sets without comparing every pair of a large group.

Sets that could be similar stand in common lists. Short lists give pairs. The
members of a long one are compared with one leader only, the member that
stands in the longest lists, which in a group of near copies is the one the
others were copied from. If A isn't similar to the leader L, a similar B
either shares an element with A that L lacks, or has at most the elements in
common with A that L has too, which bounds B's size. The first kind forms the
lists of the next round, the second is paired by size.
Links within a group may stay implied, but none that joins two groups is lost.

Many sets have a passage in common and little else. A sketch tells most of
those apart before they become a pair: each element flips one of its bits, so
two sets differ in at least as many elements as their sketches do in bits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.components import connected_components

SHORT = 32
BLOCK = 1024  # members that one row holds
SKETCH_WORDS = 4  # of 64 bits each
FEW_PAIRS = 1 << 19  # whose ids, at most a million longs, every executor can hold


def most_apart(n: Column, other: Column, percent: int) -> Column:
    """In how many elements two similar sets of these sizes can differ."""
    return F.floor((n + other) * (100 - percent) / (100.0 + percent) + 1e-9)


def sketch(elements: Column) -> Column:
    """Parity bits of a set of 64-bit hashes, as an array of longs."""
    def word(number: int) -> Column:
        def flip(bits: Column, h: Column) -> Column:
            one = F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))
            return F.when(F.shiftrightunsigned(h, 62) == number, bits.bitwiseXOR(one)).otherwise(bits)
        return F.aggregate(elements, F.lit(0).cast("long"), flip)
    return F.array(*[word(i) for i in range(SKETCH_WORDS)])


def bits_apart(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ, and so in how many elements their sets do at least."""
    return reduce(Column.__add__, [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_WORDS)])


def shared_lists(members: DataFrame, keys: list[str], condition: str = "true") -> DataFrame:
    """Rows of ``members`` whose ``keys`` another id has too. A column linked, if any, can serve in ``condition``."""
    linked = F.min("linked") if "linked" in members.columns else F.min(F.lit(True))
    found = {"_a": F.min("id"), "_b": F.max("id"), "all_linked": linked}
    lists = members.withColumns({k: v.over(Window.partitionBy(*keys)) for k, v in found.items()})  # moves every row once
    return lists.filter("_a != _b").filter(condition).select(*members.columns)


def short_pairs(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Pairs (id, leader) of each short list whose sizes, places of the shared element and sketches allow the similarity."""
    place = F.col("at") if "at" in rows.columns else F.lit(0)
    lists = rows.groupBy(*keys).agg(F.collect_set(F.struct("id", "n", place.alias("at"), "sketch")).alias("all"))
    lists = lists.select(F.array_sort("all").alias("all")).distinct()  # one passage gives many equal lists
    pairs = F.flatten(F.transform("all", lambda a: F.transform(
        F.filter("all", lambda b: possible(a, b, percent)), lambda b: F.struct(a["id"].alias("id"), b["id"].alias("leader")))))
    return lists.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()


def possible(a: Column, b: Column, percent: int) -> Column:
    unlike = F.abs(a["n"] - a["at"] - b["n"] + b["at"]) + F.abs(a["at"] - b["at"])
    most = most_apart(a["n"], b["n"], percent)
    return (a["id"] < b["id"]) & (unlike <= most) & (bits_apart(a["sketch"], b["sketch"]) <= most)


def block_pairs(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """The same as ``short_pairs`` for lists too long for one row: each member meets blocks of the others."""
    place = F.col("at") if "at" in rows.columns else F.lit(0)
    count = F.ceil(F.col("members") / BLOCK)
    rows = rows.select(*keys, count.alias("blocks"), F.struct("id", "n", place.alias("at"), "sketch").alias("one"))
    blocks = (rows.withColumn("block", F.pmod(F.xxhash64("one.id"), "blocks")).groupBy(*keys, "block")
              .agg(F.collect_set("one").alias("others")))
    met = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).join(blocks, [*keys, "block"])
    others = F.filter("others", lambda b: possible(F.col("one"), b, percent))
    return met.select(F.col("one.id").alias("id"), F.explode(others["id"]).alias("leader")).distinct()


def named_in(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` (id and what belongs to it) for a join with ``pairs`` (id, leader).

    While they name few ids, rows that none of them names are left out before
    anything moves. With more of them all rows are returned.
    """
    ids = pairs.select(F.explode(F.array("id", "leader")).alias("id")).distinct().checkpoint()
    return known if ids.count() > 2 * FEW_PAIRS else known.join(F.broadcast(ids), "id", "left_semi")


def linked_groups(rows: DataFrame, sketches: DataFrame, compare: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, component) for every set that is similar to another one.

    ``rows`` has distinct (key, id, n) and maybe at, the place of the key in
    the sorted set: similar sets share a key. ``sketches`` has one (id, sketch)
    for each of them. ``compare`` takes (group, id,
    leader) and adds n and leader_n (the sizes), common (elements in both) and
    more (the elements of id that the leader lacks).
    """
    def judged(pairs: DataFrame) -> DataFrame:
        union = F.col("n") + F.col("leader_n") - F.col("common")
        return compare(pairs.checkpoint()).withColumn("linked", F.col("common") * 100 >= union * percent)
    rows = rows.withColumn("group", F.lit(0).cast("long")).checkpoint()
    keys, pairs, edges, short = ["group", "key"], [], [], SHORT
    while True:
        counts = rows.groupBy(*keys).agg(F.count("*").alias("members"))
        counted = rows.join(counts, keys).join(sketches, "id").checkpoint()
        pairs.append(short_pairs(counted.filter(F.col("members") <= min(short, BLOCK)), keys, percent))
        if short > BLOCK:
            pairs.append(block_pairs(counted.filter((F.col("members") > BLOCK) & (F.col("members") <= short)), keys, percent))
        long = counted.filter(F.col("members") > short)
        if not long.head(1):
            break
        short *= 2  # what remains is less alike, and the rounds grow with the logarithm of the longest list only
        weight = F.least(F.sum("members"), F.lit((1 << 31) - 1))
        weights = long.groupBy("group", "id").agg((F.shiftleft(weight, 32) + F.crc32(F.col("id").cast("string"))).alias("weight"))
        leaders = long.join(weights, ["group", "id"]).groupBy(*keys).agg(F.max_by("id", "weight").alias("leader"))
        led = long.join(leaders, keys).filter("id != leader").select("group", "id", "leader").distinct()
        compared = judged(led).withColumn("group", F.xxhash64("group", "leader")).checkpoint()
        edges.append(compared.filter("linked").select("id", "leader"))

        least = F.ceil(F.col("n") * percent / 100.0 - 1e-9)
        most = F.floor(F.col("common") * (100 + percent) / float(percent) + 1e-9) - F.col("n")
        sized = compared.select("group", "id", "n", "linked", least.alias("least"), most.alias("most")).join(sketches, "id")
        smaller = (sized.filter("NOT linked AND most >= least")
                   .select("group", "id", F.col("n").alias("size"), "sketch", F.explode(F.sequence("least", "most")).alias("n")))
        others = sized.select("group", "n", F.col("id").alias("leader"), F.col("sketch").alias("other"))
        alike = bits_apart(smaller["sketch"], others["other"]) <= most_apart(smaller["size"], others["n"], percent)
        met = smaller.join(others, (smaller["group"] == others["group"]) & (smaller["n"] == others["n"])
                           & (smaller["id"] != others["leader"]) & alike)
        pairs.append(met.select(F.least("id", "leader").alias("id"), F.greatest("id", "leader").alias("leader")))
        # In an order that puts what the leader lacks first, two similar sets share one of so many first elements,
        # or else only elements that the leader has too.
        first = (F.col("n") - F.ceil(F.col("n") * percent / 100.0 - 1e-9) + 1).cast("int")
        members = compared.select("group", "id", "n", "linked", F.explode(F.slice(F.sort_array("more"), 1, first)).alias("key"))
        rows = shared_lists(members, keys, "NOT all_linked").select("group", "key", "id", "n").checkpoint()
    direct = reduce(DataFrame.union, pairs).distinct().select(F.lit(0).cast("long").alias("group"), "id", "leader")
    edges.append(judged(direct).filter("linked").select("id", "leader"))
    return connected_components(reduce(DataFrame.union, edges), "id", "leader")
