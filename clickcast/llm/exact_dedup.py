"""Exact duplicates of long documents by recipes of chunks.

A text is cut into chunks at places that its own content defines. Each chunk
is known by a 128-bit identifier, and each document by the ordered list of its
chunks' identifiers. Only the distinct chunks move, once, to verify that no
two of them share an identifier; documents are then compared by their short
lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that isn't one single space already.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# At least 1,024 characters up to the first sentence end, or 8,192 where there is none.
CHUNK = r"(?s).{1024,8192}?(?<=[.!?] )|.{1,8192}"


def normal_space(text: Column) -> Column:
    """``text`` with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def identifiers(chunk: Column) -> list[Column]:
    """Two 64-bit hashes of a chunk with different seeds."""
    return [F.xxhash64(chunk), F.xxhash64(F.lit(1), chunk)]


def verify_chunks(texts: DataFrame, text_col: str) -> None:
    """Compare all distinct chunks; raise ValueError if different ones share an identifier."""
    chunks = texts.select(F.explode(F.regexp_extract_all(text_col, F.lit(CHUNK), F.lit(0))).alias("chunk"))
    first, second = identifiers(F.col("chunk"))
    known = chunks.select("chunk", first.alias("a"), second.alias("b")).groupBy("a", "b", "chunk").agg(F.count("*"))
    if known.groupBy("a", "b").count().filter("count > 1").head(1):
        raise ValueError("different chunks share an identifier")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after every run of white space becomes one
    space; null counts as empty. keep_id is the smallest id among equal texts.
    A repeated id counts as often as it occurs.
    """
    texts = docs.select(F.col(id_col), normal_space(F.col(text_col)).alias("text"))
    verify_chunks(texts, "text")
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    recipe = F.flatten(F.transform(chunks, lambda c: F.array(*identifiers(c))))
    recipes = texts.select(id_col, recipe.alias("recipe"), F.sha2("text", 256).alias("text_sha256"))
    groups = (recipes.groupBy("recipe").agg(F.min(id_col).alias("first_id"), F.count("*").alias("copies"))
              .filter("copies > 1"))
    return (recipes.join(groups, "recipe", "left")
            .select(id_col, F.coalesce("first_id", id_col).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    (F.col(id_col) == F.coalesce("first_id", id_col)).alias("kept"), "text_sha256"))
