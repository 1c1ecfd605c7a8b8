"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node u with its smallest neighbour or itself (least), joined to its neighbours v."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").withColumn("least", F.least("least", "u"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node reachable.

    Each round ties the neighbours of a node to the smallest among them, first
    the larger ones, then the smaller ones, so the rounds grow with the
    logarithm of a component's width. Repeated links and loops are allowed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.union(edges.filter("u = v")).distinct()
        small = _to_smallest(large)
        edges = (small.select(F.explode(F.array("v", "u")).alias("u"), F.col("least").alias("v"))
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
