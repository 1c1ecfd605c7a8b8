"""Shards of near-equal size that never separate equal texts.

Groups of equal texts are ordered by hash and summed into a fixed number of
units, so what the driver sees doesn't grow with the data. The smallest shard
capacity that ``shards`` contiguous runs of units can keep is found by binary
search with a greedy check, and the runs are cut under it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.session import ensure_checkpoint_dir

UNITS = 1 << 16
SPREAD = 256


def fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    """Whether ``shards`` greedy runs of units hold everything. ends: running sums of the unit sizes."""
    done = 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, done + capacity, side="right"))
        if at == len(ends):
            return True
        done = int(ends[at - 1]) if at else 0
    return False


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least possible size of the largest of ``shards`` contiguous runs of ``sizes``."""
    if not len(sizes):
        return 0
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, shards, middle) else (middle + 1, high)
    return low


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit: contiguous runs, none above the smallest capacity.

    Of the cuts that keep it, each one is taken that comes closest to an even
    share of what is left, so that the last shard isn't the one that is short.
    """
    capacity, ends = smallest_capacity(sizes, shards), np.concatenate([[0], np.cumsum(sizes)])
    earliest = [len(sizes)]  # the first unit from which the last 0, 1, 2 ... shards can hold the rest
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    owner, start = np.zeros(len(sizes), dtype=np.int64), 0
    for shard in range(shards):
        left = shards - shard - 1
        most = int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1
        even = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        near = int(np.searchsorted(ends, even))
        if near > start and even - ends[near - 1] < ends[min(near, len(sizes))] - even:
            near -= 1
        stop = min(max(near, earliest[left], start), most)
        owner[start:stop], start = shard, stop
    return owner


def shard_by_bytes(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, size, text_crc32, shard and slot.

    size is the text's UTF-8 bytes plus 8 for the id; a null text counts as
    empty. Equal texts share a shard. Slots are gapless from 0 within a
    shard; repeated ids get slots of their own. An empty table gives no rows.
    A group of equal texts larger than an even share makes its shard as large
    as the group.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(UNITS)).cast("int").alias("unit"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(SPREAD)).cast("int").alias("cell")).checkpoint()
    cells = rows.groupBy("unit", "cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).checkpoint()

    units = cells.groupBy("unit").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).toPandas()
    units = units.sort_values("unit", ignore_index=True)
    units["shard"] = minimax_cuts(units["bytes"].to_numpy(dtype=np.int64), shards)
    units["first_slot"] = units.groupby("shard")["rows"].cumsum() - units["rows"]
    plan = spark.createDataFrame(units[["unit", "shard", "first_slot"]], "unit int, shard int, first_slot long")

    before = Window.partitionBy("unit").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
              .join(F.broadcast(plan), "unit")
              .select("unit", "cell", "shard", (F.col("first_slot") + F.col("before")).alias("start")))
    within = Window.partitionBy("unit", "cell").orderBy(id_col)
    return (rows.withColumn("rank", F.row_number().over(within)).join(starts, ["unit", "cell"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot")))
