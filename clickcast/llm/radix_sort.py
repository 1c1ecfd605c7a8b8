"""A distributed sort that gives every row its rank: stable counting passes over the digits of a key.

The passes go from the last digit to the first. In each, a row's place is the
number of rows with smaller digits, plus those with its own digit in earlier
blocks, plus its place among those in its block. A block is a run of places,
so no task ever holds more than one block, whatever the values are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.session import ensure_checkpoint_dir

DIGIT_BITS = 11
BLOCK_BITS = 17


def digits(key: Column, low: int, high: int) -> list[Column]:
    """The digits of a whole number between ``low`` and ``high``, last one first; none if these are equal."""
    if high - low < 1 << 63:
        value, bits = key - F.lit(low), (high - low).bit_length()
    else:
        value, bits = key.bitwiseXOR(F.lit(-1 << 63)), 64  # as unsigned numbers, negative values come first
    return [F.shiftrightunsigned(value, shift).bitwiseAND((1 << DIGIT_BITS) - 1) for shift in range(0, bits, DIGIT_BITS)]


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with the places that a stable sort by ``digit`` gives them."""
    rows = rows.withColumns({"_digit": digit, "_block": F.shiftright("place", BLOCK_BITS)})
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_rows"))
    totals = counts.groupBy("_digit").agg(F.sum("_rows").alias("_all"))  # one row for each value of a digit
    starts = totals.select("_digit", (F.sum("_all").over(Window.orderBy("_digit")) - F.col("_all")).alias("_start"))
    earlier = F.sum("_rows").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_rows")
    offsets = counts.withColumn("_earlier", earlier).join(starts, "_digit").select("_digit", "_block", (F.col("_start") + F.col("_earlier")).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("place")) - 1
    return (rows.withColumn("_within", within).join(offsets, ["_digit", "_block"])
            .withColumn("place", F.col("_offset") + F.col("_within")).drop("_digit", "_block", "_offset", "_within"))


def with_rank(rows: DataFrame, keys: list[str], rank_col: str = "rank") -> DataFrame:
    """``rows`` with their rank from 1 when sorted by ``keys``, non-null whole-number columns, all ascending.

    Rows that are equal in all keys get ranks next to each other, in any order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    ends = rows.agg(*[f(F.col(k).cast("long")) for k in keys for f in (F.min, F.max)]).first()
    if ends[0] is None:
        return rows.withColumnRenamed("place", rank_col)  # there are no rows
    passes = [d for i in reversed(range(len(keys))) for d in digits(F.col(keys[i]).cast("long"), ends[2 * i], ends[2 * i + 1])]
    for digit in passes or [F.lit(0)]:  # equal rows need one pass too, to close the gaps between their places
        rows = counting_pass(rows, digit).checkpoint()
    return rows.withColumn(rank_col, F.col("place") + 1).drop("place")
