"""Joins that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW_VALUES = 1 << 22  # that every executor can hold


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``left`` with the other columns of ``right``, joined on ``keys``, where null equals null."""
    other = right.select(*[F.col(k).alias(f"_other_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    return left.join(other, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys], how).drop(*[f"_other_{k}" for k in keys])


def stored_and_sent_if_small(table: DataFrame, values: int = FEW_VALUES) -> DataFrame:
    """``table`` stored; joins send it to the other side's rows, and don't move these, while it has few values.

    An array counts with its elements.
    """
    table = table.checkpoint()
    sizes = [F.size(f.name) if f.dataType.typeName() == "array" else F.lit(1) for f in table.schema.fields]
    held = table.agg(F.sum(sum(sizes, F.lit(0)).cast("long"))).first()[0] or 0
    return F.broadcast(table) if held <= values else table
