"""Clicks, reach and conversion with all subtotals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conversion_cube(clicks: DataFrame, dimensions: list[str]) -> DataFrame:
    """One row per combination of values of each subset of ``dimensions``.

    totals_over has a bit for every dimension that a row sums over, the last
    dimension's being 1; such a dimension is null. Clicks are reduced to one row per combination,
    and to one per combination and user or item, before the subtotals multiply them.
    """
    sums = ["clicks", "labelled_clicks", "purchases"]
    cells = clicks.groupBy(*dimensions).agg(F.count("*").alias("clicks"), F.count("is_trade").alias("labelled_clicks"),
                                            F.count_if(F.col("is_trade") == 1).alias("purchases"))
    level = F.grouping_id().cast("int").alias("totals_over")
    parts = [cells.cube(*dimensions).agg(level, *[F.sum(c).alias(c) for c in sums])]
    for name, key in (("users", "user_id"), ("items", "item_id")):
        parts.append(clicks.select(*dimensions, key).distinct().cube(*dimensions).agg(level, F.count_distinct(key).alias(name)))
    # a union, as a join would lose the rows in which a dimension is null
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    measures = ["clicks", "users", "items", "labelled_clicks", "purchases"]
    out = together.groupBy("totals_over", *dimensions).agg(*[F.max(c).alias(c) for c in measures])
    return out.withColumn("conversion", F.try_divide(F.col("purchases").cast("double"), F.col("labelled_clicks")))
