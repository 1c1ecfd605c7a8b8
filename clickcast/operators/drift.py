"""How far the clicks to score differ from the training clicks, attribute by attribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distribution_drift(rows: DataFrame, attributes: list[str], train: Column, score: Column) -> DataFrame:
    """One row per attribute: distinct values on both sides, unseen_share and distance.

    ``train`` and ``score`` say to which side a row belongs. All attributes
    are counted in one pass, as (attribute, value) pairs, so a hot value is
    reduced before it is shuffled. distance is half the sum of the absolute
    differences between the values' shares; unseen_share is the share of score
    rows whose value no training row has. Both come from whole numbers and are
    null if a side is empty. Null is a value.
    """
    every = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    counts = (rows.select(train.cast("int").alias("_train"), score.cast("int").alias("_score"), F.inline(every))
              .groupBy("attribute", "value").agg(F.sum("_train").alias("trained"), F.sum("_score").alias("scored")))
    totals = counts.groupBy("attribute").agg(F.sum("trained").alias("all_trained"), F.sum("scored").alias("all_scored"))

    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")
    apart = F.abs(whole("trained") * whole("all_scored") - whole("scored") * whole("all_trained"))
    sums = counts.join(totals, "attribute").groupBy("attribute", "all_trained", "all_scored").agg(
        F.count_if(F.col("trained") > 0).alias("train_values"), F.count_if(F.col("scored") > 0).alias("score_values"),
        F.sum(F.when(F.col("trained") == 0, F.col("scored")).otherwise(0)).alias("unseen"), F.sum(apart).alias("apart"))
    both = F.col("all_trained").cast("double") * F.col("all_scored")
    unseen = F.when(both > 0, F.try_divide(F.col("unseen").cast("double"), F.col("all_scored")))
    listed = rows.sparkSession.range(1).select(F.explode(F.array(*[F.lit(a) for a in attributes])).alias("attribute"))  # also of an empty table
    return listed.join(sums, "attribute", "left").select(
        "attribute", F.coalesce("train_values", F.lit(0)).alias("train_values"), F.coalesce("score_values", F.lit(0)).alias("score_values"),
        unseen.alias("unseen_share"), F.try_divide(F.col("apart").cast("double"), 2 * both).alias("distance"))
