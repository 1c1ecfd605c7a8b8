"""From when until when an entity's attributes held their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = -1


def filled(level: str, item: str, day: str) -> Column:
    """The level, an unknown one replaced by that of the nearest earlier day that has one, else of the nearest later day."""
    known = F.when(F.col(level) != UNKNOWN, F.col(level))
    order = Window.partitionBy(item).orderBy(day)
    earlier = F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first(known, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return F.coalesce(earlier, later, F.lit(UNKNOWN))


def level_periods(clicks: DataFrame, levels: list[str], item: str = "item_id", day: str = "day_number") -> DataFrame:
    """One row per ``item`` and period in which none of its ``levels`` changed.

    A day's level is the maximum over its clicks. valid_to is the day before
    the next period, null for the last one; clicks are those within it. All
    clicks of an item and day become one row before anything is ordered.
    """
    order = Window.partitionBy(item).orderBy(day)
    days = clicks.groupBy(item, day).agg(*[F.max(c).alias(c) for c in levels], F.count("*").alias("clicks"))
    days = days.select(item, day, "clicks", *[filled(c, item, day).alias(c) for c in levels])
    now = F.struct(*levels)
    days = days.withColumn("_before", F.lag(now).over(order)).withColumn("_starts", F.when(F.col("_before").eqNullSafe(now), 0).otherwise(1))
    days = days.withColumn("_period", F.sum("_starts").over(order))
    periods = days.groupBy(item, "_period").agg(F.min(day).alias("_from"), *[F.max(c).alias(c) for c in levels], F.sum("clicks").alias("clicks"))
    ends = F.lead("_from").over(Window.partitionBy(item).orderBy("_period")) - 1
    return periods.select(item, F.date_from_unix_date("_from").alias("valid_from"), F.date_from_unix_date(ends).alias("valid_to"), *levels, "clicks")
