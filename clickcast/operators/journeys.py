"""Paths of users through the clicks: what led to a purchase, and where shoppers go next.

The clicks of a very active user are ordered day by day only, and what one day
hands to the next comes from one row per user and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.operators.history import SECONDS_PER_DAY, running
from clickcast.operators.joins import join_null_safe


def in_order(clicks: DataFrame) -> DataFrame:
    """``clicks`` with _at, their place in time (equal seconds by instance_id), and _day."""
    return clicks.withColumns({"_at": F.struct("context_timestamp", "instance_id"), "_day": F.floor(F.col("context_timestamp") / SECONDS_PER_DAY)})


def purchase_journeys(clicks: DataFrame, keys: list[str]) -> DataFrame:
    """``clicks`` with journey: how many purchases of the same ``keys`` came before.

    A purchase ends its journey, so the clicks of one are those since the
    purchase before. Null is a value of a key, and a click without a label is
    one without a purchase.
    """
    within = [*keys, "_day"]
    rows = in_order(clicks).withColumn("_bought", F.coalesce((F.col("is_trade") == 1).cast("long"), F.lit(0)))
    days = rows.groupBy(*within).agg(F.sum("_bought").alias("_bought"))
    days = days.select(*within, running(F.sum, "_bought", keys, "_day").alias("_of_days"))
    rows = rows.withColumn("_same_day", running(F.sum, "_bought", within, "_at"))
    journey = F.coalesce("_same_day", F.lit(0)) + F.coalesce("_of_days", F.lit(0))
    return join_null_safe(rows, days, within).withColumn("journey", journey).drop("_at", "_day", "_same_day", "_of_days", "_bought")


def purchase_credit(clicks: DataFrame, keys: list[str], party: str = "shop_id") -> DataFrame:
    """Per ``party`` with a click in a journey that ended in a purchase: purchases, assists and credit.

    purchases are the journeys that ended there, assists those that ended
    elsewhere, and credit is its share of each journey's clicks, summed.
    """
    journey = [*keys, "journey"]
    parts = (purchase_journeys(clicks, keys).groupBy(*journey, party)
             .agg(F.count("*").alias("clicks"), F.count_if(F.col("is_trade") == 1).alias("closed")))
    ended = parts.groupBy(*journey).agg(F.sum("clicks").alias("all_clicks"), F.sum("closed").alias("ended")).filter("ended = 1").drop("ended")
    return (join_null_safe(parts, ended, journey, "inner").groupBy(party)
            .agg(F.sum("closed").alias("purchases"), F.count_if(F.col("closed") == 0).alias("assists"),
                 F.sum(F.col("clicks") / F.col("all_clicks")).alias("credit")))


def moves(clicks: DataFrame, gap: int = 900) -> DataFrame:
    """(user_id, item_id, next_item_id) for each click that the user's next one follows on another item within ``gap`` seconds.

    ``gap`` is at most a day, so the next click is one of the same day or the first of the day after.
    """
    if not 0 <= gap <= SECONDS_PER_DAY:
        raise ValueError("gap must be between 0 and a day")
    within = ["user_id", "_day"]
    rows = in_order(clicks.filter("user_id IS NOT NULL").select("user_id", "item_id", "instance_id", "context_timestamp"))
    rows = rows.select(*within, "item_id", F.struct("_at", "item_id").alias("_click"))
    first = rows.groupBy("user_id", (F.col("_day") - 1).alias("_day")).agg(F.min("_click").alias("_tomorrow"))
    today = F.lead("_click").over(Window.partitionBy(*within).orderBy("_click"))
    then = F.coalesce("_today", "_tomorrow")
    rows = rows.withColumn("_today", today).join(first, within, "left").withColumn("_next", then)
    soon = F.col("_next._at.context_timestamp") - F.col("_click._at.context_timestamp") <= gap
    return rows.filter(soon & (F.col("_next.item_id") != F.col("item_id"))).select("user_id", "item_id", F.col("_next.item_id").alias("next_item_id"))


def next_items(clicks: DataFrame, gap: int = 900, most: int = 10) -> DataFrame:
    """The ``most`` items that most users moved on to from each item, with users, moves and share of the item's moves."""
    pairs = (moves(clicks, gap).groupBy("item_id", "next_item_id", "user_id").agg(F.count("*").alias("moves"))
             .groupBy("item_id", "next_item_id").agg(F.count("*").alias("users"), F.sum("moves").alias("moves")))
    left = pairs.groupBy("item_id").agg(F.sum("moves").alias("_all"))
    order = Window.partitionBy("item_id").orderBy(F.desc("users"), F.desc("moves"), "next_item_id")
    first = pairs.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= most)
    return first.join(left, "item_id").select("item_id", "position", "next_item_id", "users", "moves", (F.col("moves") / F.col("_all")).alias("share"))
