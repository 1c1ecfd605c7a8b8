"""Preparing the click log: stacking, cleaning, derived columns, splits and order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.config import DEFAULT_CONFIG, ClickLogConfig
from clickcast.functions.levels import sales_per_view, with_category_levels
from clickcast.functions.time import calendar_flags, with_time_parts


def union_logs(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union-all by column name; rows without a label column get a null label."""
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def repair_sales_level(df: DataFrame, item: str = "item_id", day: str = "day_number",
                       column: str = "item_sales_level") -> DataFrame:
    """Replace every sales level by its (item, day) maximum, so a stray -1 is
    overwritten and -1 survives only when the whole group is -1."""
    daily_max = df.groupBy(item, day).agg(F.max(column).alias("_repaired"))
    return (df.join(daily_max, [item, day], "left")
            .withColumn(column, F.col("_repaired").cast("int")).drop("_repaired"))


def enrich(df: DataFrame, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Time parts, target-day flag and category levels."""
    return with_category_levels(calendar_flags(with_time_parts(df, cfg=cfg), cfg))


def prepare_click_log(log: DataFrame, unlabelled: DataFrame, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stack labelled and score clicks; derive local time parts, the target-day
    flag, category levels, the repaired sales level and sales per view."""
    stacked = union_logs(log, unlabelled)
    out = repair_sales_level(enrich(stacked, cfg))
    return out.withColumn("item_sales_devide_item_pv_level",
                          sales_per_view(F.col("item_sales_level"), F.col("item_pv_level")))


def train_score_role(df: DataFrame, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """role = 'score' for unlabelled rows, 'train' for labelled rows off the
    excluded day; labelled rows of the excluded day are dropped (they still
    feed every feature computed before this split)."""
    role = (F.when(F.col("is_trade").isNull(), F.lit("score"))
            .when(F.col("day") != cfg.excluded_train_day, F.lit("train")))
    return df.withColumn("role", role).filter(F.col("role").isNotNull())


def sample_weight(df: DataFrame, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn("weight", F.when(F.col("day") == cfg.target_day, F.lit(cfg.target_day_weight))
                         .otherwise(F.lit(cfg.other_day_weight)))


def period_filter(df: DataFrame, days=None, hour_cutoff: int | None = None,
                  excluded_weekday: int | None = None) -> DataFrame:
    """Rows whose day is in ``days``, whose hour is below ``hour_cutoff`` and
    whose weekday is not ``excluded_weekday``; each test is skipped when None."""
    cond = F.lit(True)
    if days is not None:
        cond = cond & F.col("day").isin(*days)
    if hour_cutoff is not None:
        cond = cond & (F.col("hour") < hour_cutoff)
    if excluded_weekday is not None:
        cond = cond & (F.col("weekday") != excluded_weekday)
    return df.filter(cond)


def seeded_positions(df: DataFrame, seed: int, key: str = "instance_id", bits: int = 14) -> DataFrame:
    """(key, position): a reproducible permutation 1..n of the distinct keys.

    Each key gets a 64-bit hash of (seed, key); positions follow that hash,
    ties broken by the key, so they depend on neither input order nor
    partitioning. The hash range is cut into 2^``bits`` equal
    buckets; bucket sizes give each bucket's offset, and the
    position is the offset plus the row number inside the bucket, so no step
    sorts all keys in one task.
    """
    keys = df.select(key).distinct().withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    # Arithmetic shift keeps the top bits; adding 2^(bits-1) makes buckets 0..2^bits-1.
    keys = keys.withColumn("_bucket", (F.shiftright(F.col("_h"), 64 - bits) + F.lit(1 << (bits - 1))).cast("int"))
    sizes = keys.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size"))
                           .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_h", key)
    return (keys.join(F.broadcast(offsets), "_bucket")
            .select(key, (F.col("_offset") + F.row_number().over(within)).cast("bigint").alias("position")))
