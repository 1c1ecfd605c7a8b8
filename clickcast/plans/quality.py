"""Data quality report, approximate reach and activity, and day-by-day count merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.config import DEFAULT_CONFIG, ClickLogConfig
from clickcast.plans import inputs
from clickcast.session import fresh_folder
from clickcast.sources.tables import read_clicks

REPORT_FIELDS = ["total_rows", "distinct_rows", "repeated_rows", "conflicting_ids", "unlabelled_rows",
                 "bad_labels", "sales_unknown", "brand_unknown", "out_of_span", "users", "items", "shops"]
REPORT_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in REPORT_FIELDS])


class ClickLogValidationError(ValueError):
    pass


def row_versions(clicks: DataFrame) -> DataFrame:
    """(instance_id, versions): how many different rows share the id.

    Rows are told apart by a hash of their values and of which are null, so only ids and hashes move.
    """
    values = F.xxhash64(*clicks.columns, *[F.col(c).isNull() for c in clicks.columns])
    rows = clicks.select("instance_id", values.alias("row")).distinct()
    return rows.groupBy("instance_id").agg(F.count(F.lit(1)).alias("versions"))


def quality_report(clicks: DataFrame, cfg: ClickLogConfig = DEFAULT_CONFIG) -> dict[str, int]:
    """Counts of rows, repeats, conflicting keys, sentinels, unlabelled rows and
    out-of-span timestamps. Three aggregations; only scalars reach the driver."""
    totals = clicks.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_trade").isNull()).alias("unlabelled_rows"),
        F.count_if(F.col("is_trade").isNotNull() & ~F.col("is_trade").isin(0, 1)).alias("bad_labels"),
        F.count_if(F.col("item_sales_level") == -1).alias("sales_unknown"),
        F.count_if(F.col("item_brand_id") == -1).alias("brand_unknown"),
        F.count_if(~F.col("context_timestamp").between(cfg.span_start, cfg.span_end)).alias("out_of_span"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("item_id").alias("items"),
        F.countDistinct("shop_id").alias("shops"),
    ).first().asDict()
    keys = row_versions(clicks).agg(F.sum("versions").alias("distinct_rows"),
                      F.count_if(F.col("versions") > 1).alias("conflicting_ids")).first()
    report = dict(totals)
    report["distinct_rows"] = int(keys["distinct_rows"] or 0)
    report["conflicting_ids"] = int(keys["conflicting_ids"] or 0)
    report["repeated_rows"] = int(report["total_rows"]) - report["distinct_rows"]
    return {k: int(report[k] or 0) for k in REPORT_FIELDS}


def validate_click_log(report: dict[str, int]) -> None:
    if report["bad_labels"] or report["conflicting_ids"]:
        raise ClickLogValidationError(
            f"click log failed validation: {report['bad_labels']} bad labels, "
            f"{report['conflicting_ids']} ids with conflicting rows")


def click_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of ad_clicks as given; fails on bad labels or conflicting ids."""
    report = quality_report(read_clicks(spark, data_dir))
    validate_click_log(report)
    return spark.createDataFrame([tuple(report[n] for n in REPORT_FIELDS)], REPORT_SCHEMA)


def approx_shop_reach(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per (shop, day): HyperLogLog++ estimate of distinct users (relative standard
    error ``rsd``) and the exact click count.

    A sketch takes some kilobytes. So clicks are dealt out by shop and day
    first, one row per user, and no task holds sketches of more than its own shops.
    """
    log = inputs.enriched_log(spark, data_dir)
    users = log.groupBy("shop_id", "day", "user_id").agg(F.count(F.lit(1)).alias("clicks")).repartition("shop_id", "day")
    return (users.groupBy("shop_id", "day")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_approx"),
                 F.sum("clicks").alias("clicks"))
            .select("shop_id", F.col("day").cast("int"), "users_approx", "clicks"))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per day: active users and approximate 50/90/99th percentiles of clicks per user.

    ``percentile_approx`` keeps a mergeable summary per partition, so the day
    never has to be gathered in one task; its rank error is 1 / accuracy.
    """
    log = inputs.enriched_log(spark, data_dir)
    per_user = log.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("clicks"))
    q = F.percentile_approx("clicks", [0.5, 0.9, 0.99], accuracy)
    return (per_user.groupBy("day")
            .agg(F.count(F.lit(1)).alias("active_users"), q.alias("q"))
            .select(F.col("day").cast("int"), "active_users",
                    F.col("q")[0].cast("bigint").alias("q50"),
                    F.col("q")[1].cast("bigint").alias("q90"),
                    F.col("q")[2].cast("bigint").alias("q99")))


MERGE_KEYS = ["user_id", "shop_id", "item_id", "item_brand_id", "item_city_id"]


def daily_key_counts(day_rows: DataFrame, keys=MERGE_KEYS) -> DataFrame:
    """(day, key_name, key_value, clicks, buys) of one or more days' rows."""
    pairs = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("bigint").alias("key_value"))
                      for k in keys])
    return (day_rows.select("day_number", "day", "is_trade", F.explode(pairs).alias("kv"))
            .groupBy("day_number", "day", "kv.key_name", "kv.key_value")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.sum(F.coalesce(F.col("is_trade"), F.lit(0))).cast("bigint").alias("buys")))


def merge_day(log: DataFrame, day_number: int, table_path: str, cfg: ClickLogConfig = DEFAULT_CONFIG) -> None:
    """Recount one local date and replace that date's partition of the stored table.

    The date is also given as a range of timestamps, by which the scan skips
    files and row groups of other days.
    """
    start = day_number * 86400 - cfg.utc_offset_seconds
    counts = daily_key_counts(log.filter(F.col("context_timestamp").between(start, start + 86399)))
    spark = log.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        counts.write.mode("overwrite").partitionBy("day_number").parquet(table_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def log_days(log: DataFrame) -> list[int]:
    """The local dates (days since the epoch) present in the log, one per day of its span."""
    return [r["day_number"] for r in log.select("day_number").distinct().orderBy("day_number").collect()]


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        F.col("day").cast("int"), "key_name", "key_value", "clicks", "buys")


def daily_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-key counts merged into a stored table one day at a time."""
    log = inputs.enriched_log(spark, data_dir).select("context_timestamp", "day_number", "day", "is_trade", *MERGE_KEYS)
    table = fresh_folder(spark, "daily-counts")
    for day in log_days(log):
        merge_day(log, day, table)
    return read_daily_counts(spark, table)
