"""Conversion-rate jobs, the hourly rate feature table and prior fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickcast.config import DEFAULT_CONFIG
from clickcast.operators import rates as R
from clickcast.plans import inputs
from clickcast.sources.tables import read_table


def leave_hour_out_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item's morning conversion rate that day, leaving out the click's own morning hour."""
    return R.leave_hour_out_rate(inputs.enriched_log(spark, data_dir), "item_id").select(
        "instance_id", "be_item_id_convert")


def holdout_hour_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leave-hour-out rate with an 11:00 cutoff on the target day."""
    return R.holdout_hour_rate(inputs.enriched_log(spark, data_dir), "item_id").select(
        "instance_id", "be_item_id_convert")


def bucket_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item conversion per day and half day, with pseudo-counts on the target day's 11 o'clock half."""
    return R.bucket_rate(inputs.enriched_log(spark, data_dir), "item_id")


def attach_bucket_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's half hour of the day and its item's conversion rate in it."""
    return R.attach_bucket_rate(inputs.enriched_log(spark, data_dir), "item_id").select("instance_id", "half", "be_item_id_convert")


def history_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For target-day clicks: the item's buys, clicks and rate over the earlier days."""
    return R.history_rate(inputs.enriched_log(spark, data_dir), "item_id").select(
        "instance_id", "sliding_2d_be_item_id_buy", "sliding_2d_be_item_id_click", "be_item_id_convert")


def leave_weekday_out_pair_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-shop pair's buys, clicks and rate on other weekdays, counts scaled by a divisor."""
    divisors = read_table(spark, data_dir, "weekday_divisors")
    p = "sliding_2d_user_id_shop_id"
    return R.leave_weekday_out_pair_rate(inputs.enriched_log(spark, data_dir), divisors).select(
        "instance_id", f"{p}_buy", f"{p}_click", f"{p}_convert")


def scoring_pair_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For clicks to score: the user-shop pair's labelled history, counts scaled by Monday's divisor."""
    divisors = read_table(spark, data_dir, "weekday_divisors")
    p = "sliding_2d_user_id_shop_id"
    return R.scoring_pair_rate(inputs.enriched_log(spark, data_dir), divisors).select(
        "instance_id", f"{p}_buy", f"{p}_click", f"{p}_convert")


def smoothed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item's history conversion rate smoothed by a Beta(1, 9) prior."""
    return R.smoothed_rate(inputs.enriched_log(spark, data_dir), "item_id", 1.0, 9.0,
                           name="smoothed_item_id_rate").select("instance_id", "smoothed_item_id_rate")


PRIOR_SCHEMA = T.StructType([
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("items", T.LongType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
])


def fit_rate_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Beta prior of item conversion over labelled clicks."""
    fit = R.fit_beta_prior(inputs.log(spark, data_dir), "item_id")
    return spark.createDataFrame([(fit.alpha, fit.beta, fit.items, fit.iterations, fit.converged)], PRIOR_SCHEMA)


def prior_days_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item's maximum sales level over all earlier days, 999 without one."""
    return R.prior_days_max(inputs.enriched_log(spark, data_dir), "item_id", "item_sales_level").select(
        "instance_id", "yesterday_max_item_sales_level")


def shop_prior_days_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's maximum review-count level over all earlier days, 999 without one."""
    return R.prior_days_max(inputs.enriched_log(spark, data_dir), "shop_id", "shop_review_num_level").select(
        "instance_id", "yesterday_max_shop_review_num_level")


HOURLY_RATE_KEYS = ["shop_id", "item_brand_id", "user_star_level", "user_gender_id", "user_occupation_id",
                    "item_id", "user_age_level", "item_collected_level", "item_pv_level", "item_price_level",
                    "item_sales_level"]


def hourly_rate_features(stack: DataFrame, keys=HOURLY_RATE_KEYS, holdout: bool = False,
                         cfg=DEFAULT_CONFIG) -> DataFrame:
    """Leave-own-hour-out morning rates for each key (the target day's last morning
    hour held out when ``holdout``)."""
    df = stack
    for key in keys:
        rate = R.holdout_hour_rate if holdout else R.leave_hour_out_rate
        df = rate(df, key, cfg, source=stack)
    return df.select("instance_id", *[f"be_{k}_convert" for k in keys])


def hourly_rate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven leave-hour-out rates per click of the log and score set B, written as a table."""
    from clickcast.plans.counts import materialize
    from clickcast.plans.profiles import repaired_stack
    stack = materialize(spark, repaired_stack(spark, data_dir).select(
        "instance_id", "day_number", "day", "hour", "is_trade", *HOURLY_RATE_KEYS), "hourly-rate-input")
    return materialize(spark, hourly_rate_features(stack), "hourly-rate-features")
