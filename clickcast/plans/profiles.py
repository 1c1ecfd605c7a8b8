"""Entity profile jobs and the profile feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import levels
from clickcast.functions.time import with_time_parts
from clickcast.operators import profiles as P
from clickcast.operators import rates as R
from clickcast.operators import sequence as S
from clickcast.operators.prepare import repair_sales_level
from clickcast.plans import inputs


def user_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, mean and min (named _avg) of the user's shop scores over all their clicks."""
    out = P.user_value_stats(inputs.log(spark, data_dir))
    return out.select("instance_id", *[f"{f}_{s}" for f in P.USER_SCORE_COLUMNS for s in ("max", "mean", "avg")])


def category_relative_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six levels relative to their mean within the first category."""
    out = P.category_relative_value(levels.with_category_levels(inputs.log(spark, data_dir)))
    return out.select("instance_id", *[c for f in P.RELATIVE_LEVEL_COLUMNS for c in (f"{f}_mean", f"portition_{f}")])


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes between the user's first and last click on the same category path."""
    return P.activity_span(inputs.log(spark, data_dir)).select("instance_id", "user_cate_period")


def shop_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category paths and items shown by the click's shop."""
    return P.shop_assortment(inputs.log(spark, data_dir)).select(
        "instance_id", "shop_countU_category", "shop_countU_item")


def shop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's price-level max, min, mean and its clickers' mean star level."""
    return P.shop_profile(inputs.log(spark, data_dir)).select(
        "instance_id", "shop_price_max", "shop_price_min", "shop_price_avg", "shop_clickuser_avgstar")


PROFILE_RATE_KEYS = ["shop_id", "item_brand_id", "user_star_level", "user_gender_id",
                     "user_occupation_id", "item_id", "user_age_level"]

PROFILE_COLUMNS = (
    [f"be_{k}_convert" for k in PROFILE_RATE_KEYS]
    + ["shop_countU_category", "shop_countU_item", "good_review_num"]
    + [f"{f}_{s}" for f in P.USER_SCORE_COLUMNS for s in ("max", "mean", "avg")]
    + ["shop_price_max", "shop_price_min", "shop_price_avg", "shop_clickuser_avgstar"]
    + [c for f in P.RELATIVE_LEVEL_COLUMNS for c in (f"{f}_mean", f"portition_{f}")]
    + ["user_cate_rank", "user_cate_period", "price_sale_rate", "sale_star_rate"]
)


# Columns of the stack that no profile feature reads; the two lists are most of a click's bytes.
UNPROFILED = ["item_property_list", "predict_category_property", "context_id", "context_page_id", "item_city_id",
              "show_time", "second_category"]


def profile_features(stack: DataFrame, rate_keys=PROFILE_RATE_KEYS) -> DataFrame:
    """The profile features of every click of ``stack`` (the sales level already repaired).

    Each family is its own aggregate-join; the results are combined with
    left joins on instance_id.
    """
    df = stack
    for key in rate_keys:
        df = R.leave_hour_out_rate(df, key, source=stack)
    df = P.shop_assortment(df, source=stack)
    df = levels.good_review_volume(df)
    df = P.user_value_stats(df, source=stack)
    df = P.shop_profile(df, source=stack)
    df = P.category_relative_value(df, source=stack)
    df = P.activity_span(df, source=stack)
    df = levels.level_ratios(df)
    ranks = S.sequence_features(stack, [S.path_percentile()])
    cols = [c for c in PROFILE_COLUMNS if c != "user_cate_rank"]
    return df.select("instance_id", *cols).join(ranks, "instance_id", "left").select(
        "instance_id", *PROFILE_COLUMNS)


def repaired_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log stacked with score set B, with time parts, category levels and
    the repaired sales level."""
    return repair_sales_level(inputs.enriched_stack(spark, data_dir))


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """39 profile features per click of the log and score set B, written as a table."""
    from clickcast.plans.counts import materialize
    stack = materialize(spark, repaired_stack(spark, data_dir).drop(*UNPROFILED), "profile-input")
    return materialize(spark, profile_features(stack), "profile-features")
