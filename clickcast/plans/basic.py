"""Per-click column jobs, log preparation, splits and ingest of score set B.

Each function takes ``(spark, data_dir)``, reads the parquet tables under
``data_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.config import DEFAULT_CONFIG
from clickcast.functions import levels
from clickcast.operators import prepare as prep
from clickcast.operators.rates import attach_lookup as attach
from clickcast.plans import inputs
from clickcast.session import fresh_folder
from clickcast.sources.click_text import ingest_click_lines, read_click_lines
from clickcast.sources.tables import CLICK_COLUMNS, LABEL, read_table


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall-clock time, weekday (Monday 0), hour and day of month per click."""
    return inputs.enriched_log(spark, data_dir).select("instance_id", "show_time", "weekday", "hour", "day")


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-day flag and a weekend flag counting Monday and Sunday as the weekend."""
    df = inputs.log(spark, data_dir)
    from clickcast.functions.time import calendar_flags as flags, with_time_parts
    return flags(with_time_parts(df, show_time=False), weekend_days=(0, 6)).select(
        "instance_id", "is_eleven", "is_weekend")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second category below the root of the category path."""
    return levels.with_category_levels(inputs.log(spark, data_dir)).select(
        "instance_id", "first_category", "second_category")


def _repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickcast.functions.time import with_time_parts
    return prep.repair_sales_level(with_time_parts(inputs.log(spark, data_dir), show_time=False))


def repair_sales_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's sales level replaced by its item's maximum that day."""
    return _repaired(spark, data_dir).select("instance_id", "item_sales_level")


def sales_per_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired sales level / (page-view level + 1)."""
    return _repaired(spark, data_dir).select(
        "instance_id",
        levels.sales_per_view(F.col("item_sales_level"), F.col("item_pv_level"))
        .alias("item_sales_devide_item_pv_level"))


def level_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per sales level and sales per shop star level; -1 when sales is unknown."""
    return levels.level_ratios(inputs.log(spark, data_dir)).select(
        "instance_id", "price_sale_rate", "sale_star_rate")


def score_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop rates and scores mapped to eleven buckets near the top of their range."""
    return levels.score_buckets(inputs.log(spark, data_dir)).select(
        "instance_id", *[f"{c}_bucket" for c in levels.SHOP_SCORE_COLUMNS])


def good_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales level times positive review rate."""
    return levels.good_review_volume(inputs.log(spark, data_dir)).select("instance_id", "good_review_num")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment weight lookup with whole-row repeats removed."""
    return read_table(spark, data_dir, "segment_weights").select(
        "segment_kind", "segment_value", "property_id", "weight").dropDuplicates()


def attach_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender weight of each click's first property; -1 where no weight row matches."""
    weights = (read_table(spark, data_dir, "segment_weights")
               .filter(F.col("segment_kind") == "gender")
               .select(F.col("segment_value").alias("user_gender_id"),
                       F.col("property_id").alias("first_property"), "weight"))
    clicks = inputs.log(spark, data_dir).select(
        "instance_id", "user_gender_id",
        F.get(F.split(F.col("item_property_list"), ";"), 0).try_cast("bigint").alias("first_property"))
    return attach(clicks, weights, ["user_gender_id", "first_property"], {"weight": -1.0}).select(
        "instance_id", "weight")


def read_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid score-set-B line, with file and line number."""
    return read_click_lines(read_table(spark, data_dir, "click_text"))


def ingest_click_text_to(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write typed clicks and quarantined lines as parquet tables under ``out_dir``."""
    typed, quarantine = ingest_click_lines(lines)
    typed.write.mode("overwrite").parquet(f"{out_dir}/clicks")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return f"{out_dir}/clicks", f"{out_dir}/quarantine"


def ingest_click_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse score-set-B lines, write typed rows and quarantine, return the typed table."""
    out = fresh_folder(spark, "ingest-click-text")
    clicks_path, _ = ingest_click_text_to(read_table(spark, data_dir, "click_text"), out)
    return spark.read.parquet(clicks_path).select(*CLICK_COLUMNS)


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad_clicks row as given plus every score-set-B row with a null label."""
    from clickcast.sources.tables import read_clicks
    return prep.union_logs(read_clicks(spark, data_dir), inputs.score_set_b(spark, data_dir)).select(
        *CLICK_COLUMNS, LABEL)


PREPARED_COLUMNS = ["instance_id", "show_time", "weekday", "hour", "day", "is_eleven", "first_category",
                    "second_category", "item_sales_level", "item_sales_devide_item_pv_level", "is_trade"]


def prepare_click_log_to(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    inputs.prepared(spark, data_dir).select(*PREPARED_COLUMNS).write.mode("overwrite").parquet(out_dir)
    return out_dir


def prepare_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked log with time parts, flag, category levels, repaired sales and sales per view,
    written as a table and read back."""
    path = prepare_click_log_to(spark, data_dir, fresh_folder(spark, "prepared-click-log"))
    return spark.read.parquet(path)


def train_score_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """role 'train' or 'score' per click; labelled clicks of the excluded day are left out."""
    return prep.train_score_role(inputs.prepared(spark, data_dir)).select("instance_id", "day", "role")


def sample_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight: 1 on the target day, 0.8 otherwise."""
    train = prep.train_score_role(inputs.prepared(spark, data_dir)).filter(F.col("role") == "train")
    return prep.sample_weight(train).select("instance_id", "weight")


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """History clicks of days 31 and 1-6, before noon, not on a Monday."""
    df = inputs.enriched_log(spark, data_dir)
    return prep.period_filter(df, days=DEFAULT_CONFIG.history_days, hour_cutoff=12,
                              excluded_weekday=0).select("instance_id", "day", "hour", "weekday")


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible permutation of the clicks from seed 12."""
    return prep.seeded_positions(inputs.log(spark, data_dir), DEFAULT_CONFIG.shuffle_seed)
