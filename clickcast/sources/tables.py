"""Parquet tables of the click log and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the click log in the order the score-set text files name them;
# the labelled table adds is_trade at the end.
CLICK_FIELDS: list[tuple[str, T.DataType]] = [
    ("instance_id", T.LongType()),
    ("item_id", T.LongType()),
    ("item_category_list", T.StringType()),
    ("item_property_list", T.StringType()),
    ("item_brand_id", T.LongType()),
    ("item_city_id", T.LongType()),
    ("item_price_level", T.IntegerType()),
    ("item_sales_level", T.IntegerType()),
    ("item_collected_level", T.IntegerType()),
    ("item_pv_level", T.IntegerType()),
    ("user_id", T.LongType()),
    ("user_gender_id", T.IntegerType()),
    ("user_age_level", T.IntegerType()),
    ("user_occupation_id", T.IntegerType()),
    ("user_star_level", T.IntegerType()),
    ("context_id", T.LongType()),
    ("context_timestamp", T.LongType()),
    ("context_page_id", T.IntegerType()),
    ("predict_category_property", T.StringType()),
    ("shop_id", T.LongType()),
    ("shop_review_num_level", T.IntegerType()),
    ("shop_review_positive_rate", T.DoubleType()),
    ("shop_star_level", T.IntegerType()),
    ("shop_score_service", T.DoubleType()),
    ("shop_score_delivery", T.DoubleType()),
    ("shop_score_description", T.DoubleType()),
]
CLICK_COLUMNS = [name for name, _ in CLICK_FIELDS]
LABEL = "is_trade"
CLICK_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLICK_FIELDS])
LABELLED_CLICK_SCHEMA = T.StructType(CLICK_SCHEMA.fields + [T.StructField(LABEL, T.IntegerType(), True)])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled click table as stored, repeats included, with declared types."""
    df = read_table(spark, data_dir, "ad_clicks")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in LABELLED_CLICK_SCHEMA.fields])


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """Keep one row per instance_id.

    Rows that share an instance_id are whole-row copies, so time and label add
    nothing to the key. With them in it, filters on either run before the
    rows are deduplicated and reach the scan. Only the columns that a query
    selects are shuffled.
    """
    return clicks.dropDuplicates(["instance_id", "context_timestamp", LABEL])


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log: ad_clicks with exact repeated rows kept once."""
    return dedupe_clicks(read_clicks(spark, data_dir))
