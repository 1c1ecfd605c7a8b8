"""Whether the clicks to score still look like the training clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.drift import distribution_drift
from clickcast.operators.prepare import train_score_role
from clickcast.plans import inputs

ATTRIBUTES = ["user_id", "item_id", "shop_id", "item_brand_id", "item_city_id", "item_price_level", "item_sales_level", "item_collected_level",
              "item_pv_level", "user_gender_id", "user_age_level", "user_occupation_id", "user_star_level", "context_page_id",
              "shop_review_num_level", "shop_star_level", "first_category"]


def train_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute, how far the clicks to score differ from the training clicks, and how many hold unseen values."""
    rows = train_score_role(inputs.enriched_stack(spark, data_dir))
    return distribution_drift(rows, ATTRIBUTES, F.col("role") == "train", F.col("role") == "score")
