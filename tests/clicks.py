"""Small click tables built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.sources.tables import LABELLED_CLICK_SCHEMA

# 2018-08-31 00:00 in UTC+8; the log's first second.
DAY31 = 1535644800
DAY = 86400

DEFAULTS = {
    "instance_id": 0, "item_id": 1, "item_category_list": "100;200;300", "item_property_list": "1;2;3",
    "item_brand_id": 7, "item_city_id": 8, "item_price_level": 5, "item_sales_level": 5,
    "item_collected_level": 5, "item_pv_level": 5, "user_id": 42, "user_gender_id": 1,
    "user_age_level": 1003, "user_occupation_id": 2002, "user_star_level": 3004, "context_id": 0,
    "context_timestamp": DAY31, "context_page_id": 4001, "predict_category_property": "-1", "shop_id": 9,
    "shop_review_num_level": 10, "shop_review_positive_rate": 0.99, "shop_star_level": 5010,
    "shop_score_service": 0.97, "shop_score_delivery": 0.97, "shop_score_description": 0.97, "is_trade": 0,
}


def local(day_offset: int, hour: int = 0, minute: int = 0, second: int = 0) -> int:
    """Epoch second of a local wall-clock time, ``day_offset`` days after day 31."""
    return DAY31 + day_offset * DAY + hour * 3600 + minute * 60 + second


def clicks(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = []
    for i, row in enumerate(rows):
        full = dict(DEFAULTS)
        full["instance_id"] = i + 1
        full["context_id"] = i + 1
        full.update(row)
        data.append(tuple(full[f.name] for f in LABELLED_CLICK_SCHEMA.fields))
    return spark.createDataFrame(data, LABELLED_CLICK_SCHEMA)
