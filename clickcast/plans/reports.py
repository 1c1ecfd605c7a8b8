"""Jobs for those who read results: conversion, attribution, suggestions and item levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions.levels import with_category_levels
from clickcast.functions.time import with_time_parts
from clickcast.operators.journeys import next_items, purchase_credit
from clickcast.operators.periods import level_periods
from clickcast.operators.reports import conversion_cube
from clickcast.plans import inputs
from clickcast.session import fresh_folder, stored_for_now

LEVELS = ["item_price_level", "item_sales_level", "item_collected_level", "item_pv_level"]
DIMENSIONS = ["day", "first_category", "user_gender_id", "user_age_level"]


def conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, reach and conversion by day, first category, gender and age, with every subtotal."""
    clicks = inputs.enriched_stack(spark, data_dir).select(*DIMENSIONS, "user_id", "item_id", "is_trade")
    folder = fresh_folder(spark, "conversion-report")
    with stored_for_now(clicks, "report-clicks") as stored:
        conversion_cube(stored, DIMENSIONS).write.parquet(folder)
    return spark.read.parquet(folder)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, the purchases it closed, those it helped to, and its share of the clicks that led to them.

    A journey is what a user clicked in one first category since the last purchase there.
    """
    return purchase_credit(with_category_levels(inputs.log(spark, data_dir)), ["user_id", "first_category"])


def next_item_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the ten items that most shoppers clicked next within 15 minutes."""
    return next_items(inputs.stacked_log(spark, data_dir))


def item_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each item held its price, sales, collected and page-view levels.

    The table is kept under the work folder, in ``item-levels-*``.
    """
    folder = fresh_folder(spark, "item-levels")
    level_periods(with_time_parts(inputs.stacked_log(spark, data_dir), show_time=False), LEVELS).write.parquet(folder)
    return spark.read.parquet(folder)
