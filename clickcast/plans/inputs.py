"""Inputs shared by the jobs: the click log, score set B and their stack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.config import DEFAULT_CONFIG, ClickLogConfig
from clickcast.operators.prepare import enrich, prepare_click_log, union_logs
from clickcast.sources.click_text import ingest_click_lines
from clickcast.sources.tables import click_log, read_table


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """ad_clicks with exact repeated rows kept once."""
    return click_log(spark, data_dir)


def enriched_log(spark: SparkSession, data_dir: str, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """The log with local time parts, target-day flag and category levels."""
    return enrich(log(spark, data_dir), cfg)


def score_set_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, distinct typed rows of the score-set-B text lines."""
    typed, _ = ingest_click_lines(read_table(spark, data_dir, "click_text"))
    return typed


def stacked_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log plus score set B (null label), one row per instance_id."""
    return union_logs(log(spark, data_dir), score_set_b(spark, data_dir).withColumn(
        "is_trade", F.lit(None).cast("int")))


def prepared(spark: SparkSession, data_dir: str, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """prepare_click_log over the log and score set B, all columns kept."""
    return prepare_click_log(log(spark, data_dir), score_set_b(spark, data_dir), cfg)


def enriched_stack(spark: SparkSession, data_dir: str, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Log plus score set B with time parts and category levels (raw sales level)."""
    return enrich(stacked_log(spark, data_dir), cfg)
