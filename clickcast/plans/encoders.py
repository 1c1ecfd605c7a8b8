"""Property and category encoding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions.levels import with_category_levels
from clickcast.operators import encoders as E
from clickcast.operators.predicted import predicted_match
from clickcast.plans import inputs
from clickcast.session import fresh_folder
from clickcast.sources.tables import read_table


def property_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """(click, tracked property it carries, present = 1); absent pairs stand for null."""
    return E.property_multi_hot(inputs.log(spark, data_dir), read_table(spark, data_dir, "tracked_properties"))


def property_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender- and age-segment weights of each tracked property a click's item carries."""
    return E.property_affinity(inputs.log(spark, data_dir),
                               read_table(spark, data_dir, "tracked_properties"),
                               read_table(spark, data_dir, "segment_weights"))


def top_property_counts(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Occurrences of the k most frequent property tokens, vocabulary in lexical order."""
    rows = inputs.stacked_log(spark, data_dir)
    vocabulary = E.fit_top_tokens(rows, k)
    return E.top_token_counts(rows, vocabulary, size=k)


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the first and second category in their sorted vocabularies."""
    rows = with_category_levels(inputs.stacked_log(spark, data_dir)).select(
        "instance_id", "first_category", "second_category")
    return E.category_one_hot(rows).select("instance_id", "first_category_index", "second_category_index")


def fit_segment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each gender and age segment is drawn to each tracked property.

    The weights are kept under the work folder, in ``segment-weights-*``, in
    the form that ``property_affinity`` looks up.
    """
    folder = fresh_folder(spark, "segment-weights")
    E.fit_segment_weights(inputs.log(spark, data_dir), read_table(spark, data_dir, "tracked_properties")).write.parquet(folder)
    return spark.read.parquet(folder)


def predicted_category_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the categories and properties predicted for each click's page view fit the clicked item."""
    return predicted_match(inputs.stacked_log(spark, data_dir)).select(
        "instance_id", "predicted_categories", "predicted_properties", "match_position", "matched_properties")
