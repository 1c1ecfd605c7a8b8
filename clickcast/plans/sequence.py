"""Per-user sequence feature jobs and the sequence feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import sequence as S
from clickcast.plans import inputs
from clickcast.plans.counts import materialize


def _features(spark: SparkSession, data_dir: str, families) -> DataFrame:
    """The log is read and freed of repeats once, however many groups the families need."""
    base = materialize(spark, S.sequence_base(inputs.log(spark, data_dir)), "sequence-base")
    return S.sequence_features(None, families, base=base)


def same_second_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the user in the click's second: overall, same shop, same first category."""
    return _features(spark, data_dir, [S.same_second_count()])


def same_second_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paths, shops, items, brands and clicks in the user's second."""
    return _features(spark, data_dir, [S.same_second_distinct()])


def seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the user clicked the same path, shop or item at or before that second."""
    return _features(spark, data_dir, [S.seen_before()])


def time_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-rank time percentile within the user's clicks, overall and per item, shop, path, category."""
    return _features(spark, data_dir, [S.time_percentile()])


def user_path_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-rank time percentile within the user's clicks on the same category path."""
    return _features(spark, data_dir, [S.path_percentile()])


def daily_time_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five time percentiles within the click's day."""
    return _features(spark, data_dir, [S.daily_time_percentile()])


def daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated average-rank positions from the start and end of the user's day."""
    return _features(spark, data_dir, [S.daily_position()])


def lifetime_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated average-rank positions over all the user's clicks."""
    return _features(spark, data_dir, [S.lifetime_position()])


def strict_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's clicks strictly earlier and later: overall, same item, same first category."""
    return _features(spark, data_dir, [S.strict_before_after()])


def neighbour_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds to the previous and next distinct click second of the user that day."""
    return _features(spark, data_dir, [S.neighbour_gap()])


def guarded_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds to the adjacent click in time order, zeroed when the second is ambiguous."""
    return _features(spark, data_dir, [S.guarded_gap()])


def centred_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks in the 15 minutes before and after, plus a same-second total."""
    return _features(spark, data_dir, [S.centred_count()])


def first_category_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's positions, gaps and 15-minute counts within the click's first category."""
    return _features(spark, data_dir, [S.daily_position({"cat1": "_kind_item"}),
                                       S.guarded_gap({"cat1": ("_category", "distinct_paths")}),
                                       S.centred_count(900, {"cat1": ("first_category_15_", "distinct_paths")})])


def trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks in the preceding one and three hours."""
    return _features(spark, data_dir, [S.trailing_count()])


def open_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks within an open 15-minute radius, ties and the click itself included."""
    return _features(spark, data_dir, [S.open_window_count()])


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (click, category): the user's strictly earlier and later clicks in that category."""
    used = ["instance_id", "user_id", "context_timestamp", "item_category_list"]
    return S.category_history(materialize(spark, inputs.log(spark, data_dir).select(*used), "category-history"))


SEQUENCE_TABLE_FAMILIES = [S.same_second_distinct, S.time_percentile, S.daily_time_percentile,
                           S.guarded_gap, S.daily_position, S.centred_count, S.trailing_count]


def sequence_features(stack: DataFrame) -> DataFrame:
    """Key + 60 sequence columns; each group's per-second table is built once
    and serves every family that uses it."""
    return S.sequence_features(stack, [f() for f in SEQUENCE_TABLE_FAMILIES])


def sequence_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence features of every click of the log and score set B."""
    base = materialize(spark, S.sequence_base(inputs.stacked_log(spark, data_dir)), "sequence-base")
    return materialize(spark, S.sequence_features(None, [f() for f in SEQUENCE_TABLE_FAMILIES], base=base),
                       "sequence-features")
