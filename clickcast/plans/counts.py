"""Traffic count and share jobs, and the count feature table.

Counts of the standalone jobs are over the click log; the count feature
table counts over the log stacked with score set B, as the model sees both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.levels import category_level
from clickcast.functions.time import local_day_number
from clickcast.operators import counts as C
from clickcast.plans import inputs
from clickcast.session import fresh_folder
from clickcast.sources.tables import LABEL, read_clicks

COUNT_INPUT_COLUMNS = ["instance_id", "context_timestamp"] + C.USER_KEYS + [k for k in C.ITEM_KEYS if k != "first_category"]


def count_base(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The narrow columns every count needs: key, day and the ten attributes; and those to ``keep``."""
    return df.select(
        *COUNT_INPUT_COLUMNS, *[c for c in keep if c not in COUNT_INPUT_COLUMNS],
        category_level(F.col("item_category_list"), 1).alias("first_category"),
    ).withColumn(C.DAY, local_day_number(F.col("context_timestamp"))).drop(*{"context_timestamp"} - {*keep})


def distinct_base(spark: SparkSession, data_dir: str, used: list[str]) -> DataFrame:
    """The key and the columns ``used`` of the log's count input, repeats dropped.

    All are numbers by then, so Spark hashes the rows and need not sort them.
    """
    clicks = count_base(read_clicks(spark, data_dir), ("context_timestamp", LABEL))
    return clicks.dropDuplicates(["instance_id", "context_timestamp", LABEL]).select("instance_id", *used)


def _with_counts(spark: SparkSession, data_dir: str, specs) -> DataFrame:
    """The clicks with the counts ``specs``; the log is read and freed of repeats once, however many counts there are."""
    used = sorted({key for _, keys in specs for key in keys})
    return C.attach_counts(materialize(spark, distinct_base(spark, data_dir, used), "count-base"), specs)


def key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-log clicks sharing each of ten user and item attribute values."""
    specs = C.key_count_specs()
    return _with_counts(spark, data_dir, specs).select("instance_id", *[n for n, _ in specs])


def pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-log clicks per user-attribute x item-attribute pair."""
    specs = C.pair_count_specs()
    return _with_counts(spark, data_dir, specs).select("instance_id", *[n for n, _ in specs])


def daily_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day clicks sharing each of ten attribute values."""
    specs = C.daily_key_count_specs()
    return _with_counts(spark, data_dir, specs).select("instance_id", *[n for n, _ in specs])


def daily_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day clicks per user-attribute x item-attribute pair."""
    specs = C.daily_pair_count_specs()
    return _with_counts(spark, data_dir, specs).select("instance_id", *[n for n, _ in specs])


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks on the click's day."""
    return _with_counts(spark, data_dir, C.daily_total_specs()).select("instance_id", "be_curday_all_click")


def daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the day's clicks going to the click's shop, brand, item and first category."""
    specs = C.daily_total_specs() + [s for s in C.daily_key_count_specs()
                                     if s[1][1] in C.SHARE_KEYS]
    cols = C.daily_share_columns()
    return _with_counts(spark, data_dir, specs).select(
        "instance_id", *[expr.alias(name) for name, expr in cols.items()])


def item_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item's share of its first category's clicks that day."""
    specs = [s for s in C.daily_key_count_specs() if s[1][1] in ("item_id", "first_category")]
    return _with_counts(spark, data_dir, specs).select(
        "instance_id", C.item_category_share_column().alias("item_click_first_category_portition"))


def pair_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair clicks as a share of either member's clicks, over the whole log."""
    specs = C.key_count_specs() + C.pair_count_specs()
    cols = C.pair_share_columns()
    return _with_counts(spark, data_dir, specs).select(
        "instance_id", *[expr.alias(name) for name, expr in cols.items()])


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as parquet under the shared work folder and read it back.

    Used where many aggregates read the same derived input: each of them then
    scans only its own columns of a stored table instead of recomputing (and
    reshuffling) the derivation, and the lineage is cut.
    """
    path = fresh_folder(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COUNT_TABLE_SPECS = (C.daily_key_count_specs() + C.daily_pair_count_specs() + C.daily_total_specs()
                     + C.key_count_specs() + C.pair_count_specs())


def count_features(base: DataFrame) -> DataFrame:
    """Key + 75 columns: 71 counts and the four daily shares."""
    out = C.attach_counts(base, COUNT_TABLE_SPECS)
    shares = C.daily_share_columns()
    return out.select("instance_id", *[n for n, _ in COUNT_TABLE_SPECS],
                      *[expr.alias(name) for name, expr in shares.items()])


def count_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares per click over the log stacked with score set B.

    The narrow count input is stored once; the table of each entity then reads
    its own columns of it.
    """
    used = [C.DAY, *C.COUNT_KEYS]
    to_score = count_base(inputs.score_set_b(spark, data_dir)).select("instance_id", *used)
    return count_features(materialize(spark, distinct_base(spark, data_dir, used).unionByName(to_score), "count-base"))


DROPPED_DAILY = [n for n, _ in C.daily_key_count_specs() + C.daily_pair_count_specs()]


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count feature table without its daily key and daily pair counts."""
    table = count_feature_table(spark, data_dir)
    return table.drop(*DROPPED_DAILY)
