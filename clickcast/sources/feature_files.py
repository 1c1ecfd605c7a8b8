"""Feature tables as headed text, a fold store and prediction files.

Feature tables travel between jobs as parquet; these writers and readers
cover the text forms other tools exchange: headed comma-separated feature
files, a space-separated prediction file with a header, and a store of
train/validation folds partitioned by fold and role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_feature_csv(df: DataFrame, path: str) -> str:
    """Headed CSV files in ``path``, replacing any earlier output there.

    Nulls are written as empty fields, and 64-bit ids as plain digits.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", "").csv(path))
    return path


def read_feature_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema; empty fields are null.

    The declared schema keeps 19-digit ids exact; nothing passes through a
    floating-point type.
    """
    return (spark.read.option("header", True).option("mode", "FAILFAST")
            .option("nullValue", "").schema(schema).csv(path))


def write_fold_store(folds: DataFrame, path: str) -> str:
    """Write rows with ``fold`` and ``role`` columns, partitioned by both."""
    folds.write.mode("overwrite").partitionBy("fold", "role").parquet(path)
    return path


def read_fold_store(spark: SparkSession, path: str, fold: int | None = None) -> DataFrame:
    """Read the fold store; with ``fold`` set only that fold's folders are listed and read."""
    df = spark.read.parquet(path)
    return df if fold is None else df.filter(F.col("fold") == fold)


PREDICTION_COLUMNS = ["instance_id", "predicted_score"]


def write_predictions(requested: DataFrame, scores: DataFrame, path: str) -> str:
    """Left-join scores onto the requested ids and write them space-separated with a header.

    The join and the write run in parallel: every task writes its own headed
    part file, and the reader skips each file's header.
    """
    out = (requested.select("instance_id").distinct()
           .join(scores.select(*PREDICTION_COLUMNS), "instance_id", "left")
           .select(*PREDICTION_COLUMNS))
    (out.write.mode("overwrite").option("header", True).option("sep", " ")
     .option("nullValue", "").csv(path))
    return path


PREDICTION_SCHEMA = T.StructType([T.StructField("instance_id", T.LongType()),
                                  T.StructField("predicted_score", T.DoubleType())])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("sep", " ").option("nullValue", "")
            .schema(PREDICTION_SCHEMA).csv(path))
