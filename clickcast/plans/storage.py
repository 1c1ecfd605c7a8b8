"""Feature-table and fold-store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.plans import inputs
from clickcast.session import fresh_folder
from clickcast.sources import feature_files as ff

N_FOLDS = 5


def write_feature_table_to(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV at ``path`` (replacing it) and read it back with df's schema."""
    ff.write_feature_csv(df, path)
    return ff.read_feature_csv(df.sparkSession, path, df.schema)


def write_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rate feature table written as headed CSV in a new folder and read back."""
    from clickcast.plans.rates import hourly_rate_feature_table
    table = hourly_rate_feature_table(spark, data_dir)
    return write_feature_table_to(table, fresh_folder(spark, "hourly-rate-csv"))


def fold_rows(labelled: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Every labelled row once per fold: 'validation' in fold ``pmod(instance_id, n)``, else 'train'."""
    folds = F.array(*[F.lit(k) for k in range(n_folds)])
    return (labelled.select("instance_id", "is_trade", F.explode(folds).alias("fold"))
            .withColumn("role", F.when(F.pmod(F.col("instance_id"), F.lit(n_folds)) == F.col("fold"),
                                       F.lit("validation")).otherwise(F.lit("train"))))


def save_folds(spark: SparkSession, data_dir: str, path: str) -> str:
    labelled = inputs.log(spark, data_dir).filter(F.col("is_trade").isNotNull())
    return ff.write_fold_store(fold_rows(labelled), path)


FOLD_SCHEMA = T.StructType([T.StructField("instance_id", T.LongType()), T.StructField("fold", T.IntegerType()),
                            T.StructField("role", T.StringType()), T.StructField("is_trade", T.IntegerType())])


def split_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five train/validation splits of the labelled clicks, saved by fold and role and read back."""
    path = save_folds(spark, data_dir, fresh_folder(spark, "folds"))
    df = ff.read_fold_store(spark, path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in FOLD_SCHEMA.fields])
