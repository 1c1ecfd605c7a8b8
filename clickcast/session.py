"""Spark session settings and the shared work folder.

Jobs that write intermediate tables, checkpoints or models put them under
the folder named by ``spark.checkpoint.dir``: on a cluster that is a shared
file system every executor can reach. The setting is read from the session;
a new scratch folder is only created when the session runs in local mode and
the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for: adaptive execution (runtime
# coalescing, broadcast of small aggregates, split of skewed join partitions)
# and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "clickcast",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` is left to the cluster's setting unless given. On
    a large cluster it should be high (a few times the executor cores, so
    each shuffle partition of the largest stage fits in memory); adaptive
    execution then coalesces the small partitions of small stages.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder, from ``spark.checkpoint.dir``.

    In local mode an unset folder is replaced by a fresh scratch folder that
    is also registered as the checkpoint folder. On a cluster the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="clickcast-work-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    root = work_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written to a new folder of the work folder and read from there; the folder goes at the end."""
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    try:
        df.write.parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.setCheckpointDir`` points at the work folder."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
