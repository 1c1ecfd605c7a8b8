"""Score clicks as their text lines arrive, with a saved model.

Valid lines become predictions, one per instance_id. Invalid ones go to a
quarantine with the reason. Predictions are stored under the hour of their
click: a repeated line carries the same time, so each batch is compared with
the predictions of its own hours only. The quarantine has one folder per
batch. A batch that runs again after a stop so neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickcast.config import DEFAULT_CONFIG, ClickLogConfig
from clickcast.operators.logistic import as_attributes, purchase_probability
from clickcast.operators.prepare import enrich
from clickcast.sources.click_text import ingest_click_lines
from clickcast.streaming.clicks import create_store, start, store_new_clicks, stored_clicks

LINES = "line_id long, source_file string, line_no long, line string"
PREDICTIONS = "instance_id long, context_timestamp long, predicted_score double"


def score_lines(lines: DataFrame, model: PipelineModel, cfg: ClickLogConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(instance_id, context_timestamp, predicted_score) of valid lines, and the quarantine of the others."""
    clicks, quarantine = ingest_click_lines(lines)
    rows = as_attributes(enrich(clicks, cfg), ["instance_id", "context_timestamp"])
    return purchase_probability(model, rows).select("instance_id", "context_timestamp", "predicted_score"), quarantine


def score_click_stream(spark: SparkSession, source: str, model: PipelineModel, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream text lines from ``source`` into ``table``/predictions and ``table``/quarantine."""
    predictions = f"{table}/predictions"
    schema = spark.createDataFrame([], PREDICTIONS).schema
    create_store(spark, predictions, schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        scored, quarantine = score_lines(batch, model)
        quarantine.write.mode("overwrite").parquet(f"{table}/quarantine/batch_id={batch_id}")
        store_new_clicks(scored, predictions)
    reader = spark.readStream.schema(LINES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start(reader.load(source), process, checkpoint, available_now)


def read_predictions(spark: SparkSession, table: str) -> DataFrame:
    schema = spark.createDataFrame([], PREDICTIONS).schema
    return stored_clicks(spark, f"{table}/predictions", schema).select("instance_id", "predicted_score")
