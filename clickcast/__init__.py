"""clickcast: click-log feature engineering and conversion prediction on Spark.

The library turns an e-commerce ad click log into per-click features (traffic
counts and shares, per-user sequence features, leave-out conversion rates,
categorical encodings), fits purchase models with Spark MLlib and scores the
clicks to predict.

Layout:

* ``clickcast.sources``   readers and writers (parquet tables, raw click text,
                          CSV feature tables, fold store, prediction files)
* ``clickcast.functions`` column expressions (local time parts, category
                          levels, ratios, score buckets, digamma)
* ``clickcast.operators`` DataFrame -> DataFrame transforms (counts, sequence
                          windows, conversion rates, encoders, model)
* ``clickcast.plans``     end-to-end jobs, one function per named query,
                          each taking ``(spark, data_dir)``
* ``clickcast.streaming`` Structured Streaming ingest, hourly traffic and scoring
"""

from clickcast.config import ClickLogConfig, DEFAULT_CONFIG

__all__ = ["ClickLogConfig", "DEFAULT_CONFIG"]
