"""The operators applied to a folder's tables; each job returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import (exact_dedup, fingerprints, line_dedup, ngram_join, packing, pieces, quality, resampling,
                           secret_scan, sharding, token_counts, url_filter, whitening)
from clickcast.sources.tables import read_table


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded with the 32k piece vocabulary and decoded again, as digests."""
    model = os.path.join(tokenizer_folder(), "piece_bpe_32k.model")
    trip = pieces.round_trip_digests(F.col("text"), model)
    return read_table(spark, data_dir, "documents").select("doc_id", trip.alias("trip")).select("doc_id", "trip.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = os.path.join(tokenizer_folder(), "byte_bpe_50k.json")
    return token_counts.count_tokens(docs, vocabulary).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of near-equal bytes."""
    shards = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_folder())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and which one stays."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every text, learned from three quarters of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")

    def held_out(rows: DataFrame):
        return F.crc32(rows["doc_id"].cast("string")) % 4 == 2
    model = quality.learn(docs, labels.filter(~held_out(labels)))
    return (docs.select("doc_id", held_out(docs).alias("held_out"), quality.quality_score(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90 % common three-word shingles."""
    return ngram_join.similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier one has already."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string that may be a secret: where it is, its digest and how likely it is one."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"), path_col="source")
    return found.select(F.col("doc").alias("doc_id"), "start", F.length("candidate").alias("length"), "times",
                        F.sha2("candidate", 256).alias("candidate_sha256"), "secret_probability",
                        (F.col("secret_probability") >= 0.5).alias("is_secret"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's place on the first 16 whitened components, one row for each.

    deviation is null where it doesn't fit 64 bits.
    """
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)
    places = F.arrays_zip(F.col("whitened"), F.col("explained"))
    return white.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", F.posexplode(places).alias("at", "place")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "place.whitened", "place.explained", "identity_error")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark, with all scores."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by ``URL_RULES`` or else by the model."""
    model = url_filter.learn(url_filter.labelled_urls(spark))
    return url_filter.filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES, model).drop("url")
