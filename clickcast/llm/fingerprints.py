"""Document fingerprints by consistent weighted sampling.

A document is a set of five-word shingles weighted by how often they occur. A
shingle's weight is dealt over ``BINS`` one by one, from the bin that its hash
names, so equal shingles of two documents share the smaller weight bin by bin. In each bin
every shingle draws a sample from gamma variables that hang on the shingle
and the bin only, and the least one stays. Two documents agree on a bin with
the probability of their generalised Jaccard similarity there: sum of the
smaller weights over sum of the larger. A shingle that occurs once draws once,
not once per sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.session import ensure_checkpoint_dir

BINS = 64
WORDS = 5


def uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1, both excluded, from ``width`` bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1) + 0.5) / float(1 << width)


def weighted_sample(weight: Column, *term: str) -> Column:
    """Logarithm of a term's sample: the least one of a set is the term's with a probability in proportion to its weight.

    r and c are gamma variables of shape 2. The weight is rounded down to a power of exp(r), shifted at random, so two
    weights of a term give the same sample unless such a step lies between them.
    """
    first, second = F.xxhash64(*term), F.xxhash64(*term, F.lit(1))
    c = -F.log(uniform(first, 0, 32) * uniform(first, 32, 32))
    r = -F.log(uniform(second, 0, 21) * uniform(second, 21, 21))
    shift = uniform(second, 42, 21)
    step = F.floor(F.log(weight) / r + shift)
    return F.log(c) - r * (step - shift + 1)


def fingerprint_codes(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with ``codes``: the sorted samples of its text.

    A code holds the bin in its upper and 16 bits of a hash of the bin's sample in its
    lower part. Texts of fewer than five words are one shingle; null counts
    as empty, and empty texts share one code. Rows with equal keys count as
    one longer document, so keys should name rows.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+")
    rows = (texts.select(*keys, words.alias("_words")).select(*keys, "_words", F.posexplode("_words").alias("_at", "_"))
            .filter(F.col("_at") <= F.greatest(F.size("_words") - WORDS, F.lit(0))))
    shingle = F.xxhash64(*[F.get("_words", F.col("_at") + i) for i in range(WORDS)])
    weighted = rows.select(*keys, shingle.alias("_term")).groupBy(*keys, "_term").agg(F.count("*").alias("_weight"))
    nth = F.explode(F.sequence(F.lit(0), F.least("_weight", F.lit(BINS)) - 1)).alias("_nth")
    dealt = weighted.select(*keys, "_term", "_weight", nth).select(
        *keys, "_term", F.pmod(F.pmod("_term", F.lit(BINS)) + F.col("_nth"), F.lit(BINS)).cast("int").alias("_bin"),
        (F.floor((F.col("_weight") - 1 - F.col("_nth")) / BINS) + 1).alias("_weight"))
    samples = dealt.groupBy(*keys, "_bin").agg(F.min(weighted_sample(F.col("_weight"), "_term", "_bin")).alias("_least"))
    code = (F.shiftleft("_bin", 16) + F.xxhash64("_least").bitwiseAND((1 << 16) - 1)).cast("int")
    return samples.groupBy(*keys).agg(F.sort_array(F.collect_list(code)).alias("codes"))


def fingerprint_text(codes: Column) -> Column:
    """Fingerprint as a string: six hexadecimal digits for each bin that has a sample."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity: equal samples over bins that either document fills."""
    def bins(codes: Column) -> Column:
        return F.transform(codes, lambda c: F.shiftright(c, 16))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def following_ids(docs: DataFrame, id_col: str) -> DataFrame:
    """Each distinct id with the next larger one as next_id; the last is followed by the first."""
    ids = (docs.select(id_col).distinct().repartitionByRange(id_col)
           .withColumn("_block", F.spark_partition_id()).checkpoint())
    blocks = ids.groupBy("_block").agg(F.min(id_col).alias("_first"))
    order = Window.orderBy("_block")  # one row per block, however many ids there are
    blocks = blocks.select("_block", F.coalesce(F.lead("_first").over(order), F.first("_first").over(order)).alias("_then"))
    inside = F.lead(id_col).over(Window.partitionBy("_block").orderBy(id_col))
    return ids.withColumn("next_id", inside).join(F.broadcast(blocks), "_block").select(
        id_col, F.coalesce("next_id", "_then").alias("next_id"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far a fingerprint follows an edit: every text against an edited one and against the next.

    The edited text has the last quarter of the characters replaced by as many
    from the start of the next document (by id; the first follows the last).
    ``docs`` has one row per id. Columns: the id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # a few MB of text each
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    links = following_ids(texts, "id").join(texts.select("id", F.length("text").cast("long").alias("n_chars")), "id").checkpoint()
    texts = texts.repartition(parts, "id")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    heads = (texts.join(links.select(F.col("next_id").alias("id"), F.col("id").alias("of"), "n_chars"), "id")
             .select(F.col("of").alias("id"), "n_chars", F.substring("text", F.lit(1), quarter).alias("head"))
             .repartition(parts, "id"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")), "head")
    pairs = texts.join(heads, "id").select("id", "n_chars", "text", edited.alias("edited"))
    both = pairs.select("id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    codes = (fingerprint_codes(both, ["id", "version"]).groupBy("id")
             .agg(F.max(F.when(F.col("version") == 0, F.col("codes"))).alias("codes"),
                  F.max(F.when(F.col("version") == 1, F.col("codes"))).alias("edited_codes")))
    known = pairs.select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256")).join(codes, "id").checkpoint()
    following = links.select("id", "next_id").join(
        known.select(F.col("id").alias("next_id"), F.col("codes").alias("next_codes")), "next_id").drop("next_id")
    return known.join(following, "id").select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", fingerprint_text(F.col("codes")).alias("fingerprint"),
        fingerprint_text(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"))
