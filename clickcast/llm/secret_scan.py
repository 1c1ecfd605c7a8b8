"""Find secrets in documents and tell them from strings that only look like some.

Candidates are long unbroken strings with a digit, and whatever follows a name
like password or token. A random forest judges each by its length, its changes
between kinds of characters, how much of it common words cover, the path it
stands in and the words around it. It learns from findings with known labels;
where nobody has reviewed any, formats that leave no doubt give them, with a
few examples of short values and of words that only follow such a name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.session import ensure_checkpoint_dir

KIND = "A-Za-z0-9_+/.~-"
CANDIDATE = rf"(?<![{KIND}])(?=[{KIND}]{{16}})(?=[A-Za-z_+/.~-]*[0-9])[{KIND}]++={{0,2}}"
AROUND = 40
DICTIONARY = 400
LABELLED = 20_000

NAME = r"""(?i:passw(?:or)?d|pwd|secret|token|api.?key|credential|auth)(?:\s-\s|\*\*|[\s:=>"'`|(\]\\]){1,12}+"""
QUOTED = r"""(?<=")[^\s,;.:)\]}"][^"\n]*(?=")|(?<=')[^\s,;.:)\]}'][^'\n]*(?=')|(?<=>)[^\s<]+(?=<)"""
NAMED_VALUE = rf"""{NAME}(?=({QUOTED}|\S*[^\s"'`,;.:)\]}}>|\\]))"""  # the value may hold the next name
NAMED = f"{NAME}$"
ASSIGNED = r"""[:=>][\s"'`*(\\]*$"""
WORD = r"^[A-Za-z]?[a-z]+$|^[A-Z]+$"
DISTINCT = r"^(?=.*[0-9]).{8}|^.{16}"
EXAMPLE = r"(?i)\b(example|sample|dummy|placeholder|test|fixture)"
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^xox[abpr]-[A-Za-z0-9-]{20,}$|^sk_live_[A-Za-z0-9]{16,}$"
HARMLESS = r"^[0-9.+/-]+$|^([A-Za-z0-9-]+\.)+[A-Za-z]{2,}$|^[a-z]+([-_/.][a-z0-9]+)+$"
FEATURES = ["length", "runs", "digits", "capitals", "covered", "separators", "path_test", "after_sign", "named", "assigned", "word", "example"]
#: Made-up values and words with what stands before them, and whether they are secrets.
EXAMPLES = [
    (before, candidate, float(label)) for label, cases in (
        (1, [("password=", "Winter1987"), ("password: ", "tr0ub4dor"), ("pwd=", "x7!kQ"), ('secret = "', "b!ue@Ho#se$"), ("passwd ", "9fR$w2@p"),
             ('api_key = "', "QmWnEbRvTcYxUz"), ("token=", "HGTRPLMQWZXKVBND"), ("api key: ", "qzjwxkvbplmtrhgd"), ("password='", "Ka#te!lo@mi"),
             ("credential: ", "83920175"), ("auth=", "Zu9-kk_Pw3"), ("token ", "k3J9x0Qw7Lp2")]),
        (0, [("the token ", "is"), ("a secret ", "garden"), ("your password ", "must"), ("Password ", "Reset"), ("the secret ", "of"),
             ("each token ", "represents"), ("token: ", "str"), ("password = ", "None"), ("password: ", "required"), ("auth ", "module"),
             ("SECRET ", "SERVICE"), ("a credential ", "store"), ("password = ", "getpass()"), ("auth=", "self.auth"), ("secret (", "and")]))
    for before, candidate in cases]


def occurrences(docs: DataFrame, pattern: str, value: int) -> DataFrame:
    """One row per match of ``pattern`` in text: row, doc, path, lead, candidate, start (from 0), before and after.

    With ``value`` 0 the match is the candidate. Otherwise it is the lead, and
    the candidate, that group of the pattern, follows it. The text is cut at
    the matches once, and only the pieces next to a match travel on.
    """
    pattern_text = F.lit(pattern)
    gaps = F.transform(F.split("text", pattern, -1), lambda g: F.struct(
        F.length(g).alias("size"), F.right(g, F.lit(AROUND)).alias("end"), F.left(g, F.lit(AROUND)).alias("start")))
    cut = docs.filter(F.col("text").rlike(pattern)).select(
        "row", "doc", "path", gaps.alias("gap"), F.regexp_extract_all("text", pattern_text, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern_text, F.lit(value)).alias("candidate"))
    earlier = F.concat(F.array(F.lit("")), "match")
    rest = F.slice("gap", 2, F.size("gap"))
    pieces = cut.select("row", "doc", "path", F.posexplode(F.arrays_zip(
        F.col("match"), F.col("candidate"), F.col("gap"), earlier.alias("earlier"), rest.alias("next"))).alias("no", "piece"))
    pieces = pieces.select("row", "doc", "path", "no", "piece.*").filter("match IS NOT NULL")  # the last gap has no match
    so_far = F.sum(F.col("gap.size") + F.length("match")).over(Window.partitionBy("row").orderBy("no"))  # where the match ends
    before, after = F.concat("earlier", "gap.end"), F.col("next.start")
    if value:
        before, after = F.concat(before, "match"), F.substr(after, F.length("candidate") + 1)
    return pieces.select("row", "doc", "path", (F.col("match") if value else F.lit("")).alias("lead"), "candidate",
                         (so_far - (F.lit(0) if value else F.length("match"))).cast("int").alias("start"),
                         F.right(before, F.lit(AROUND)).alias("before"), after.alias("after"))


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row per document and distinct candidate: doc, candidate, path, start (from 0), times, before, after, leads.

    start and the text around it are those of the first occurrence. The text
    around reaches to the candidates next to it at most. leads are the names,
    with their signs, that the candidate follows, or one empty string if it
    is a candidate wherever it stands.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc"), F.coalesce(path, F.lit("")).alias("path"),
                        F.col(text_col).alias("text"))
    every = occurrences(texts, CANDIDATE, 0).union(occurrences(texts, NAMED_VALUE, 1)).filter("candidate != ''")
    alone = F.col("lead") == ""
    found = every.groupBy("row", "doc", "path", "candidate").agg(
        F.count_if(alone).alias("alone"), F.count("*").alias("all"), F.array_sort(F.collect_set("lead")).alias("leads"),
        F.min(F.struct(~alone, "start", "before", "after")).alias("first"))
    return found.select("doc", "candidate", "path", "first.start", F.when(F.col("alone") > 0, F.col("alone")).otherwise(F.col("all")).cast("int").alias("times"),
                        "first.before", "first.after", F.when(F.col("alone") > 0, F.array(F.lit(""))).otherwise(F.col("leads")).alias("leads"))


def common_words(found: DataFrame, size: int = DICTIONARY) -> list[str]:
    """The most frequent words of three letters or more around the candidates."""
    words = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\b[a-z]{3,}\b"), F.lit(0))).alias("w"))
    return [r.w for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(size).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the columns ``FEATURES`` that the forest sees, as doubles."""
    c, n = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count(c, F.lit(pattern)) / n
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w)))
    covered = (n - F.length(F.regexp_replace(c, f"(?i){words}", ""))) / n if words else F.lit(0)
    columns = {
        "length": n, "runs": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "covered": covered, "separators": share("[/._-]"), "path_test": F.col("path").rlike(EXAMPLE),
        "after_sign": F.col("before").rlike(r"[@/.]$"), "named": F.col("before").rlike(NAMED),
        "assigned": F.col("before").rlike(ASSIGNED), "word": c.rlike(WORD),
        "example": F.concat_ws(" ", "before", "after").rlike(EXAMPLE)}
    return found.withColumns({k: v.cast("double") for k, v in columns.items()})


def certain_label(found: DataFrame) -> Column:
    """1 for formats that only issued keys have and for named values in hexadecimal, 0 for plain
    numbers, host names and paths without such a name, null for the rest."""
    c, named = F.col("candidate"), F.col("before").rlike(NAMED)
    hexadecimal = c.rlike("^[0-9a-f]{16,}$") & c.rlike("[a-f]") & named
    return F.when(c.rlike(ISSUED) | hexadecimal, 1).when(c.rlike(HARMLESS) & ~named, 0)


@dataclass(frozen=True)
class SecretModel:
    """The fitted forest, if the labels had both classes, and the dictionary its features need."""

    forest: RandomForestClassificationModel | None
    dictionary: list[str]


def learn(found: DataFrame, label: Column | None = None, trees: int = 20) -> SecretModel:
    """Fit the forest on at most ``LABELLED`` findings whose ``label`` is 0 or 1.

    The rows with the smallest hashes are taken, so the sample doesn't depend
    on partitioning. By default the labels are ``certain_label``, and
    ``EXAMPLES`` join them with a fifth of the weight.
    """
    dictionary = common_words(found)
    rows = (with_features(found, dictionary).withColumn("label", (certain_label(found) if label is None else label).cast("double"))
            .filter("label IS NOT NULL").orderBy(F.xxhash64("doc", "candidate"), "doc", "candidate").limit(LABELLED)
            .select("label", F.lit(1.0).alias("weight"), *FEATURES).checkpoint())
    if label is None:
        examples = found.sparkSession.createDataFrame(EXAMPLES, "before string, candidate string, label double")
        weight = max(1.0, rows.count() / 4 / len(EXAMPLES))
        examples = with_features(examples.withColumns({"after": F.lit(""), "path": F.lit("")}), dictionary)
        rows = rows.union(examples.select("label", F.lit(weight), *FEATURES))
    if rows.select("label").distinct().count() < 2:
        return SecretModel(None, dictionary)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=1, featuresCol="seen", labelCol="label", weightCol="weight")
    return SecretModel(forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="seen").transform(rows)), dictionary)


def judge(found: DataFrame, model: SecretModel) -> DataFrame:
    """``found`` with the probability of being a secret; without a forest certain formats alone count."""
    rows = with_features(found, model.dictionary)
    if model.forest is None:
        probability = F.coalesce(certain_label(found), F.lit(0)).cast("double")
    else:
        rows = model.forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="seen").transform(rows))
        probability = vector_to_array("probability")[1]
    return rows.select(*found.columns, probability.alias("secret_probability"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate of ``docs`` with its secret_probability, learned from certain formats.

    Documents without candidates, null and empty texts give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = findings(docs, id_col, text_col, path_col).checkpoint()
    return judge(found, learn(found))


def redact(docs: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
           path_col: str | None = None) -> DataFrame:
    """``docs`` with every secret in the text replaced by [secret]; all rows and columns stay.

    A short value or plain word is replaced after its name only.
    """
    leads = F.when(F.col("candidate").rlike(DISTINCT), F.array(F.lit(""))).otherwise(F.col("leads"))
    found = (scan(docs, id_col, text_col, path_col).filter(F.col("secret_probability") >= least)
             .select(F.col("doc").alias(id_col), "candidate", F.explode(leads).alias("lead")))
    secret = F.struct(F.length("candidate").alias("size"), "candidate", "lead")
    secrets = found.groupBy(id_col).agg(F.sort_array(F.collect_set(secret), asc=False).alias("_secrets"))
    clean = F.aggregate("_secrets", F.col(text_col), lambda text, x: F.replace(
        text, F.concat(x["lead"], x["candidate"]), F.concat(x["lead"], F.lit("[secret]"))))
    return (docs.join(secrets, id_col, "left").withColumn(text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(clean))
            .select(*docs.columns))
