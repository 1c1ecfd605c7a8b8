"""Decide which URLs to fetch or keep: by rules first, by a learned model for the rest.

The model is a logistic regression on hashed runs of characters of host and
path. It learns from a small table of labelled URLs, so it also knows new
hosts by parts of their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST, LONGEST = 2, 4  # characters of a run
BUCKETS = 1 << 16
PENALTY = 0.002

#: Parts of host names of kinds that a text corpus does without, and of ordinary sites. Reviewed URLs serve better, where there are any.
UNWANTED_NAMES = """
    casino poker jackpot slots roulette bets betting odds gambling free-spins win prizes
    cheap pills meds viagra pharmacy-rx diet-pills weight-loss-miracle
    adult xxx sex-cams porn hot-singles escorts nude
    ads ad-server adserver banner-ads popup-ads track click-track tracker
    spam spam-links link-farm content-farm farm backlinks seo-boost
    replica-watches payday-loans fast-loans get-rich-quick crypto-doubler warez crack keygen torrents free-followers""".split()
ORDINARY_NAMES = """
    library gardening morning-post university compiler-docs museum kitchen-recipes weather
    cycling encyclopedia newspaper stories history-society science-journal school parliament
    hospital trains philosophy orchestra birds mountains translation maps
    theatre poems open-data theology architecture rivers chess-club bookshop
    astronomy farmers-market carpentry dentist statistics languages gazette radio
    tea-house hiking track-and-field address-book thoughts notebook northern-lights windows
    thinking nation interior-design town-hall heritage mathematics winter-sports adulthood""".split()
SITES = ["{}.com", "www.{}-online.com", "best-{}.net", "blog.the{}.org", "m.{}-world.example", "my{}.org"]
PATHS = ["", "/en/12", "/de/508.html"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of ``url``, both empty if it is null or has no ``://``.

    The host is what follows the first ``://`` up to a slash, question mark,
    hash or the end, with A-Z lower-cased. The path ends at a question mark,
    a hash or the end.
    """
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule is a host and the start of a path, such as ``example.net/en/``. It
    fits the host and all its subdomains.
    """
    rule = verdict = None
    for text in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule = rule.when(fits, text) if rule is not None else F.when(fits, text)
        verdict = verdict.when(fits, rules[text]) if verdict is not None else F.when(fits, rules[text])
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def character_runs(text: Column) -> Column:
    """The distinct runs of 2 to 4 characters of ``text``; its start and end count as characters."""
    letters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    runs, found = letters, []
    for size in range(2, LONGEST + 1):
        runs = F.zip_with(runs, F.slice(letters, F.lit(size), F.size(letters)), lambda a, b: F.concat(a, b))
        found += [runs] if size >= SHORTEST else []
    return F.array_compact(F.array_distinct(F.concat(*found)))  # runs that would pass the end are null


@dataclass(frozen=True)
class UrlModel:
    fitted: PipelineModel

    def unwanted(self, urls: DataFrame, host: str = "host", path: str = "path") -> DataFrame:
        """``urls`` with unwanted_probability, 0 where host and path are empty."""
        scored = self.fitted.transform(urls.withColumn("_runs", character_runs(F.concat(host, path))))
        named = F.concat(host, path) != ""
        return scored.select(*urls.columns, F.when(named, vector_to_array("_probability")[1]).otherwise(0.0).alias("unwanted_probability"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, unwanted): invented URLs, every name in the same forms and with the same paths, so that only names count."""
    names = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(label).alias("unwanted"))
                      for label, names in ((1.0, UNWANTED_NAMES), (0.0, ORDINARY_NAMES)) for n in names])
    sites, paths = (F.explode(F.array(*[F.lit(x) for x in found])) for found in (SITES, PATHS))
    rows = spark.range(1).select(F.inline(names)).withColumn("site", sites).withColumn("path", paths)
    return rows.select(F.concat(F.lit("http://"), F.replace("site", F.lit("{}"), F.col("name")), "path").alias("url"), "unwanted")


def learn(labelled: DataFrame, url_col: str = "url", label_col: str = "unwanted") -> UrlModel:
    """Fit the model on URLs labelled 1 (unwanted) or 0; other labels are left out, repeated URLs count once."""
    host, path = url_parts(F.col(url_col))
    rows = labelled.select(host.alias("host"), path.alias("path"), F.col(label_col).cast("double").alias("_label"))
    rows = rows.filter(F.col("_label").isin(0.0, 1.0)).distinct().withColumn("_runs", character_runs(F.concat("host", "path")))
    return UrlModel(Pipeline(stages=[
        HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_runs", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=PENALTY, standardization=False,
                           rawPredictionCol="_margin", probabilityCol="_probability", predictionCol="_class"),
    ]).fit(rows))


def filter_urls(urls: DataFrame, rules: dict[str, str], model: UrlModel, url_col: str = "url", least: float = 0.5) -> DataFrame:
    """``urls`` with host, path, rule, verdict and unwanted_probability; columns of these names are replaced.

    verdict is that of the longest of ``rules`` (rule: allow or block) that
    fits. Where none does, the model blocks a URL from the probability
    ``least`` on. It allows null URLs and those without ``://``.
    """
    new = ["host", "path", "rule", "verdict", "unwanted_probability"]
    host, path = url_parts(F.col(url_col))
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("unwanted_probability") >= least, "block").otherwise("allow")
    rows = model.unwanted(rows).withColumns({"rule": rule, "verdict": F.coalesce(verdict, learned)})
    return rows.select(*[F.col("row")[c].alias(c) for c in urls.columns if c not in new], *new)
