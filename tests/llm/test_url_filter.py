import pytest
from pyspark.sql import functions as F

from clickcast.llm import url_filter


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.learn(url_filter.labelled_urls(spark))


def judged(spark, model, urls, rules=None):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = url_filter.filter_urls(rows, rules or {}, model)
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict", "unwanted_probability"]
    return [(r.host, r.path, r.rule, r.verdict) for r in out.orderBy("page_id").collect()]


def test_parts_of_urls(spark, model):
    urls = ["HTTP://Www.Site.ORG/A/b?x=/c#d", "http://site.org", "ftp://u@h.org:80?q", "https://ÄB.de#top/x", "//site.org/a", "", None,
            "http://a.org/b://c/d", "http:///p"]
    assert [row[:2] for row in judged(spark, model, urls)] == [
        ("www.site.org", "/A/b"), ("site.org", ""), ("u@h.org:80", ""), ("Äb.de", ""), ("", ""), ("", ""), ("", ""),
        ("a.org", "/b://c/d"), ("", "/p")]


def test_longest_rule_wins(spark, model):
    rules = {"net/": "block", "example.net/en/": "allow", "example.net/en/x": "block"}
    urls = ["http://a.example.net/en/1", "http://example.net/de/", "http://example.net/en/x1", "http://myexample.net/en/1",
            "http://example.net", "http://net/", "http://planet/"]
    assert [row[2:] for row in judged(spark, model, urls, rules)][:4] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.net/en/x", "block"), ("net/", "block")]
    assert [row[2] for row in judged(spark, model, urls, rules)][4:] == [None, "net/", None]


def test_model_knows_new_hosts(spark, model):
    """Hosts made up for this test; none is among the labelled ones."""
    unwanted = ["casino-palace", "pillsdirect", "xxx-adult", "sport-betting-tips", "popads-server", "spamfarm"]
    ordinary = ["mountain-flowers", "thewestern-review", "school-of-music", "riverbank", "theneighbour", "old-maps"]
    verdicts = [row[3] for row in judged(spark, model, [f"https://www.{h}.example/en/4" for h in unwanted + ordinary])]
    assert verdicts == ["block"] * len(unwanted) + ["allow"] * len(ordinary)


def test_held_out_hosts_are_mostly_judged_right(spark):
    host, path = url_filter.url_parts(F.col("url"))
    labelled = url_filter.labelled_urls(spark).withColumns({"host": host, "path": path})
    held = F.pmod(F.xxhash64("host"), F.lit(4)) == 0
    scored = url_filter.learn(labelled.filter(~held)).unwanted(labelled.filter(held).select("unwanted", "host", "path"))
    right = scored.agg(F.avg(((F.col("unwanted_probability") >= 0.5) == (F.col("unwanted") == 1)).cast("int"))).first()[0]
    assert right >= 0.9


def test_odd_urls(spark, model):
    long = "http://site.example/" + "a/b-" * 100_000
    assert [row[3] for row in judged(spark, model, [None, "", "x", long, long, "http://a\nb/c\nd"])][:3] == ["allow"] * 3
    assert judged(spark, model, []) == []
