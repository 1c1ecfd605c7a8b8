"""Conversion-rate encodings and prior-day maxima.

A click counts as a click; a buy is ``is_trade = 1``. An unlabelled click is
a click without a buy, so buys are ``sum(coalesce(is_trade, 0))`` over
``count(*)``, never ``avg(is_trade)``.

Every encoding is a small lookup built by aggregation (partially combined
before the shuffle) and attached with a left join on its keys, then filled
with a default where nothing matches. Leave-out rates subtract the row's own
hour or weekday from the group total, so a row's own label never reaches
its own value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.config import DEFAULT_CONFIG, ClickLogConfig
from clickcast.functions.digamma import digamma_col, trigamma_col
from clickcast.operators.counts import LEVEL_KEYS
from clickcast.operators.joins import join_null_safe

DAY = "day_number"


def buy() -> Column:
    """1 for a purchase, 0 otherwise (an unlabelled click is no purchase)."""
    return F.coalesce(F.col("is_trade"), F.lit(0))


def click_buy_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("clicks"), F.sum(buy()).cast("long").alias("buys")]


def attach_lookup(df: DataFrame, lookup: DataFrame, keys: list[str], fill: dict[str, object]) -> DataFrame:
    """Left-join a deduplicated lookup on equal keys and fill defaults where nothing matches.

    A lookup by coded level is small however many clicks there are, so it goes to the clicks.
    """
    lookup = lookup.dropDuplicates()
    out = df.join(F.broadcast(lookup) if set(keys) & set(LEVEL_KEYS) and "hour" in keys else lookup, keys, "left")
    return out.withColumns({name: F.coalesce(F.col(name), F.lit(value)) for name, value in fill.items()})


# Leave-hour-out morning rates -----------------------------------------------

def hour_rate_lookup(df: DataFrame, key: str, cutoff: Column, name: str) -> DataFrame:
    """(day, key, hour) -> rate, leaving the row's own hour out of morning rates.

    ``cutoff`` is the first hour that is no longer morning; it may depend on
    the day. Morning rows get (B - b) / (C - c) and later rows B / C, where
    B, C are the morning buys and clicks of (day, key) and b, c those of the
    row's hour. An empty denominator gives -1.
    """
    hourly = (df.groupBy(DAY, key, "hour")
              .agg(*click_buy_aggs(), F.first(cutoff).alias("cutoff")))
    group = Window.partitionBy(DAY, key)
    morning = F.col("hour") < F.col("cutoff")
    hourly = hourly.withColumns({
        "B": F.coalesce(F.sum(F.when(morning, F.col("buys"))).over(group), F.lit(0)),
        "C": F.coalesce(F.sum(F.when(morning, F.col("clicks"))).over(group), F.lit(0)),
    })
    rate = F.when(morning, F.try_divide((F.col("B") - F.col("buys")).cast("double"),
                                        (F.col("C") - F.col("clicks")).cast("double")))\
        .otherwise(F.try_divide(F.col("B").cast("double"), F.col("C").cast("double")))
    return hourly.select(DAY, key, "hour", F.coalesce(rate, F.lit(-1.0)).alias(name))


def leave_hour_out_rate(df: DataFrame, key: str, cfg: ClickLogConfig = DEFAULT_CONFIG,
                        name: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Add ``be_{key}_convert``: the leave-own-hour-out morning conversion rate.

    The lookup is aggregated from ``source`` (default ``df``); pass the
    un-joined input when chaining several encodings so each one aggregates
    the same table.
    """
    name = name or f"be_{key}_convert"
    lookup = hour_rate_lookup(df if source is None else source, key, F.lit(cfg.rate_cutoff_hour), name)
    return attach_lookup(df, lookup, [DAY, key, "hour"], {name: -1.0})


def holdout_hour_rate(df: DataFrame, key: str, cfg: ClickLogConfig = DEFAULT_CONFIG,
                      name: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """As the leave-hour-out rate with the morning ending one hour early on the
    target day, so the target day's last morning hour contributes no labels."""
    name = name or f"be_{key}_convert"
    cutoff = F.when(F.col("day") == cfg.target_day, F.lit(cfg.rate_cutoff_hour - 1))\
        .otherwise(F.lit(cfg.rate_cutoff_hour))
    lookup = hour_rate_lookup(df if source is None else source, key, cutoff, name)
    return attach_lookup(df, lookup, [DAY, key, "hour"], {name: -1.0})


# Bucketed rate with pseudo-counts ----------------------------------------------

# Fixed pseudo-counts of the bucket rate, added to the target day's bucket
# that holds 11 o'clock: 519,888 clicks and 18,674 buys.
BUCKET_PSEUDO_CLICKS = 519888
BUCKET_PSEUDO_BUYS = 18674


def bucket_rate(df: DataFrame, key: str, bucket_hours: int = 12, cfg: ClickLogConfig = DEFAULT_CONFIG,
                pseudo_clicks: int = BUCKET_PSEUDO_CLICKS, pseudo_buys: int = BUCKET_PSEUDO_BUYS,
                pseudo_hour: int = 11) -> DataFrame:
    """Lookup (key, day, bucket) -> clicks, buys and rate.

    Buckets are ``bucket_hours``-hour slices of the local day (half days by
    default). The target-day bucket holding ``pseudo_hour`` gets fixed
    pseudo-counts. The rate includes each row's own label, so it is an
    analysis table, not a training feature.
    """
    bucket = F.floor(F.col("hour") / bucket_hours).cast("int")
    agg = df.withColumn("bucket", bucket).groupBy(key, "day", "bucket").agg(*click_buy_aggs())
    add = (F.col("day") == cfg.target_day) & (F.col("bucket") == pseudo_hour // bucket_hours)
    out = agg.withColumns({
        "clicks": F.col("clicks") + F.when(add, F.lit(pseudo_clicks)).otherwise(0),
        "buys": F.col("buys") + F.when(add, F.lit(pseudo_buys)).otherwise(0),
    })
    return out.select(key, "day", "bucket", F.col("clicks").cast("long"), F.col("buys").cast("long"),
                      F.try_divide(F.col("buys").cast("double"), F.col("clicks").cast("double"))
                      .alias(f"be_{key}_convert"))


def attach_bucket_rate(df: DataFrame, key: str, bucket_seconds: int = 1800, cfg: ClickLogConfig = DEFAULT_CONFIG,
                       pseudo_clicks: int = BUCKET_PSEUDO_CLICKS, pseudo_buys: int = BUCKET_PSEUDO_BUYS, pseudo_hour: int = 11) -> DataFrame:
    """``df`` with half, its bucket of the local day, and the key's conversion rate in that bucket of that day.

    Buckets of the target day that begin in ``pseudo_hour`` get fixed
    pseudo-counts. The rate includes each row's own label, so it is no
    training feature.
    """
    name, bucket = f"be_{key}_convert", F.floor(F.pmod(F.col("context_timestamp") + cfg.utc_offset_seconds, F.lit(86400)) / bucket_seconds)
    df = df.withColumn("half", bucket.cast("int"))
    add = (F.col("day") == cfg.target_day) & (F.floor(F.col("half") * bucket_seconds / 3600) == pseudo_hour)
    rates = df.groupBy(key, DAY, "day", "half").agg(*click_buy_aggs()).select(
        key, DAY, "half", ((F.col("buys") + F.when(add, pseudo_buys).otherwise(0)) / (F.col("clicks") + F.when(add, pseudo_clicks).otherwise(0))).alias(name))
    return join_null_safe(df, rates, [key, DAY, "half"])


# Target-day rates from history ---------------------------------------------

def history_rate(df: DataFrame, key: str, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buys, clicks and rate of the key over the history days, on target-day rows only."""
    hist = (df.filter(F.col("day").isin(*cfg.history_days))
            .groupBy(key).agg(*click_buy_aggs())
            .select(key,
                    F.col("buys").cast("double").alias(f"sliding_2d_be_{key}_buy"),
                    F.col("clicks").cast("double").alias(f"sliding_2d_be_{key}_click"),
                    (F.col("buys") / F.col("clicks")).alias(f"be_{key}_convert"))
            .withColumn("day", F.lit(cfg.target_day)))
    return attach_lookup(df, hist, ["day", key], {f"be_{key}_convert": -1.0})


def smoothed_rate(df: DataFrame, key: str, alpha: float, beta: float,
                  cfg: ClickLogConfig = DEFAULT_CONFIG, name: str | None = None) -> DataFrame:
    """(buy + alpha) / (click + alpha + beta) from the history; the prior mean when unseen."""
    name = name or f"smoothed_{key}_rate"
    hist = (df.filter(F.col("day").isin(*cfg.history_days))
            .groupBy(key).agg(*click_buy_aggs()))
    out = df.join(hist, key, "left")
    buys = F.coalesce(F.col("buys"), F.lit(0)).cast("double")
    clicks = F.coalesce(F.col("clicks"), F.lit(0)).cast("double")
    return (out.withColumn(name, (buys + F.lit(alpha)) / (clicks + F.lit(alpha + beta)))
            .drop("buys", "clicks"))


# Leave-weekday-out pair rates -------------------------------------------------

def divisor_weekday(weekday: Column) -> Column:
    """Weekday whose divisor scales the counts of weekday i: (i + 6) mod 7, and 2 for i = 1."""
    return F.when(weekday == 1, F.lit(2)).otherwise(F.pmod(weekday + 6, F.lit(7)))


def leave_weekday_out_pair_rate(df: DataFrame, divisors: DataFrame, a: str = "user_id",
                                b: str = "shop_id") -> DataFrame:
    """Per click on weekday i: the pair's buys, clicks and rate over all other weekdays.

    Counts are divided by a weekday divisor after the rate is taken. A pair
    with no clicks on other weekdays gets null counts and rate -1. The
    divisor table has one row per weekday.
    """
    prefix = f"sliding_2d_{a}_{b}"
    per_day = df.groupBy(a, b, "weekday").agg(*click_buy_aggs())
    pair = Window.partitionBy(a, b)
    other = per_day.withColumns({
        "other_buys": F.sum("buys").over(pair) - F.col("buys"),
        "other_clicks": F.sum("clicks").over(pair) - F.col("clicks"),
    }).filter(F.col("other_clicks") > 0)
    div = divisors.select(F.col("weekday").alias("div_weekday"), "divisor")
    lookup = (other.withColumn("div_weekday", divisor_weekday(F.col("weekday")))
              .join(div, "div_weekday", "left")
              .select(a, b, "weekday",
                      (F.col("other_buys") / F.col("divisor")).alias(f"{prefix}_buy"),
                      (F.col("other_clicks") / F.col("divisor")).alias(f"{prefix}_click"),
                      (F.col("other_buys") / F.col("other_clicks")).alias(f"{prefix}_convert")))
    return attach_lookup(df, lookup, [a, b, "weekday"], {f"{prefix}_convert": -1.0})


def scoring_pair_rate(df: DataFrame, divisors: DataFrame, a: str = "user_id", b: str = "shop_id",
                      divisor_of: int = 0) -> DataFrame:
    """For unlabelled clicks: the pair's buys, clicks and rate over all labelled history.

    Counts are divided by the divisor of weekday ``divisor_of``.
    """
    prefix = f"sliding_2d_{a}_{b}"
    div = divisors.select(F.col("weekday").alias("div_weekday"), "divisor")
    hist = (df.filter(F.col("is_trade").isNotNull()).groupBy(a, b).agg(*click_buy_aggs())
            .withColumn("div_weekday", F.lit(divisor_of))
            .join(div, "div_weekday", "left")
            .select(a, b,
                    (F.col("buys") / F.col("divisor")).alias(f"{prefix}_buy"),
                    (F.col("clicks") / F.col("divisor")).alias(f"{prefix}_click"),
                    (F.col("buys") / F.col("clicks")).alias(f"{prefix}_convert")))
    return attach_lookup(df.filter(F.col("is_trade").isNull()), hist, [a, b], {f"{prefix}_convert": -1.0})


# Prior-day maxima --------------------------------------------------------------

def prior_days_max(df: DataFrame, key: str, value: str, missing: int = 999,
                   name: str | None = None) -> DataFrame:
    """Maximum of ``value`` per key over all strictly earlier local days; ``missing`` if none."""
    name = name or f"yesterday_max_{value}"
    daily = df.groupBy(key, DAY).agg(F.max(value).alias("_day_max"))
    earlier = Window.partitionBy(key).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    lookup = daily.select(key, DAY, F.max("_day_max").over(earlier).cast("int").alias(name))
    return attach_lookup(df, lookup, [key, DAY], {name: missing})


# Beta prior ----------------------------------------------------------------------

@dataclass
class PriorFit:
    alpha: float
    beta: float
    items: int
    iterations: int
    converged: bool


def click_buy_histogram(df: DataFrame, key: str) -> DataFrame:
    """Number of keys per (clicks, buys) pair over labelled rows."""
    per_key = (df.filter(F.col("is_trade").isNotNull())
               .groupBy(key).agg(F.count(F.lit(1)).alias("clicks"), F.sum("is_trade").cast("long").alias("buys")))
    return per_key.groupBy("clicks", "buys").agg(F.count(F.lit(1)).alias("keys"))


def _moments(hist: DataFrame):
    """Gradient and Hessian parts of the beta-binomial log-likelihood, summed by Spark."""
    def at(al, be):
        k, c, b = F.col("keys"), F.col("clicks"), F.col("buys")
        row = hist.agg(
            F.sum(k * (digamma_col(b + al) - digamma_col(F.lit(al)))),
            F.sum(k * (digamma_col(c - b + be) - digamma_col(F.lit(be)))),
            F.sum(k * (digamma_col(c + (al + be)) - digamma_col(F.lit(al + be)))),
            F.sum(k * (trigamma_col(b + al) - trigamma_col(F.lit(al)))),
            F.sum(k * (trigamma_col(c - b + be) - trigamma_col(F.lit(be)))),
            F.sum(k * (trigamma_col(c + (al + be)) - trigamma_col(F.lit(al + be))))).first()
        return tuple(float(v) for v in row)
    return at


def _next_point(alpha: float, beta: float, m) -> tuple[float, float]:
    """One Newton step on the log-likelihood, or Minka's fixed-point step when
    the Hessian is not negative definite or Newton leaves the positive quadrant."""
    s_buy, s_miss, s_all, t_buy, t_miss, t_all = m
    g_a, g_b = s_buy - s_all, s_miss - s_all
    h_aa, h_bb, h_ab = t_buy - t_all, t_miss - t_all, -t_all
    det = h_aa * h_bb - h_ab * h_ab
    if h_aa < 0 and det > 0:
        step_a = (h_bb * g_a - h_ab * g_b) / det
        step_b = (h_aa * g_b - h_ab * g_a) / det
        new_a, new_b = alpha - step_a, beta - step_b
        if new_a > 0 and new_b > 0:
            return new_a, new_b
    return alpha * s_buy / s_all, beta * s_miss / s_all


def fit_beta_prior(df: DataFrame, key: str, start=(1.0, 1.0), max_iter: int = 1000,
                   tol: float = 1e-9, diverged_at: float = 1e12) -> PriorFit:
    """Maximum-likelihood Beta(alpha, beta) prior of per-key conversion.

    The log is reduced to a histogram of (clicks, buys) pairs weighted by how
    many keys share each pair; the likelihood only depends on that. The
    search starts at ``start`` and takes Newton steps on the beta-binomial
    log-likelihood (digamma and trigamma sums), falling back to Minka's
    fixed point where Newton is not safe; it stops when both parameters move
    by less than ``tol`` of their size. Spark sums over the histogram at every step, so
    nothing on the driver grows with the log.
    """
    hist = click_buy_histogram(df, key).persist()
    try:
        items = int(hist.agg(F.sum("keys")).first()[0] or 0)
        alpha, beta = start
        if items == 0:
            return PriorFit(alpha, beta, 0, 0, False)
        moments = _moments(hist)
        converged = False
        iterations = 0
        for iterations in range(1, max_iter + 1):
            m = moments(alpha, beta)
            if not all(np.isfinite(m)) or m[2] <= 0:
                break
            new_alpha, new_beta = _next_point(alpha, beta, m)
            if not (np.isfinite(new_alpha) and np.isfinite(new_beta)) or new_alpha <= 0 or new_beta <= 0:
                alpha, beta = new_alpha, new_beta
                break
            done = abs(new_alpha - alpha) < tol * max(1.0, alpha) and abs(new_beta - beta) < tol * max(1.0, beta)
            alpha, beta = new_alpha, new_beta
            if done:
                converged = True
                break
            if alpha + beta > diverged_at:
                break
        return PriorFit(float(alpha), float(beta), items, iterations, converged)
    finally:
        hist.unpersist()
