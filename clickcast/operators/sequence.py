"""Per-user sequence features: ranks, positions, gaps and sliding counts.

Every feature here is a function of how many of a user's clicks (optionally
restricted to one item, shop, category or brand) fall before, at and after a
click's second. The clicks are therefore first reduced to one row per
(group keys, second) holding the number of clicks in that second and the
smallest and largest click id. The window functions then run on that reduced
table, where a group holds at most one row per second of the log's span,
however many clicks a hot user or item has.

Every group lies within one user. So the clicks are dealt out by user once,
and each second takes its clicks along through the windows of all groups. Only
the few users who would fill a task by themselves have their clicks spread by
all keys of each group, and joined with the per-second results.

Notation for a group of ``n`` clicks: ``b``, ``p`` and ``a`` are the clicks
strictly before, at (self included) and strictly after the click's second;
the average rank is ``r = b + (p + 1) / 2``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickcast.config import DEFAULT_CONFIG, ClickLogConfig
from clickcast.functions.levels import category_level
from clickcast.functions.time import local_day_number

T = "t"
TASK_CLICKS = 150_000  # a task sorts its clicks many times over, and each sort takes memory
HOT_CLICKS = 100_000  # of one user

# Short tags of the grouping keys used across the sequence features. Every
# group also includes user_id.
GROUP_KEYS: dict[str, list[str]] = {
    "user": ["user_id"],
    "item": ["user_id", "item_id"],
    "shop": ["user_id", "shop_id"],
    "path": ["user_id", "item_category_list"],
    "cat1": ["user_id", "first_category"],
    "brand": ["user_id", "item_brand_id"],
}

# Distinct counts over the user's clicks in one second; used as gap guards
# and as the same-second addend of the centred counts.
SAME_SECOND_DISTINCT = {
    "distinct_paths": "item_category_list",
    "distinct_shops": "shop_id",
    "distinct_items": "item_id",
    "distinct_brands": "item_brand_id",
}


def sequence_base(log: DataFrame, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Narrow projection of the click log used by all sequence features."""
    return log.select(
        "instance_id", "user_id", "item_id", "shop_id", "item_brand_id", "item_category_list",
        category_level(F.col("item_category_list"), 1).alias("first_category"),
        F.col("context_timestamp").alias(T),
    ).withColumn("day_number", local_day_number(F.col(T), cfg))


@dataclass
class SecondRequest:
    """Which per-second statistics one group needs."""

    overall: bool = False
    daily: bool = False
    # name -> (lower, upper) offsets in seconds of a range frame over all days
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    same_second_distinct: bool = False


def up_to(total: Column, ordered: WindowSpec, offset: int) -> Column:
    """``total`` from the start of the group to ``offset`` seconds from the row's own.

    Such a frame only grows from row to row. One with two moving ends is
    summed anew for each row, so counts between two offsets are differences.
    """
    return F.coalesce(total.over(ordered.rangeBetween(Window.unboundedPreceding, offset)), F.lit(0))


def second_table(base: DataFrame, tag: str, req: SecondRequest,
                 cfg: ClickLogConfig = DEFAULT_CONFIG, carried: list[str] | None = None) -> DataFrame:
    """Per-second statistics of one group, keyed by (group keys, t).

    Columns are prefixed with ``{tag}__``: ``p`` (clicks in the second),
    ``first_id``/``last_id``, and for the all-days (``all_``) and same-day
    (``day_``) windows ``b``, ``a``, ``n``, ``prev_t``, ``next_t``, plus one
    column per requested range frame. The columns ``carried`` of a second's
    clicks are kept in an array, clicks.
    """
    keys = GROUP_KEYS[tag]
    aggs = [F.count(F.lit(1)).alias("p"),
            F.min("instance_id").alias("first_id"),
            F.max("instance_id").alias("last_id")]
    if req.same_second_distinct:  # sets of one second are small, and don't copy each row per count as countDistinct does
        aggs += [F.size(F.collect_set(c)).cast("bigint").alias(name) for name, c in SAME_SECOND_DISTINCT.items()]
    if carried:
        aggs.append(F.collect_list(F.struct(*carried)).alias("clicks"))
    agg = (base.groupBy(*keys, T).agg(*aggs)
           .withColumn("day_number", local_day_number(F.col(T), cfg)))

    cols: dict[str, Column] = {}

    def stats(prefix: str, part: list[str]) -> None:
        ordered = Window.partitionBy(*part).orderBy(T)
        whole = Window.partitionBy(*part)
        before = F.coalesce(F.sum("p").over(ordered.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
        total = F.sum("p").over(whole)
        cols[f"{prefix}b"] = before
        cols[f"{prefix}n"] = total
        cols[f"{prefix}prev_t"] = F.lag(T).over(ordered)
        cols[f"{prefix}next_t"] = F.lead(T).over(ordered)

    if req.overall or req.ranges:
        stats("all_", keys)
    if req.daily:
        stats("day_", keys + ["day_number"])
    if req.ranges:
        ordered = Window.partitionBy(*keys).orderBy(T)
        for name, (lo, hi) in req.ranges.items():
            cols[f"rng_{name}"] = up_to(F.sum("p"), ordered, hi) - up_to(F.sum("p"), ordered, lo - 1)
    out = agg.withColumns(cols)
    for prefix in ("all_", "day_"):
        if f"{prefix}b" in cols:
            out = out.withColumn(f"{prefix}a", F.col(f"{prefix}n") - F.col(f"{prefix}b") - F.col("p"))
    value_cols = [c for c in out.columns if c not in keys and c not in (T, "day_number", "clicks")]
    return out.select(*keys, T, *(["clicks"] if carried else []), *[F.col(c).alias(f"{tag}__{c}") for c in value_cols])


def with_second_columns(clicks: DataFrame, tag: str, req: SecondRequest, cfg: ClickLogConfig = DEFAULT_CONFIG) -> DataFrame:
    """``clicks`` with the columns of ``second_table``, without a join: each second takes its clicks along.

    Nothing moves if the clicks are dealt out by user.
    """
    keys = [*GROUP_KEYS[tag], T]
    table = second_table(clicks, tag, req, cfg, [name for name in clicks.columns if name not in keys])
    in_group = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    found = [F.when(in_group, F.col(name)).alias(name) for name in table.columns if name not in (*keys, "clicks")]
    return table.select(*keys, *found, F.inline("clicks"))


def attach_second_tables(base: DataFrame, requests: dict[str, SecondRequest],
                         cfg: ClickLogConfig = DEFAULT_CONFIG, hot_clicks: int = HOT_CLICKS) -> DataFrame:
    """The clicks with the per-second statistics of every requested group.

    Clicks of users with more than ``hot_clicks`` are joined with the
    per-second tables, by all keys of each group.
    """
    hot_users = F.broadcast(base.groupBy("user_id").count().filter(F.col("count") > hot_clicks).select("user_id"))
    tasks = max(base.sparkSession.sparkContext.defaultParallelism, base.count() // TASK_CLICKS)
    out = base.join(hot_users, "user_id", "left_anti").repartition(tasks, "user_id")
    hot = joined = base.join(hot_users, "user_id", "left_semi")
    for tag, req in requests.items():
        out = with_second_columns(out, tag, req, cfg)
        joined = joined.join(second_table(hot, tag, req, cfg), GROUP_KEYS[tag] + [T], "left")
    return out.unionByName(joined)


def c(tag: str, name: str) -> Column:
    return F.col(f"{tag}__{name}")


# Feature expressions over the joined per-second columns -----------------------

def avg_rank(tag: str, scope: str) -> Column:
    return c(tag, f"{scope}_b") + (c(tag, "p") + 1) / 2.0


def percentile(tag: str, scope: str) -> Column:
    return (avg_rank(tag, scope) / c(tag, f"{scope}_n")).cast("double")


def truncated_before(tag: str, scope: str) -> Column:
    return (c(tag, f"{scope}_b") + F.floor((c(tag, "p") - 1) / 2)).cast("bigint")


def truncated_after(tag: str, scope: str) -> Column:
    return (c(tag, f"{scope}_a") + F.floor((c(tag, "p") - 1) / 2)).cast("bigint")


def seen_flag(tag: str) -> Column:
    """1 when the average rank exceeds 1: an earlier click, or a tie at the first second."""
    return F.when(c(tag, "p").isNull(), F.lit(None)).otherwise(
        ((c(tag, "all_b") > 0) | (c(tag, "p") > 1)).cast("int"))


def neighbour_gaps(tag: str) -> tuple[Column, Column]:
    """Gaps to the previous and next distinct second that day; 0 and 0 on a tie."""
    tie = c(tag, "p") > 1
    pre = F.when(tie, F.lit(0)).otherwise(F.coalesce(F.col(T) - c(tag, "day_prev_t"), F.lit(-1)))
    back = F.when(tie, F.lit(0)).otherwise(F.coalesce(c(tag, "day_next_t") - F.col(T), F.lit(-1)))
    keep = c(tag, "p").isNotNull()
    return (F.when(keep, pre).cast("bigint"), F.when(keep, back).cast("bigint"))


def guarded_gaps(tag: str, guard: Column | None) -> tuple[Column, Column]:
    """Gaps to the adjacent click in (t, instance_id) order within the day.

    The first click of a second looks back to the previous second, the last
    looks ahead to the next one, and clicks inside a second are 0 apart. Both
    gaps are 0 when the guard (a same-second distinct count) is not 1.
    """
    iid = F.col("instance_id")
    pre = F.when(iid == c(tag, "first_id"), F.coalesce(F.col(T) - c(tag, "day_prev_t"), F.lit(-1))).otherwise(0)
    back = F.when(iid == c(tag, "last_id"), F.coalesce(c(tag, "day_next_t") - F.col(T), F.lit(-1))).otherwise(0)
    if guard is not None:
        pre = F.when(guard != 1, F.lit(0)).otherwise(pre)
        back = F.when(guard != 1, F.lit(0)).otherwise(back)
    keep = c(tag, "p").isNotNull()
    return (F.when(keep, pre).cast("bigint"), F.when(keep, back).cast("bigint"))


# Families -------------------------------------------------------------------
# Each family lists the per-second statistics it needs and the output columns
# it computes from them, so a job can request several families and pay for
# each group's aggregate, window and join once.

@dataclass
class Family:
    requests: dict[str, SecondRequest]
    outputs: dict[str, Column]


def merge_requests(families: list[Family]) -> dict[str, SecondRequest]:
    merged: dict[str, SecondRequest] = {}
    for fam in families:
        for tag, req in fam.requests.items():
            cur = merged.setdefault(tag, SecondRequest())
            cur.overall |= req.overall
            cur.daily |= req.daily
            cur.same_second_distinct |= req.same_second_distinct
            cur.ranges.update(req.ranges)
    return merged


def same_second_count() -> Family:
    """Rows of the user in the same second: overall, same shop, same first category."""
    return Family(
        {"user": SecondRequest(), "shop": SecondRequest(), "cat1": SecondRequest()},
        {"sametime_click_times": c("user", "p").cast("bigint"),
         "sametime_shop_click_times": c("shop", "p").cast("bigint"),
         "sametime_firstcategory_click_times": c("cat1", "p").cast("bigint")})


def same_second_distinct() -> Family:
    """Distinct paths, shops, items, brands and clicks among the user's clicks in one second."""
    return Family(
        {"user": SecondRequest(same_second_distinct=True)},
        {"user_same_time_firstcategory_counts": c("user", "distinct_paths").cast("bigint"),
         "user_same_time_shop_counts": c("user", "distinct_shops").cast("bigint"),
         "user_same_time_item_counts": c("user", "distinct_items").cast("bigint"),
         "user_same_time_brand_counts": c("user", "distinct_brands").cast("bigint"),
         "sametime_click_times": c("user", "p").cast("bigint")})


def seen_before() -> Family:
    return Family(
        {t: SecondRequest(overall=True) for t in ("path", "shop", "item")},
        {"pre_category_clicked": seen_flag("path"),
         "pre_shopid_clicked": seen_flag("shop"),
         "pre_itemid_clicked": seen_flag("item")})


PERCENTILE_NAMES = {"user": "user_time_rank", "item": "user_item_time_rank",
                    "shop": "user_shop_time_rank", "path": "user_catelist_time_rank",
                    "cat1": "user_cate1_time_rank"}


def time_percentile() -> Family:
    return Family({t: SecondRequest(overall=True) for t in PERCENTILE_NAMES},
                  {name: percentile(t, "all") for t, name in PERCENTILE_NAMES.items()})


def daily_time_percentile() -> Family:
    return Family({t: SecondRequest(daily=True) for t in PERCENTILE_NAMES},
                  {f"{name}_today": percentile(t, "day") for t, name in PERCENTILE_NAMES.items()})


def path_percentile() -> Family:
    """user_cate_rank: the time percentile within (user, category path)."""
    return Family({"path": SecondRequest(overall=True)}, {"user_cate_rank": percentile("path", "all")})


DAILY_POSITION_SUFFIX = {"user": "", "item": "_item_id", "path": "_kind_item",
                         "brand": "_brand_item", "shop": "_shop_item"}


def daily_position(groups: dict[str, str] = DAILY_POSITION_SUFFIX) -> Family:
    """Positions from the start and end of the day; ``groups`` gives each group's column suffix."""
    outputs: dict[str, Column] = {}
    for tag, suffix in groups.items():
        outputs[f"before_click{suffix}"] = truncated_before(tag, "day")
        outputs[f"after_click{suffix}"] = truncated_after(tag, "day")
    return Family({t: SecondRequest(daily=True) for t in groups}, outputs)


def lifetime_position() -> Family:
    return Family({"user": SecondRequest(overall=True)},
                  {"before_click": truncated_before("user", "all"),
                   "after_click": truncated_after("user", "all")})


STRICT_SUFFIX = {"user": "", "item": "_item_id", "cat1": "_kind_item"}


def strict_before_after() -> Family:
    outputs: dict[str, Column] = {}
    for tag, suffix in STRICT_SUFFIX.items():
        outputs[f"before_click{suffix}"] = c(tag, "all_b").cast("bigint")
        outputs[f"after_click{suffix}"] = c(tag, "all_a").cast("bigint")
    return Family({t: SecondRequest(overall=True) for t in STRICT_SUFFIX}, outputs)


NEIGHBOUR_INFIX = {"user": "", "cat1": "_category", "item": "_item_id", "shop": "_shop_id"}


def neighbour_gap() -> Family:
    outputs: dict[str, Column] = {}
    for tag, infix in NEIGHBOUR_INFIX.items():
        pre, back = neighbour_gaps(tag)
        outputs[f"pre{infix}_click_time"] = pre
        outputs[f"back{infix}_click_time"] = back
    return Family({t: SecondRequest(daily=True) for t in NEIGHBOUR_INFIX}, outputs)


# group tag -> (column infix, same-second guard or None)
GUARDED_GAP_GROUPS = {
    "user": ("", "p"),
    "path": ("_category", "distinct_paths"),
    "item": ("_item_id", None),
    "shop": ("_shop_id", "distinct_shops"),
    "brand": ("_item_brand_id", "distinct_brands"),
}


def guarded_gap(groups: dict[str, tuple[str, str | None]] = GUARDED_GAP_GROUPS) -> Family:
    """Gaps to the adjacent clicks that day, zeroed where the guard is not 1."""
    outputs: dict[str, Column] = {}
    for tag, (infix, guard) in groups.items():
        pre, back = guarded_gaps(tag, c("user", guard) if guard else None)
        outputs[f"pre{infix}_click_time"] = pre
        outputs[f"back{infix}_click_time"] = back
    reqs = {t: SecondRequest(daily=True) for t in groups}
    reqs.setdefault("user", SecondRequest()).same_second_distinct = True
    return Family(reqs, outputs)


# group tag -> (column prefix, same-second addend)
CENTRED_GROUPS = {
    "user": (None, "p"),
    "shop": ("shop_15_", "distinct_shops"),
    "path": ("first_category_15_", "distinct_paths"),
    "item": ("item_id_15_", "distinct_items"),
    "brand": ("item_brand_id_15_", "distinct_brands"),
}


def centred_count(seconds: int = 900,
                  groups: dict[str, tuple[str | None, str]] = CENTRED_GROUPS) -> Family:
    """Clicks in [t - s, t) and (t, t + s], and their sum plus a same-second distinct count."""
    outputs: dict[str, Column] = {}
    reqs: dict[str, SecondRequest] = {}
    minutes = seconds // 60
    for tag, (prefix, addend) in groups.items():
        reqs[tag] = SecondRequest(ranges={"centred_before": (-seconds, -1), "centred_after": (1, seconds)})
        before = c(tag, "rng_centred_before").cast("bigint")
        after = c(tag, "rng_centred_after").cast("bigint")
        total = (before + after + c("user", addend)).cast("bigint")
        if prefix is None:
            names = (f"before_{minutes}_times", f"after_{minutes}_times", f"sliding_{minutes}_click_times")
        else:
            names = (f"{prefix}before_times", f"{prefix}after_times", f"{prefix}sliding_click_times")
        outputs.update(dict(zip(names, (before, after, total))))
    reqs.setdefault("user", SecondRequest()).same_second_distinct = True
    return Family(reqs, outputs)


TRAILING_GROUPS = {"user": None, "shop": "shop", "path": "first_category",
                   "item": "item_id", "brand": "item_brand_id"}


def trailing_count(spans=(3600, 10800)) -> Family:
    """Clicks in [t - s, t) for each span s; the click's own second is excluded."""
    outputs: dict[str, Column] = {}
    reqs: dict[str, SecondRequest] = {}
    for s in spans:
        for tag, prefix in TRAILING_GROUPS.items():
            reqs.setdefault(tag, SecondRequest()).ranges[f"trail_{s}"] = (-s, -1)
            name = f"before_{s}_times" if prefix is None else f"{prefix}_{s}_before_times"
            outputs[name] = c(tag, f"rng_trail_{s}").cast("bigint")
    return Family(reqs, outputs)


OPEN_WINDOW_NAMES = {"user": "user_sliding_click", "cat1": "user_sliding_kinditem_click",
                     "item": "user_sliding_item_click"}


def open_window_count(minutes: int = 15) -> Family:
    """Clicks with |t' - t| < 60 m seconds, the click itself and ties included."""
    half = 60 * minutes - 1
    reqs = {t: SecondRequest(ranges={f"open_{minutes}": (-half, half)}) for t in OPEN_WINDOW_NAMES}
    outputs = {f"{name}_{minutes}": c(t, f"rng_open_{minutes}").cast("bigint")
               for t, name in OPEN_WINDOW_NAMES.items()}
    return Family(reqs, outputs)


def sequence_features(log: DataFrame, families: list[Family],
                      cfg: ClickLogConfig = DEFAULT_CONFIG, base: DataFrame | None = None) -> DataFrame:
    """instance_id plus the output columns of every family, one row per click.

    A null group key (for example a path without a first category) gives
    null features for that group, as the click belongs to no group.
    """
    if base is None:
        base = sequence_base(log, cfg)
    joined = attach_second_tables(base, merge_requests(families), cfg)
    outputs: dict[str, Column] = {}
    for fam in families:
        outputs.update(fam.outputs)
    return joined.select("instance_id", *[expr.alias(name) for name, expr in outputs.items()])


# Category history -------------------------------------------------------------

def user_second_categories(seconds: DataFrame, user_cats: DataFrame) -> DataFrame:
    """Each user's click seconds paired with every category of that user.

    The pairs are built by user and day: the user's categories are repeated
    for each of their days, so a very active user's pairs are spread over as
    many tasks as there are days.
    """
    seconds = seconds.withColumn("_day", F.floor(F.col(T) / 86400))
    by_day = seconds.select("user_id", "_day").distinct().join(user_cats, "user_id")
    return seconds.join(by_day, ["user_id", "_day"]).drop("_day")


def category_history(log: DataFrame) -> DataFrame:
    """Per (click, category): the user's strictly earlier and later clicks in that category.

    A click's categories are the path elements after the root. For every
    click and every category the user ever clicked, before and after count
    the user's clicks in that category at earlier and later seconds. Pairs
    where both are 0 are left out (they stand for 0).

    Clicks are reduced to (user, category, second) counts; the user's click
    seconds are paired with the categories of that same user (the size of
    the output itself, spread by day), and one running sum per (user, category) gives the counts.
    """
    base = log.select("instance_id", "user_id", F.col("context_timestamp").alias(T), "item_category_list")
    cats = F.filter(F.split(F.col("item_category_list"), ";"), lambda _, i: i > 0)
    events = (base.select("user_id", T, F.explode(F.array_distinct(cats)).alias("category"))
              .withColumn("category_id", F.col("category").try_cast("bigint"))
              .filter(F.col("category_id").isNotNull())
              .groupBy("user_id", "category_id", T).agg(F.count(F.lit(1)).alias("hits")))
    user_cats = events.select("user_id", "category_id").distinct()
    seconds = base.select("user_id", T).distinct()
    queries = user_second_categories(seconds, user_cats).withColumn("hits", F.lit(0).cast("bigint"))
    both = events.unionByName(queries).groupBy("user_id", "category_id", T).agg(F.sum("hits").alias("hits"))
    w = Window.partitionBy("user_id", "category_id").orderBy(T)
    counted = both.withColumns({
        "before_clicks": F.coalesce(F.sum("hits").over(w.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "total": F.sum("hits").over(Window.partitionBy("user_id", "category_id")),
    }).withColumn("after_clicks", F.col("total") - F.col("before_clicks") - F.col("hits"))
    counted = counted.filter((F.col("before_clicks") + F.col("after_clicks")) > 0)
    return (base.select("instance_id", "user_id", T)
            .join(counted, ["user_id", T])
            .select("instance_id", "category_id",
                    F.col("before_clicks").cast("bigint"), F.col("after_clicks").cast("bigint")))
