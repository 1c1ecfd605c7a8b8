"""Traffic counts and shares attached to every click.

A count's keys are entities (user, item, shop, brand, city, category), which
have many values, and coded levels and the day, which have few. All counts of
an entity, by level, day and so on, are taken where the clicks lie once they
are dealt out by it. So the clicks move once per entity and not once per count,
and no table of counts as long as the log is built.

The few users, items and so on that would fill a task by themselves get a table
of all their counts, with those per level and day in small maps. So does an entity
of few values, like the city. These tables are small and are sent to the clicks.

A click whose key is null belongs to no group, so its count is null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.operators.joins import join_null_safe

USER_KEYS = ["user_id", "user_star_level", "user_occupation_id", "user_age_level", "user_gender_id"]
LEVEL_KEYS = USER_KEYS[1:]  # coded integers with few values
ITEM_KEYS = ["shop_id", "item_brand_id", "item_city_id", "item_id", "first_category"]
COUNT_KEYS = USER_KEYS + ITEM_KEYS
USER_ITEM_PAIRS = [(a, b) for a in USER_KEYS for b in ITEM_KEYS]
DAY = "day_number"
TASK_CLICKS = 100_000  # a task sorts its clicks many times over, and each sort takes memory
HOT_CLICKS = 100_000  # of one user, item and so on
FEW_VALUES = 1_000  # whose counts every executor can hold

NO_DAY = -(1 << 30)  # no date has this day number
DAY_STEP = 1 << 32  # so that a day and a coded level make one number


def attach_level_counts(out: DataFrame, df: DataFrame, specs: list[tuple[str, list[str]]]) -> DataFrame:
    """``out`` with counts of ``df`` over coded levels and days only, all in one join.

    Together these have few values, so all counts come from one small table
    with a row per combination.
    """
    levels = sorted({k for _, keys in specs for k in keys})
    cells = df.groupBy(*levels).agg(F.count("*").alias("_clicks"))
    counts = {name: F.when(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]), F.sum("_clicks").over(Window.partitionBy(*keys)))
              for name, keys in specs}
    return join_null_safe(out, F.broadcast(cells.select(*levels, *[c.alias(name) for name, c in counts.items()])), levels)


def entity_counts(df: DataFrame, entity: list[str], levels: list[str | None], daily: bool) -> DataFrame:
    """One row per ``entity`` with a map, counts_0 and on, for each of ``levels``.

    None stands for the entity's clicks of any level. The map leads from a day
    and a value of the level (see ``place``) to the clicks of that day and of
    all days. Without ``daily`` all days are one. Its size doesn't grow with the clicks.
    """
    values = F.array(*[F.lit(0).cast("long") if level is None else F.col(level).cast("long") for level in levels])
    rows = df.dropna(subset=entity).select(*entity, day_of(daily).alias("_day"), F.posexplode(values).alias("_level", "_value"))
    kind = [*entity, "_level", "_value"]
    counts = rows.filter("_value IS NOT NULL").groupBy(*kind, "_day").agg(F.count("*").alias("_clicks"))
    entries = F.transform("_days", lambda d: F.struct(place(d["_day"], F.col("_value")), F.struct(d["_clicks"].alias("day"), F.col("_all").alias("all"))))
    counts = counts.repartition(*entity)  # once for both steps that follow
    of_level = [F.flatten(F.collect_list(F.when(F.col("_level") == i, F.col("_entries")))) for i in range(len(levels))]
    counts = counts.groupBy(*kind).agg(F.collect_list(F.struct("_day", "_clicks")).alias("_days"), F.sum("_clicks").alias("_all"))
    return (counts.select(*entity, "_level", entries.alias("_entries")).groupBy(*entity)
            .agg(*[F.map_from_entries(e).alias(f"counts_{i}") for i, e in enumerate(of_level)]))


def day_of(daily: bool) -> Column:
    return F.coalesce(F.col(DAY), F.lit(NO_DAY)) if daily else F.lit(NO_DAY)


def place(day: Column, value: Column) -> Column:
    return day.cast("long") * DAY_STEP + value


def attach_user_counts(df: DataFrame, specs: list[tuple[str, list[str]]], hot_clicks: int = HOT_CLICKS) -> DataFrame:
    """``df`` with counts that have the user among their keys. The clicks move once, by user.

    Clicks without a user, and those of users with more than ``hot_clicks``,
    are joined with tables of their counts.
    """
    users = df.groupBy("user_id").count()
    apart = users.filter(F.col("user_id").isNull() | (F.col("count") > hot_clicks)).select("user_id").collect()  # few, as each has many clicks
    hot = [row.user_id for row in apart if row.user_id is not None]
    is_apart = F.col("user_id").isNull() | F.col("user_id").isin(hot)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_CLICKS)
    out = df.filter(~is_apart).repartition(tasks, "user_id")
    for name, keys in in_shared_order(specs, "user_id"):
        clicks = F.count("*").over(Window.partitionBy(*keys))
        out = out.withColumn(name, F.when(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]), clicks))
    return out.unionByName(attach_entity_counts(df.filter(is_apart), specs)) if apart else out


def attach_counts(df: DataFrame, specs: list[tuple[str, list[str]]], hot_clicks: int = HOT_CLICKS, few_values: int = FEW_VALUES) -> DataFrame:
    """Add one column per (name, keys): the number of rows sharing those keys. Callers select the columns by name."""
    of_user = [s for s in specs if "user_id" in s[1]]
    found: dict[str, Column] = {}
    out = packed(attach_user_counts(df, of_user, hot_clicks), of_user, "user_id", found) if of_user else df
    rest = [s for s in specs if s not in of_user]
    common = {key: common_values(df, key, hot_clicks, few_values) for key in ITEM_KEYS if any(key in keys for _, keys in rest)}
    for key, (_, is_all) in sorted(common.items(), key=lambda c: c[1][1]):  # those that move the clicks first, while a click has few counts
        wanted = [s for s in rest if key in s[1]]
        rest = [s for s in rest if s not in wanted]
        out = packed(attach_dealt_counts(out, df, key, wanted, *common[key]), wanted, key, found)
    out = attach_entity_counts(out, rest, df)
    return out.select(*df.columns, *[found.get(name, F.col(name)).alias(name) for name, _ in specs])


def packed(out: DataFrame, specs: list[tuple[str, list[str]]], key: str, found: dict[str, Column]) -> DataFrame:
    """``out`` with the counts ``specs`` in arrays, as rows of many columns take far longer to sort; ``found`` gets each count's place.

    Daily counts of pairs have an array of their own, which isn't built if none of them is used.
    """
    names = [name for name, _ in specs]
    arrays = {f"_{key}_daily_pairs": [name for name, keys in specs if DAY in keys and len(keys) > 2],
              f"_{key}": [name for name, keys in specs if DAY not in keys or len(keys) < 3]}
    arrays = {array: held for array, held in arrays.items() if held}
    found |= {name: F.get(array, F.lit(i)) for array, held in arrays.items() for i, name in enumerate(held)}
    return out.select(*[c for c in out.columns if c not in names], *[F.array(*held).alias(array) for array, held in arrays.items()])


def common_values(df: DataFrame, key: str, hot_clicks: int, few_values: int) -> tuple[list, bool]:
    """The values of ``key`` with more than ``hot_clicks`` rows, or all if they are few; and whether they are all."""
    sizes = df.dropna(subset=[key]).groupBy(key).count()
    most = sizes.orderBy(F.desc("count")).limit(few_values + 1).collect()
    if len(most) <= few_values:
        return [row[0] for row in most], True
    least = max(hot_clicks, most[-1]["count"])  # so that few are above it
    return [row[0] for row in most if row["count"] > least], False


def attach_dealt_counts(out: DataFrame, df: DataFrame, key: str, specs: list[tuple[str, list[str]]], common: list, is_all: bool) -> DataFrame:
    """``out`` with counts of the rows of ``df`` that have ``key`` among their keys.

    Clicks of ``common`` values look their counts up. Unless these are all
    values, the clicks are dealt out by ``key`` and the others' counts taken there.
    """
    columns = out.columns
    if common:
        out = attach_entity_counts(out, specs, df.filter(F.col(key).isin(common)), send=True)
    if is_all:
        return out if common else out.select("*", *[F.lit(None).cast("long").alias(name) for name, _ in specs])
    # rows that need no count here stay spread over as many tasks as they come from
    apart = F.col(key).isNull() | F.col(key).isin(common)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_CLICKS)
    out = out.withColumn("_from", F.when(apart, F.spark_partition_id()).otherwise(-1)).repartition(tasks, key, "_from")
    for name, keys in in_shared_order(specs, key):
        clicks = F.when(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]), F.count("*").over(Window.partitionBy(key, "_from", *keys[1:])))
        out = out.withColumn(name, F.coalesce(name, clicks) if common else clicks)
    return out.select(*columns, *[name for name, _ in specs])


def in_shared_order(specs: list[tuple[str, list[str]]], first: str) -> list[tuple[str, list[str]]]:
    """``specs`` such that a count by day comes before that of all days, which needs no other order; ``first`` leads the keys and the day ends them."""
    ordered = sorted(specs, key=lambda s: (sorted(set(s[1]) - {DAY}), DAY not in s[1]))
    return [(name, sorted(keys, key=lambda k: (k == DAY, k != first))) for name, keys in ordered]


def attach_entity_counts(out: DataFrame, specs: list[tuple[str, list[str]]], df: DataFrame | None = None, send: bool = False) -> DataFrame:
    """``out`` with counts of the rows of ``df`` (by default its own).

    All counts of an entity (an item, or a user and a shop) come with one join, whatever
    levels and days they are split by. With ``send`` the tables of counts are known to be small, and the clicks stay where they are.
    """
    df = out if df is None else df
    entities: dict[tuple[str, ...], list[tuple[str, list[str]]]] = {}
    for name, keys in specs:
        entities.setdefault(tuple(k for k in keys if k not in (DAY, *LEVEL_KEYS)), []).append((name, keys))
    for entity, wanted in sorted(entities.items(), key=lambda e: -len(e[0])):
        if not entity:
            out = attach_level_counts(out, df, wanted)
            continue
        level_of = {name: next((k for k in keys if k in LEVEL_KEYS), None) for name, keys in wanted}
        levels = list(dict.fromkeys(level_of.values()))
        daily = any(DAY in keys for _, keys in wanted)
        found = [F.col(f"counts_{i}")[place(day_of(daily), F.lit(0) if level is None else F.col(level))] for i, level in enumerate(levels)]
        columns = []
        for name, keys in wanted:
            clicks = found[levels.index(level_of[name])]
            columns.append((F.when(F.col(DAY).isNotNull(), clicks["day"]) if DAY in keys else clicks["all"]).alias(name))
        table = entity_counts(df, list(entity), levels, daily)
        out = out.join(F.broadcast(table) if send else table, list(entity), "left").select(*out.columns, *columns)
    return out


def key_count_specs() -> list[tuple[str, list[str]]]:
    return [(f"all_{f}_click_times", [f]) for f in COUNT_KEYS]


def pair_count_specs() -> list[tuple[str, list[str]]]:
    return [(f"all_{a}_{b}_click_times", [a, b]) for a, b in USER_ITEM_PAIRS]


def daily_key_count_specs() -> list[tuple[str, list[str]]]:
    return [(f"be_curday_{f}_click", [DAY, f]) for f in COUNT_KEYS]


def daily_pair_count_specs() -> list[tuple[str, list[str]]]:
    return [(f"curday_{a}_click_{b}_times", [DAY, a, b]) for a, b in USER_ITEM_PAIRS]


def daily_total_specs() -> list[tuple[str, list[str]]]:
    return [("be_curday_all_click", [DAY])]


SHARE_KEYS = ["shop_id", "item_brand_id", "item_id", "first_category"]


def ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def daily_share_columns() -> dict[str, Column]:
    """Share of the day's clicks per shop, brand, item and first category."""
    return {f"be_curday_{f}_portition": ratio(f"be_curday_{f}_click", "be_curday_all_click")
            for f in SHARE_KEYS}


def item_category_share_column() -> Column:
    return ratio("be_curday_item_id_click", "be_curday_first_category_click")


def pair_share_columns() -> dict[str, Column]:
    """n(a, b) / n(b) and n(a, b) / n(a) over the whole log."""
    cols: dict[str, Column] = {}
    for a, b in USER_ITEM_PAIRS:
        pair = f"all_{a}_{b}_click_times"
        cols[f"all_{a}_to_{b}_portition"] = ratio(pair, f"all_{b}_click_times")
        cols[f"all_fan_{a}_to_{b}_portition"] = ratio(pair, f"all_{a}_click_times")
    return cols
