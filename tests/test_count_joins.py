"""All counts of an entity come with one join, and equal a count of the rows."""

import random
import re

from clickcast.operators import counts as C
from clickcast.plans.counts import COUNT_TABLE_SPECS


def made_up_clicks(spark, n=400):
    """A hot item, and every attribute null at times."""
    rng = random.Random(9)
    columns = [*C.COUNT_KEYS, C.DAY]
    rows = [(i, *[rng.choice([None, -1, 7, 7, 7, rng.randrange(40)]) for _ in columns]) for i in range(n)]
    longs = {"user_id", *C.ITEM_KEYS}
    schema = ", ".join(f"{c} {'long' if c in longs else 'int'}" for c in columns)
    return columns, rows, spark.createDataFrame(rows, f"instance_id long, {schema}")


def test_counts_equal_a_count_of_rows(spark):
    columns, rows, clicks = made_up_clicks(spark)
    out = C.attach_counts(clicks, COUNT_TABLE_SPECS).collect()
    assert len(out) == len(rows)
    for name, keys in COUNT_TABLE_SPECS:
        at = [1 + columns.index(k) for k in keys]
        seen = {}
        for r in rows:
            seen.setdefault(tuple(r[i] for i in at), []).append(r[0])
        want = {i: None if None in key else len(ids) for key, ids in seen.items() for i in ids}
        assert {r.instance_id: r[name] for r in out} == want, name


def test_counts_of_hot_users_equal_those_of_others(spark):
    columns, rows, clicks = made_up_clicks(spark)
    specs = [s for s in COUNT_TABLE_SPECS if "user_id" in s[1]]
    names = ["instance_id", *[name for name, _ in specs]]
    without, some, most = (sorted(map(tuple, C.attach_user_counts(clicks, specs, hot).select(names).collect())) for hot in (1000, 50, 2))
    assert without == some == most and len(without) == len(rows)


def test_counts_taken_where_clicks_lie_equal_those_looked_up(spark):
    _, rows, clicks = made_up_clicks(spark)
    names = ["instance_id", *[name for name, _ in COUNT_TABLE_SPECS]]
    looked_up, hot_apart, in_place = (sorted(map(str, C.attach_counts(clicks, COUNT_TABLE_SPECS, hot, few).select(names).collect()))
                                      for hot, few in ((1000, 1000), (20, 5), (1000, 5)))
    assert looked_up == hot_apart == in_place and len(in_place) == len(rows)


def test_no_table_of_counts_is_joined_where_values_are_many(spark):
    _, _, clicks = made_up_clicks(spark)
    specs = [s for s in C.pair_count_specs() if "item_id" in s[1] and "user_id" not in s[1]]
    plan = C.attach_counts(clicks, specs, few_values=5)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.findall(r"\bJoin\b", plan)


def test_clicks_are_joined_once_per_entity(spark):
    _, _, clicks = made_up_clicks(spark, 5)
    clicks = clicks.filter("user_id IS NOT NULL")
    plan = C.attach_counts(clicks, COUNT_TABLE_SPECS)._jdf.queryExecution().optimizedPlan().toString()
    # five item attributes, and one table for levels and days; a user's counts need no join
    assert len(re.findall(r"\bJoin\b", plan)) == 6
