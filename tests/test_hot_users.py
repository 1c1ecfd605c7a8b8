"""Sequence features of users with few and with very many clicks come by different ways and agree."""

import pytest

from clickcast.operators import sequence as S
from clickcast.plans.sequence import SEQUENCE_TABLE_FAMILIES
from tests.clicks import clicks, local


def features(spark, hot_clicks):
    rows = [{"user_id": 1 + i % 3, "item_id": i % 4, "item_brand_id": None if i % 5 == 0 else i % 2, "shop_id": i % 3,
             "context_timestamp": local(i // 20, 23, 0, i * i % 37 * 90 if i % 20 else 0)} for i in range(60)]
    base = S.sequence_base(clicks(spark, rows))
    requests = S.merge_requests([f() for f in SEQUENCE_TABLE_FAMILIES])
    out = S.attach_second_tables(base, requests, hot_clicks=hot_clicks)
    return sorted(map(str, out.select(sorted(out.columns)).collect()))


@pytest.mark.parametrize("hot_clicks", [0, 19])
def test_hot_users_get_the_same_features(spark, hot_clicks):
    assert features(spark, hot_clicks) == features(spark, 1000)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clicks_are_dealt_out_once_for_all_groups(spark):
    """Most clicks move once, by user, and not again for each group; the joins left are those of hot users."""
    out = S.with_second_columns(S.sequence_base(clicks(spark, [{}])).repartition(4, "user_id"), "item", S.SecondRequest(daily=True))
    out = S.with_second_columns(out, "shop", S.SecondRequest(overall=True))
    assert plan_of(out).count("Exchange hashpartitioning") == 1
