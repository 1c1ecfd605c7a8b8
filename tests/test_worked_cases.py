"""Hand-worked cases: ties within a second, interval edges, the month boundary
and small scalar cases."""

import math

import pytest
from pyspark.sql import functions as F

from clicks import clicks, local
from clickcast.functions.levels import level_ratios, score_bucket, with_category_levels
from clickcast.functions.time import with_time_parts
from clickcast.operators import rates as R
from clickcast.operators import sequence as S
from clickcast.operators.prepare import enrich, repair_sales_level
from clickcast.sources.click_text import read_click_lines


def by_id(df, cols):
    return {r["instance_id"]: tuple(r[c] for c in cols) for r in df.collect()}


# One user on one day; t is seconds after 10:00 local.
TIES = [(0, 9001), (0, 9001), (900, 9001), (900, 9002), (900, 9003), (901, 9001), (4500, 9002)]


@pytest.fixture(scope="module")
def tie_features(spark):
    rows = [{"context_timestamp": local(2, 10) + t, "shop_id": shop} for t, shop in TIES]
    families = [S.time_percentile(), S.centred_count(),
                S.trailing_count(), S.open_window_count(), S.seen_before(), S.neighbour_gap(),
                S.guarded_gap()]
    return S.sequence_features(clicks(spark, rows), families).cache()


def test_average_rank_percentile(tie_features):
    got = by_id(tie_features, ["user_time_rank"])
    expected = [1.5, 1.5, 4, 4, 4, 6, 7]
    for i, r in enumerate(expected, start=1):
        assert got[i][0] == pytest.approx(r / 7)


def test_truncated_and_strict_positions(spark):
    df = clicks(spark, [{"context_timestamp": local(2, 10) + t, "shop_id": shop} for t, shop in TIES])
    truncated = by_id(S.sequence_features(df, [S.daily_position()]), ["before_click", "after_click"])
    strict = by_id(S.sequence_features(df, [S.strict_before_after()]), ["before_click", "after_click"])
    assert [truncated[i] for i in range(1, 8)] == [(0, 5), (0, 5), (3, 3), (3, 3), (3, 3), (5, 1), (6, 0)]
    assert [strict[i] for i in range(1, 8)] == [(0, 5), (0, 5), (2, 2), (2, 2), (2, 2), (5, 1), (6, 0)]


def test_centred_trailing_and_open_counts(tie_features):
    got = by_id(tie_features, ["before_15_times", "after_15_times", "sliding_15_click_times",
                               "before_3600_times", "user_sliding_click_15"])
    expected = {1: (0, 3, 5, 0, 2), 2: (0, 3, 5, 0, 2), 3: (2, 1, 6, 2, 4), 4: (2, 1, 6, 2, 4),
                5: (2, 1, 6, 2, 4), 6: (3, 0, 4, 5, 4), 7: (0, 0, 1, 4, 1)}
    assert got == expected


def test_shop_keyed_features(tie_features):
    got = by_id(tie_features, ["pre_shopid_clicked", "pre_shop_id_click_time", "back_shop_id_click_time",
                               "shop_15_sliding_click_times"])
    expected = {1: (1, -1, 0, 2), 2: (1, 0, 900, 2), 3: (1, 0, 0, 6), 4: (0, 0, 0, 3),
                5: (0, 0, 0, 3), 6: (1, 1, -1, 2), 7: (1, 3600, -1, 1)}
    assert got == expected


def test_neighbour_gap_by_shop(spark):
    rows = [{"context_timestamp": local(2, 10) + t, "shop_id": shop} for t, shop in TIES]
    got = by_id(S.sequence_features(clicks(spark, rows), [S.neighbour_gap()]),
                ["pre_shop_id_click_time", "back_shop_id_click_time"])
    assert got == {1: (0, 0), 2: (0, 0), 3: (900, 1), 4: (-1, 3600), 5: (-1, -1), 6: (1, -1), 7: (3600, -1)}


def test_gaps_and_trailing_count_do_not_cross_midnight(spark):
    rows = [{"context_timestamp": local(2, 23, 59, 30)}, {"context_timestamp": local(3, 0, 0, 30)}]
    got = by_id(S.sequence_features(clicks(spark, rows), [S.neighbour_gap(), S.guarded_gap(),
                                                            S.trailing_count()]),
                ["pre_click_time", "back_click_time", "before_3600_times"])
    assert got[1][:2] == (-1, -1) and got[2][:2] == (-1, -1)
    assert got[2][2] == 1


# Rates and the month boundary: (item, day offset, hour, label, raw sales)
MONTH = [("X", 0, 9, 1, 3), ("X", 0, 9, 0, 5), ("X", 1, 13, 0, 2), ("X", 7, 9, 1, 4), ("X", 7, 10, 0, 4),
         ("X", 7, 11, 1, -1), ("X", 7, 14, None, 4), ("Y", 7, 14, None, -1)]


@pytest.fixture(scope="module")
def month_log(spark):
    rows = [{"item_id": 1 if item == "X" else 2, "context_timestamp": local(day, hour), "is_trade": y,
             "item_sales_level": sales} for item, day, hour, y, sales in MONTH]
    return enrich(clicks(spark, rows)).cache()


def test_leave_hour_out_rates(month_log):
    t1 = by_id(R.leave_hour_out_rate(month_log, "item_id"), ["be_item_id_convert"])
    t2 = by_id(R.holdout_hour_rate(month_log, "item_id"), ["be_item_id_convert"])
    assert [t1[i][0] for i in range(1, 9)] == pytest.approx([-1, -1, -1, 0.5, 1, 0.5, 2 / 3, -1])
    assert [t2[i][0] for i in range(1, 9)] == pytest.approx([-1, -1, -1, 0, 1, 0.5, 0.5, -1])


def test_history_rate_prior_max_and_repair(month_log):
    t4 = by_id(R.history_rate(month_log, "item_id"), ["be_item_id_convert"])
    assert [t4[i][0] for i in range(1, 9)] == pytest.approx([-1, -1, -1, 1 / 3, 1 / 3, 1 / 3, 1 / 3, -1])
    w13 = by_id(R.prior_days_max(month_log, "item_id", "item_sales_level"), ["yesterday_max_item_sales_level"])
    assert [w13[i][0] for i in range(1, 9)] == [999, 999, 5, 5, 5, 5, 5, 999]
    a8 = by_id(repair_sales_level(month_log), ["item_sales_level"])
    assert [a8[i][0] for i in range(1, 9)] == [5, 5, 2, 4, 4, 4, 4, -1]


def test_leave_weekday_out_pair_rate(spark):
    # 2018-09-03 is a Monday (day offset 3), 2018-09-04 a Tuesday.
    rows = ([{"context_timestamp": local(3, 10), "is_trade": y} for y in (1, 0)]
            + [{"context_timestamp": local(4, 10), "is_trade": 0} for _ in range(3)])
    df = enrich(clicks(spark, rows))
    divisors = spark.createDataFrame([(w, float(w + 1)) for w in range(7)], "weekday int, divisor double")
    got = by_id(R.leave_weekday_out_pair_rate(df, divisors),
                ["sliding_2d_user_id_shop_id_buy", "sliding_2d_user_id_shop_id_click",
                 "sliding_2d_user_id_shop_id_convert"])
    assert got[1] == pytest.approx((0, 3 / 7, 0))
    assert got[3] == pytest.approx((1 / 3, 2 / 3, 1 / 2))


def test_smoothed_rate(spark):
    rows = ([{"context_timestamp": local(1, 10), "is_trade": 1 if i < 2 else 0} for i in range(10)]
            + [{"item_id": 99, "context_timestamp": local(7, 10)}])
    got = by_id(R.smoothed_rate(enrich(clicks(spark, rows)), "item_id", 1.0, 9.0), ["smoothed_item_id_rate"])
    assert got[1][0] == pytest.approx(0.15)
    assert got[11][0] == pytest.approx(0.1)


def test_time_parts(spark):
    rows = [{"context_timestamp": t} for t in (1535644800, 1536292799, 1536292800)]
    got = by_id(with_time_parts(clicks(spark, rows)), ["day", "hour", "weekday"])
    assert got == {1: (31, 0, 4), 2: (7, 11, 4), 3: (7, 12, 4)}


def test_category_levels(spark):
    rows = [{"item_category_list": p} for p in ("1;2;3", "1;2", "1")]
    got = by_id(with_category_levels(clicks(spark, rows)), ["first_category", "second_category"])
    assert got == {1: (2, 3), 2: (2, None), 3: (None, None)}


def test_level_ratios(spark):
    rows = [{"item_price_level": 6, "item_sales_level": s} for s in (3, -1, 0)]
    got = by_id(level_ratios(clicks(spark, rows)), ["price_sale_rate"])
    assert got == {1: (2.0,), 2: (-1.0,), 3: (None,)}


def test_score_bucket(spark):
    values = [1.0, 1.2, 0.995, 0.9949, 0.95, 0.9499, -1.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(score_bucket(F.col("v"))).collect()] == [10, 9, 9, 8, 0, None, -1]


def test_long_ids_survive_repeated_separators(spark):
    # Made-up score-set line for the test: a 19-digit id followed by two spaces and a tab.
    fields = ["9223372036854775001  ", "1", "1;2", "3;4", "5", "6", "1", "2", "3", "4", "7\t", "0", "1001",
              "2002", "3003", "8", "1536300000", "4001", "-1", "9", "10", "0.98", "5010", "0.97", "0.96", "0.95"]
    line = " ".join(fields) + " \r"
    lines = spark.createDataFrame([("f.txt", 2, line)], "source_file string, line_no long, line string")
    row = read_click_lines(lines).first()
    assert row["instance_id"] == 9223372036854775001
    assert row["user_id"] == 7 and row["shop_score_description"] == 0.95


def test_category_history_of_one_very_busy_user(spark):
    # Made-up clicks of one user over three days, several in the same second.
    rows = [(i, 1, 1535644800 + 5000 * (i // 3), f"0;{i % 4};{i % 3 + 10}") for i in range(150)]
    log = spark.createDataFrame(rows, "instance_id long, user_id long, context_timestamp long, item_category_list string")
    want = []
    for i, _, t, _ in rows:
        for category in [0, 1, 2, 3, 10, 11, 12]:
            times = [r[2] for r in rows if str(category) in r[3].split(";")[1:]]
            counts = sum(x < t for x in times), sum(x > t for x in times)
            want += [(i, category, *counts)] if any(counts) else []
    assert sorted(tuple(r) for r in S.category_history(log).collect()) == sorted(want)
