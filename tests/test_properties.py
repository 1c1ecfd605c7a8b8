"""Properties on generated click sets, checked against plain-Python counts:
sequence features under ties and window edges, independence from input order
and partitioning, and leave-out rates that ignore the click's own label."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicks import clicks, local
from clickcast.operators import rates as R
from clickcast.operators import sequence as S
from clickcast.operators.prepare import enrich

# Offsets chosen to put clicks on and next to the window edges (900, 3600 s)
# and in the same second.
OFFSETS = [0, 1, 899, 900, 901, 1800, 3599, 3600, 3601, 5000]

click_rows = st.lists(
    st.tuples(st.sampled_from([1, 2]),          # user
              st.sampled_from([0, 1]),          # day offset
              st.sampled_from(OFFSETS),         # seconds after 10:00
              st.sampled_from([9, 10])),        # shop
    min_size=1, max_size=20)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_sequence(rows):
    """Per click id: user percentile, strict before/after, trailing hour, open 15-minute count,
    and the per-shop trailing hour."""
    out = {}
    for i, (u, d, off, shop) in enumerate(rows, start=1):
        t = local(d, 10) + off
        mine = [(local(d2, 10) + o2, s2) for (u2, d2, o2, s2) in rows if u2 == u]
        b = sum(1 for t2, _ in mine if t2 < t)
        p = sum(1 for t2, _ in mine if t2 == t)
        a = sum(1 for t2, _ in mine if t2 > t)
        n = len(mine)
        trail = sum(1 for t2, _ in mine if t - 3600 <= t2 < t)
        shop_trail = sum(1 for t2, s2 in mine if s2 == shop and t - 3600 <= t2 < t)
        open15 = sum(1 for t2, _ in mine if abs(t2 - t) < 900)
        out[i] = ((b + (p + 1) / 2) / n, b, a, trail, shop_trail, open15)
    return out


@SETTINGS
@given(rows=click_rows, parts=st.integers(min_value=1, max_value=4))
def test_sequence_features_match_brute_force(spark, rows, parts):
    df = clicks(spark, [{"user_id": u, "context_timestamp": local(d, 10) + off, "shop_id": shop}
                        for u, d, off, shop in rows]).repartition(parts)
    got = S.sequence_features(df, [S.time_percentile(), S.strict_before_after(), S.trailing_count(),
                                   S.open_window_count()])
    cols = ["user_time_rank", "before_click", "after_click", "before_3600_times", "shop_3600_before_times",
            "user_sliding_click_15"]
    actual = {r["instance_id"]: tuple(r[c] for c in cols) for r in got.collect()}
    expected = brute_sequence(rows)
    assert actual.keys() == expected.keys()
    for k, exp in expected.items():
        act = actual[k]
        assert abs(act[0] - exp[0]) < 1e-12 and act[1:] == exp[1:], (k, act, exp)


rate_rows = st.lists(
    st.tuples(st.sampled_from([1, 2]),           # item
              st.sampled_from([9, 10, 11, 13]),  # local hour on day 1
              st.sampled_from([0, 1])),          # label
    min_size=1, max_size=16)


def brute_rate(rows):
    out = {}
    for i, (item, hour, _) in enumerate(rows, start=1):
        morning = [(h, y) for (it, h, y) in rows if it == item and h < 12]
        big_b, big_c = sum(y for _, y in morning), len(morning)
        if hour < 12:
            own = [(h, y) for h, y in morning if h == hour]
            big_b, big_c = big_b - sum(y for _, y in own), big_c - len(own)
        out[i] = big_b / big_c if big_c else -1.0
    return out


@SETTINGS
@given(rows=rate_rows, flip=st.integers(min_value=0, max_value=15))
def test_leave_hour_out_rate_ignores_own_label(spark, rows, flip):
    flip = flip % len(rows)

    def rate(rs):
        df = enrich(clicks(spark, [{"item_id": it, "context_timestamp": local(1, h), "is_trade": y}
                                   for it, h, y in rs]))
        return {r["instance_id"]: r["be_item_id_convert"]
                for r in R.leave_hour_out_rate(df, "item_id").collect()}

    before = rate(rows)
    assert before == brute_rate(rows)
    flipped = list(rows)
    item, hour, label = flipped[flip]
    flipped[flip] = (item, hour, 1 - label)
    assert rate(flipped)[flip + 1] == before[flip + 1]
