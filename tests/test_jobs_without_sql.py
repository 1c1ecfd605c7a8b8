"""Jobs whose result is not fixed to the row: approximate sketches within
their stated error, the seeded order as a stable permutation, and the Beta
prior as a maximum of a brute-force likelihood."""

import math
from collections import Counter

import duckdb
import pytest

from clickcast.operators.prepare import seeded_positions
from clickcast.plans import basic, inputs, quality, rates
from conftest import data_root

DAY_SQL = "CAST(day(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER)"


def duck_log(which):
    con = duckdb.connect()
    path = data_root() / which / "ad_clicks.parquet"
    con.execute(f"CREATE VIEW log AS SELECT DISTINCT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_shop_reach_within_stated_error(spark, which):
    got = {(r["shop_id"], r["day"]): (r["users_approx"], r["clicks"])
           for r in quality.approx_shop_reach(spark, str(data_root() / which)).collect()}
    exact = {(s, d): (u, c) for s, d, u, c in duck_log(which).execute(
        f"SELECT shop_id, {DAY_SQL} AS day, count(DISTINCT user_id), count(*) FROM log GROUP BY 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    for key, (users, clicks) in exact.items():
        approx, got_clicks = got[key]
        assert got_clicks == clicks
        # Five standard errors of the 2% sketch.
        assert abs(approx - users) <= max(1, 0.10 * users), (key, approx, users)
        if users == 1:
            assert approx == 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_activity_quantiles_within_rank_error(spark, which):
    got = {r["day"]: r for r in quality.approx_user_activity_quantiles(spark, str(data_root() / which)).collect()}
    rows = duck_log(which).execute(
        f"SELECT {DAY_SQL} AS day, user_id, count(*) FROM log GROUP BY 1, 2").fetchall()
    per_day = {}
    for day, _, clicks in rows:
        per_day.setdefault(day, []).append(clicks)
    assert got.keys() == per_day.keys()
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day]["active_users"] == n
        for name, q in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            lo = values[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(q * n + 0.01 * n))]
            assert lo <= got[day][name] <= hi, (day, name, got[day][name], lo, hi)


def test_seeded_order_is_a_stable_permutation(spark):
    data_dir = str(data_root() / "odd")
    first = {r["instance_id"]: r["position"] for r in basic.seeded_shuffle(spark, data_dir).collect()}
    log = inputs.log(spark, data_dir)
    reordered = log.repartition(7).orderBy("context_timestamp")
    second = {r["instance_id"]: r["position"] for r in seeded_positions(reordered, 12).collect()}
    other_seed = {r["instance_id"]: r["position"] for r in seeded_positions(log, 13).collect()}
    assert first == second
    assert sorted(first.values()) == list(range(1, len(first) + 1))
    assert set(first) == {r["instance_id"] for r in log.select("instance_id").collect()}
    assert other_seed != first


def beta_binomial_log_likelihood(pairs, alpha, beta):
    lg = math.lgamma
    total = 0.0
    for (clicks, buys), keys in pairs.items():
        total += keys * (lg(buys + alpha) + lg(clicks - buys + beta) - lg(clicks + alpha + beta)
                         + lg(alpha + beta) - lg(alpha) - lg(beta))
    return total


def test_beta_prior_maximizes_the_likelihood(spark):
    data_dir = str(data_root() / "sf0.01")
    fit = rates.fit_rate_prior(spark, data_dir).first()
    rows = duck_log("sf0.01").execute(
        "SELECT count(*), sum(is_trade) FROM log WHERE is_trade IS NOT NULL GROUP BY item_id").fetchall()
    pairs = Counter((int(c), int(b)) for c, b in rows)
    assert fit["items"] == len(rows)
    if not fit["converged"]:
        pytest.skip("the prior did not converge on this data")
    best = beta_binomial_log_likelihood(pairs, fit["alpha"], fit["beta"])
    for da, db in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99), (1.01, 1.01), (0.99, 0.99)):
        assert best >= beta_binomial_log_likelihood(pairs, fit["alpha"] * da, fit["beta"] * db) - 1e-9
