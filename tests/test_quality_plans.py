"""The quality report and shop reach on small tables, and what they move."""

from clickcast.plans import quality
from tests.clicks import clicks, local


def test_rows_that_differ_only_in_which_value_is_null_are_two_versions(spark):
    rows = [{"instance_id": 1, "item_price_level": None, "item_sales_level": 3}, {"instance_id": 1, "item_price_level": 3, "item_sales_level": None},
            {"instance_id": 2, "context_id": 5}, {"instance_id": 2, "context_id": 5}]
    found = quality.row_versions(clicks(spark, rows))
    assert {r.instance_id: r.versions for r in found.collect()} == {1: 2, 2: 1}


def test_sketches_of_shop_reach_do_not_move(spark, tmp_path):
    rows = [{"user_id": i % 7, "shop_id": i % 2, "context_timestamp": local(i % 3)} for i in range(60)]
    clicks(spark, rows).write.parquet(f"{tmp_path}/ad_clicks.parquet")
    out = quality.approx_shop_reach(spark, str(tmp_path))
    plan = out._jdf.queryExecution().executedPlan().toString().split("\n")
    sketched = [i for i, line in enumerate(plan) if "approx_count_distinct" in line]
    assert sketched and not any("Exchange" in line for line in plan[sketched[0]:sketched[-1]])
    assert sum(r.clicks for r in out.collect()) == 60
