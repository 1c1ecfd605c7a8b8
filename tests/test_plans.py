"""Physical plans: the feature jobs stay inside the JVM, never window over
an unpartitioned click table, and read only the columns they use."""

import re

import pytest

from clickcast.plans import basic, counts, profiles, rates, sequence


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def plan_nodes(df):
    """Every node of the optimized logical plan (JVM objects)."""
    stack, nodes = [df._jdf.queryExecution().optimizedPlan()], []
    while stack:
        node = stack.pop()
        nodes.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return nodes


LAZY_JOBS = [
    ("time_percentile", sequence.time_percentile),
    ("guarded_gap", sequence.guarded_gap),
    ("centred_count", sequence.centred_count),
    ("category_history", sequence.category_history),
    ("pair_share", counts.pair_share),
    ("daily_share", counts.daily_share),
    ("user_value_stats", profiles.user_value_stats),
    ("leave_hour_out_rate", rates.leave_hour_out_rate),
    ("leave_weekday_out_pair_rate", rates.leave_weekday_out_pair_rate),
    ("prior_days_max", rates.prior_days_max),
]


@pytest.mark.parametrize("name,job", LAZY_JOBS, ids=[n for n, _ in LAZY_JOBS])
def test_no_python_and_no_global_window(spark, sf_dir, name, job):
    df = job(spark, sf_dir)
    plan = optimized_plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Every Window operator partitions its input by at least one key.
    for node in plan_nodes(df):
        if node.getClass().getSimpleName() == "Window":
            assert not node.partitionSpec().isEmpty(), node.toString()


def test_sequence_windows_run_on_per_second_rows(spark, sf_dir):
    """The windows read the per-second aggregate, never the raw click rows."""
    plan = optimized_plan(sequence.time_percentile(spark, sf_dir))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line):
            below = "\n".join(lines[i + 1:i + 4])
            assert "Aggregate" in below, "\n".join(lines[i:i + 4])


def test_period_filter_prunes_columns(spark, sf_dir):
    plan = physical_plan(basic.period_filter(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "item_property_list" not in schema and "predict_category_property" not in schema


def test_scoring_rows_filter_reaches_scan(spark, sf_dir):
    plan = physical_plan(rates.scoring_pair_rate(spark, sf_dir))
    assert "IsNull(is_trade)" in plan
