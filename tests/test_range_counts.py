"""Counts between two moments, as running totals."""

from clickcast.operators import sequence as S
from tests.clicks import clicks


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_frames_have_one_moving_end(spark):
    """Frames that start at a distance from each row are summed anew for every row."""
    table = S.second_table(S.sequence_base(clicks(spark, [{}])), "user", S.SecondRequest(ranges={"trail": (-10800, -1)}))
    frames = [line for line in plan_of(table).split("specifiedwindowframe(")[1:]]
    assert frames and all("unboundedpreceding" in f.split(")")[0] for f in frames if f.startswith("RangeFrame"))
