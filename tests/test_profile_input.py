"""What the profile features move: only what they read, and no clicks for lookups by coded level."""

from clickcast.functions.time import with_time_parts
from clickcast.operators.rates import leave_hour_out_rate
from clickcast.plans import counts, profiles
from tests.clicks import clicks


def test_long_lists_are_not_stored(spark, sf_dir, monkeypatch):
    stored = {}

    def note(spark, df, label):
        stored[label] = df.columns
        return df
    monkeypatch.setattr(counts, "materialize", note)
    profiles.profile_feature_table(spark, sf_dir)
    assert not {"item_property_list", "predict_category_property"} & set(stored["profile-input"])


def test_rates_by_coded_level_go_to_the_clicks(spark):
    df = leave_hour_out_rate(with_time_parts(clicks(spark, [{}])), "user_gender_id")
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()
