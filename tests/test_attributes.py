"""Drift, segment weights and predicted categories on small made-up clicks."""

import random

from pyspark.sql import functions as F

from clickcast.operators import drift, predicted


def test_drift_laws(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["train", "train", "score", "other"]), rng.choice([None, 1, 2, 3]), rng.randrange(60), 5) for _ in range(400)]
    frame = spark.createDataFrame(rows, "role string, few int, many int, same int")

    def found(rows):
        return {r.attribute: r for r in drift.distribution_drift(rows, ["few", "many", "same"], F.col("role") == "train", F.col("role") == "score").collect()}
    out = found(frame)
    assert all(0 <= r.unseen_share <= r.distance <= 1 for r in out.values())
    assert out["same"].distance == 0 and out["few"].train_values == 4
    equal = found(frame.filter("role = 'train'").withColumn("role", F.explode(F.array(F.lit("train"), F.lit("score")))))
    assert all(r.distance == 0 and r.unseen_share == 0 for r in equal.values())
    one_sided = found(frame.filter("role = 'train'"))
    assert [one_sided["few"].score_values, one_sided["few"].distance, one_sided["few"].unseen_share] == [0, None, None]
    assert found(frame.limit(0))["few"].train_values == 0


def test_predicted_categories(spark):
    cases = {  # prediction -> categories, properties, position, matched
        "-1": (0, 0, None, 0), "": (0, 0, None, 0), "2": (0, 0, None, 0), "2:-1": (1, 0, 1, 0),
        "1:5;3:6,6,5;2:9": (3, 3, 3, 2), "-1:5;;3:6:5,7;3:": (1, 3, None, 1), ":5,,-1;2:": (1, 1, 2, 1), "2:1;2:1": (1, 1, 1, 0)}
    clicks = spark.createDataFrame([(p, "1;2;4", "5;6;5;-1") for p in cases], "predict_category_property string, item_category_list string, item_property_list string")
    got = {r.predict_category_property: (r.predicted_categories, r.predicted_properties, r.match_position, r.matched_properties)
           for r in predicted.predicted_match(clicks).collect()}
    assert got == cases
