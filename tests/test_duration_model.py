"""The duration model is judged on held-out later-month trips against the route-median baseline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripflow.operators.filters import filter_time_range
from tripflow.plans import duration_model as D
from tripflow.sources.tables import read_table


def test_model_beats_route_median_baseline(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    yellow = read_table(spark, root, "yellow_trips")
    model_path = str(tmp_path / "model")
    scored = D.train_and_predict(spark, yellow, model_path=model_path).cache()
    assert scored.columns == D.OUTPUT
    assert scored.where(F.col("predicted_seconds").isNull()).count() == 0
    march = filter_time_range(D.usable_trips(yellow), D.PICKUP, "2024-03-01", "2024-03-31")
    assert scored.count() == march.count()
    mae = D.mean_absolute_errors(D.baseline(yellow, scored))
    assert mae["model"] <= 0.85 * mae["baseline"]
    assert os.path.isdir(os.path.join(model_path, "stages"))


def test_training_uses_only_earlier_months(spark, small_root):
    yellow = read_table(spark, small_root, "yellow_trips")
    # made up for the test: trips of the scored month take ten minutes longer, which the model can't know
    later = F.col(D.PICKUP) >= F.lit("2024-03-01").cast("timestamp")
    slower = yellow.withColumn(D.DROPOFF, F.when(later, F.col(D.DROPOFF) + F.expr("interval 10 minutes")).otherwise(F.col(D.DROPOFF)))
    before, after = ({(r[D.PICKUP], r.PULocationID, r.DOLocationID, r.trip_distance): r for r in
                      D.train_and_predict(spark, y).collect()} for y in (yellow, slower))
    both = before.keys() & after.keys()
    assert len(both) > 100
    assert any(before[k].actual_seconds != after[k].actual_seconds for k in both)
    assert all(abs(before[k].predicted_seconds - after[k].predicted_seconds) < 1e-6 for k in both)


def test_training_rows_are_dealt_over_bounded_tasks(spark, small_root, monkeypatch):
    trips = D.usable_trips(read_table(spark, small_root, "yellow_trips")).coalesce(1)
    features = D.with_features(trips, D.encodings(trips))
    n_rows = trips.count()
    monkeypatch.setattr(D, "TASK_ROWS", 200)
    sizes = [r["count"] for r in D.training_rows(features, n_rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n_rows > 400 and max(sizes) <= 210
