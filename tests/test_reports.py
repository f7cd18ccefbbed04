"""Revenue reports against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches_sql, spark_rows
from tripflow.plans import reports as R
from tripflow.plans import reports_sql as S
from tripflow.sources.tables import read_table

CASES = [
    (R.monthly_revenue_report_job, S.MONTHLY_REVENUE_REPORT_SQL),
    (R.hourly_zone_revenue_job, S.HOURLY_ZONE_REVENUE_SQL),
    (R.hourly_zone_revenue_yellow_job, S.HOURLY_ZONE_REVENUE_YELLOW_SQL),
    (R.hourly_revenue_reduced_job, S.HOURLY_REVENUE_REDUCED_SQL),
    (R.hourly_revenue_side_by_side_job, S.HOURLY_REVENUE_SIDE_BY_SIDE_SQL),
    (R.predict_trip_duration_job, S.PREDICT_TRIP_DURATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_reduced_equals_hourly(spark, small_root):
    a = spark_rows(R.hourly_revenue_reduced_job(spark, small_root))
    b = spark_rows(R.hourly_zone_revenue_job(spark, small_root))
    assert a == b


def test_report_command_line_single_file(spark, small_root, tmp_path):
    out = str(tmp_path / "report")
    R.main(["--green", os.path.join(small_root, "green_trips.parquet"),
            "--yellow", os.path.join(small_root, "yellow_trips.parquet"),
            "--output", out, "--table", "cli_report", "--single-file"])
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 1
    assert spark.table("tripflow.cli_report").count() == spark.read.parquet(out).count() > 0


def test_custom_model_is_applied(spark, small_root):
    green = read_table(spark, small_root, "green_trips")
    from tripflow.operators.predict import batch_predict
    scored = batch_predict(green, ["trip_distance"], lambda f: f["trip_distance"].fillna(0) + 1)
    assert scored.where("predicted_duration IS NULL").count() == 0
