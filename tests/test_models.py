"""Trip models against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tripflow.plans import models as M
from tripflow.plans import models_sql as S
from tripflow.plans import warehouse as W
from tripflow.sources.tables import read_table


def test_stg_green(spark, root):
    assert_matches_sql(W.stg_green_trips_job(spark, root), root, S.STG_GREEN_TRIPS_SQL)


def test_stg_yellow(spark, root):
    df = W.stg_yellow_trips_job(spark, root)
    assert df.columns == M.STAGED_COLUMNS
    assert_matches_sql(df, root, S.STG_YELLOW_TRIPS_SQL)


def test_stg_fhv(spark, root):
    assert_matches_sql(W.stg_fhv_trips_job(spark, root), root, S.STG_FHV_TRIPS_SQL)


def test_dim_zones(spark, root):
    assert_matches_sql(W.dim_zones_job(spark, root), root, S.DIM_ZONES_SQL)


def test_fact_trips(spark, root):
    df = W.fact_trips_job(spark, root)
    assert df.columns == M.FACT_COLUMNS
    assert_matches_sql(df, root, S.FACT_TRIPS_SQL)


def test_fact_fhv(spark, root):
    assert_matches_sql(W.fact_fhv_trips_job(spark, root), root, S.FACT_FHV_TRIPS_SQL)


def test_monthly_zone_revenue(spark, root):
    assert_matches_sql(W.monthly_zone_revenue_job(spark, root), root, S.MONTHLY_ZONE_REVENUE_SQL)


def test_monthly_service_trips(spark, root):
    assert_matches_sql(W.monthly_service_trips_job(spark, root), root, S.MONTHLY_SERVICE_TRIPS_SQL)


def test_repeated_trip_ids_are_found_whatever_their_text(spark):
    # made-up ids: one pair of MD5 sums, one pair of other texts, single ones and nulls
    ids = ["0cc175b9c0f1b6a831c399e269772661"] * 2 + ["not hexadecimal"] * 2 + ["92eb5ffee6ae2fec3ad71c777531578f", "x", "", None, None]
    yellow = spark.createDataFrame([(i,) for i in ids], "tripid string")
    green = spark.createDataFrame([], "pickup_locationid long, dropoff_locationid long, payment_type long")
    zones = spark.createDataFrame([], "LocationID int")
    mart = spark.createDataFrame([], "revenue_monthly_total_amount double")
    unique, not_null = [c for c in W.model_checks(green, yellow, zones, mart) if c.column_name == "tripid"]
    assert unique.failures.first()[0] == 2 and not_null.failures.first()[0] == 2
    plan = unique.failures._jdf.queryExecution().executedPlan().toString()
    assert "unhex" in plan


def test_model_test_suite(spark, root):
    assert_matches_sql(W.model_test_suite_job(spark, root), root, S.MODEL_TEST_SUITE_SQL)


def test_dedupe_survivor_is_first_under_ordering(spark):
    rows = [(1, 10, None, "b"), (1, 10, 5, "a"), (1, 10, None, "a"), (2, 10, 3, None), (None, 10, 1, "z"),
            (None, 10, 0, "z")]
    df = spark.createDataFrame(rows, "k int, t int, a int, b string")
    from tripflow.operators.dedupe import dedupe_by_key
    got = sorted(dedupe_by_key(df, ["k", "t"]).collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in got] == [(1, 10, None, "a"), (2, 10, 3, None), (None, 10, 0, "z")]
    by_b = dedupe_by_key(df, ["k", "t"], order_by=["b"]).where(F.col("k") == 1).collect()
    assert tuple(by_b[0]) == (1, 10, None, "a")


def test_staging_test_run_caps_rows(spark, small_root):
    green = read_table(spark, small_root, "green_trips")
    assert M.stg_green_trips(green, test_run=True).count() == 100


def test_warehouse_build_reports_every_model(spark, small_root):
    rows = {r.model: (r.materialized, r.rows) for r in W.warehouse_build_job(spark, small_root).collect()}
    assert set(rows) == {"stg_green_trips", "stg_yellow_trips", "stg_fhv_trips", "dim_zones", "fact_trips",
                         "fact_fhv_trips", "monthly_zone_revenue"}
    assert rows["dim_zones"] == ("table", 265)
    assert rows["stg_green_trips"][0] == "view"
    facts = spark.table("tripflow.fact_trips").count()
    assert rows["fact_trips"][1] == facts
