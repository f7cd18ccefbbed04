"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import pytest

from tripflow.plans import questions, reports, routes, warehouse
from tripflow.sources.tables import read_table
from tripflow.operators.dedupe import dedupe_by_key

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_trips_broadcasts_zones(spark, small_root):
    plan = plan_of(warehouse.fact_trips_frame(spark, small_root))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_dedupe_limits_rows_before_shuffle(spark, small_root):
    plan = plan_of(dedupe_by_key(read_table(spark, small_root, "yellow_trips"), ["VendorID", "tpep_pickup_datetime"]))
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:], "partial group limit must run before the exchange"


def test_day_filter_pushed_to_scan(spark, small_root):
    plan = plan_of(questions.fhv_trips_started_on_day_job(spark, small_root, "2024-01-15"))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan


def test_summary_reads_only_needed_columns(spark, small_root):
    plan = plan_of(questions.global_trip_summary_job(spark, small_root))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert schema == "ReadSchema: struct<VendorID:int,tpep_pickup_datetime:timestamp,total_amount:double>"


def test_route_stats_prune_and_broadcast(spark, small_root):
    plan = plan_of(routes.route_anomalies_job(spark, small_root))
    assert "fare_amount" not in plan[plan.index("ReadSchema"):]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_side_by_side_aggregates_before_outer_join(spark, small_root):
    g = read_table(spark, small_root, "green_trips")
    y = read_table(spark, small_root, "yellow_trips")
    plan = plan_of(reports.join_green_yellow_revenue(g, y))
    join_at = plan.index("Join FullOuter") if "Join FullOuter" in plan else plan.index("FullOuter")
    assert "HashAggregate" in plan[join_at:]


def test_dimension_broadcast_follows_its_size(spark, small_root):
    from tripflow.operators.joins import join_dimension
    zones = read_table(spark, small_root, "zone_lookup")
    trips = read_table(spark, small_root, "yellow_trips")
    assert "BroadcastHashJoin" in plan_of(join_dimension(trips, zones, "PULocationID", "LocationID"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "BroadcastHashJoin" not in plan_of(join_dimension(trips, zones, "PULocationID", "LocationID"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
