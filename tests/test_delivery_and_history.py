"""Delivered CSV lines, histories of routes and zones, and questions over stored months."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, spark_rows
from tripflow.operators.intervals import trailing_totals
from tripflow.plans import delivery, history, shares
from tripflow.sources.tables import read_table

CASES = [
    (delivery.csv_delivery_load_job, delivery.CSV_DELIVERY_LOAD_SQL),
    (history.trip_history_features_job, history.TRIP_HISTORY_FEATURES_SQL),
    (shares.borough_service_share_job, shares.BOROUGH_SERVICE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def lines_of(spark, files):
    rows = [(name, k, line) for name, text in files.items() for k, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_delivery_sets_lines_aside_and_repeats_change_nothing(spark):
    # made-up files, deliberately with broken lines
    head = "pickup_datetime,dispatching_base_num,PUlocationID"
    january, march = "fhv/2024/01/a.csv", "fhv/2024/03/it's.csv"
    files = {january: f"\n{head}\n2024-01-31 23:59:59,B1,7\n2024-01-05 10:00:00,B2\n \n2024-13-05 10:00:00,B3,7\n2024-02-01 00:00:00,B4,7",
             march: f"{head}\n2024-03-01 00:00:00,,x", "green/2024/03/g.csv": "VendorID,lpep_pickup_datetime"}
    db = f"delivery_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        report = {(r.service, r.month.month): tuple(r)[2:] for r in delivery.load_delivery(spark, lines_of(spark, files), db).collect()}
        assert report == {("fhv", 1): (1, 4, 1, 1, 1, 1), ("fhv", 2): (0,) * 6, ("fhv", 3): (1, 1, 1, 0, 0, 0),
                          ("green", 1): (0,) * 6, ("green", 2): (0,) * 6, ("green", 3): (1, 0, 0, 0, 0, 0)}
        trips = spark.table(f"{db}.delivered_fhv").select("file_name", "dispatching_base_num", "PUlocationID").collect()
        assert sorted(map(tuple, trips)) == [(january, "B1", 7), (march, None, None)]
        aside = spark.table(f"{db}.{delivery.QUARANTINE}").select("file_name", "line_no", "reason").collect()
        assert sorted(map(tuple, aside)) == [(january, 4, "wrong_fields"), (january, 6, "wrong_pickup"), (january, 7, "wrong_month")]
    # a corrected file leaves nothing of its old lines, and other files stay
    delivery.load_delivery(spark, lines_of(spark, {january: f"{head}\n2024-01-02 00:00:00,B9,1"}), db).collect()
    assert spark.table(f"{db}.{delivery.QUARANTINE}").count() == 0
    assert {r[0] for r in spark.table(f"{db}.delivered_fhv").select("dispatching_base_num").collect()} == {"B9", None}
    delivery.load_delivery(spark, lines_of(spark, {march: head}), db).collect()
    assert [r[0] for r in spark.table(f"{db}.delivered_fhv").select("dispatching_base_num").collect()] == ["B9"]


def test_delivery_finds_columns_by_each_files_header(spark):
    # made-up files whose headers differ, one without any header, and a line that is null
    files = {"fhv/2024/01/a.csv": "PUlocationID,extra,pickup_datetime,SR_Flag\n7,x,2024-01-05 10:00:00,\n,x,2024-01-06 10:00:00,1",
             "fhv/2024/01/b.csv": "Pickup_datetime\n2024-01-07 10:00:00", "fhv/2024/01/c.csv": " \n", "fhv/2024/01/d.csv": "SR_Flag\n1"}
    lines = lines_of(spark, files).union(spark.sql("SELECT 'fhv/2024/01/b.csv', 9L, CAST(NULL AS STRING)"))
    db = f"delivery_{uuid.uuid4().hex[:8]}"
    assert [tuple(r)[2:] for r in delivery.load_delivery(spark, lines, db).collect()] == [(4, 4, 3, 0, 1, 0)]
    trips = spark.table(f"{db}.delivered_fhv").select(F.dayofmonth("pickup_datetime"), "PUlocationID", "SR_Flag", "dispatching_base_num").collect()
    assert sorted(map(tuple, trips)) == [(5, 7, None, None), (6, None, "1", None), (7, None, None, None)]


def test_delivered_lines_are_checked_where_they_are(spark, small_root):
    lines = read_table(spark, small_root, "trip_csv_lines")
    plan = delivery.checked_lines(lines, delivery.delivered_files(lines))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_trailing_totals_match_a_plain_sum(spark):
    rng, start = random.Random(3), dt.datetime(2024, 1, 1)
    moment = lambda: start + dt.timedelta(hours=rng.randrange(100))
    events = [(rng.choice("aab"), moment(), rng.randrange(9)) for _ in range(300)] + [("a", None, 5), (None, start, 5)]
    rows = [(rng.choice("abc"), moment(), k) for k in range(200)] + [("a", None, -1), (None, start, -2)]
    got = trailing_totals(spark.createDataFrame(rows, "k string, t timestamp, id int"), spark.createDataFrame(events, "k string, at timestamp, v int"),
                          ["k"], "t", "at", "30 hours", {"n": F.count("*"), "v": F.sum("v")})
    def plain(k, t):
        found = [v for key, at, v in events if k and t and at and key == k and t - dt.timedelta(hours=30) <= at < t]
        return len(found), sum(found)
    assert {r.id: (r.n, r.v) for r in got.collect()} == {i: plain(k, t) for k, t, i in rows}


@pytest.mark.parametrize("stretch", ["hour", "day", "week"])
def test_trailing_totals_do_not_depend_on_the_stretch(spark, stretch):
    start = dt.datetime(2024, 1, 1)
    # one event at the very start of the span and one at the very end, repeated rows, and values that are all null
    events = [("a", start, 1), ("a", start + dt.timedelta(hours=72), 2), ("a", start + dt.timedelta(hours=30), None), ("b", start, None)]
    rows = [("a", start + dt.timedelta(hours=h)) for h in (0, 1, 72, 72, 73, 500)] + [("b", start + dt.timedelta(hours=40)), ("c", start)]
    got = trailing_totals(spark.createDataFrame(rows, "k string, t timestamp"), spark.createDataFrame(events, "k string, at timestamp, v int"),
                          ["k"], "t", "at", "72 hours", {"n": F.count("*"), "v": F.sum("v")}, stretch)
    assert got.columns == ["k", "t", "n", "v"]
    found = sorted((r.k, int((r.t - start).total_seconds()) // 3600, r.n, r.v) for r in got.collect())
    assert found == [("a", 0, 0, 0), ("a", 1, 1, 1), ("a", 72, 2, 1), ("a", 72, 2, 1), ("a", 73, 2, 2), ("a", 500, 0, 0), ("b", 40, 1, 0), ("c", 0, 0, 0)]


def test_histories_are_added_without_joining_trips(spark, small_root):
    plan = history.trip_history_features_job(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Join" not in plan


def test_questions_read_only_the_months_asked_for(spark, small_root, tmp_path):
    yellow = read_table(spark, small_root, "yellow_trips")
    shares.store_months(yellow, "tpep_pickup_datetime", os.path.join(tmp_path, "yellow"))
    asked = shares.ask_months(spark, str(tmp_path), read_table(spark, small_root, "zone_lookup"), "year=2024/month=[12]",
                              "SELECT COUNT(*) FROM yellow_trips UNION ALL SELECT COUNT(*) FROM green_trips")
    expected = yellow.where("tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-03-01'").count()
    assert spark_rows(asked) == [(0,), (expected,)] and expected > 0
