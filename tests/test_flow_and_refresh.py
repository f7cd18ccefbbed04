"""Month refresh, demand forecast, matching by time, revenue cube, person history and table differences."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, duckdb_frame, spark_rows
from tripflow.operators.difference import table_difference, tables_equal
from tripflow.operators.intervals import join_next, peak_overlap
from tripflow.plans import demand, flow, people, people_sql, refresh, reports, reports_sql
from tripflow.plans.models_sql import FACT_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL
from tripflow.sources.tables import read_table

CASES = [
    (flow.next_yellow_pickup_job, flow.NEXT_YELLOW_PICKUP_SQL),
    (flow.borough_peak_trips_job, flow.BOROUGH_PEAK_TRIPS_SQL),
    (people.person_history_job, people_sql.PERSON_HISTORY_SQL),
    (reports.revenue_cube_job, reports_sql.REVENUE_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_refreshed_month_equals_a_full_build(spark, small_root):
    tables = [read_table(spark, small_root, t) for t in ("green_trips", "yellow_trips", "zone_lookup")]
    green, yellow, zones = tables
    month, db = dt.date(2024, 2, 1), f"refresh_{uuid.uuid4().hex[:8]}"
    other = lambda df, c: df.where(F.trunc(c, "month") != F.lit(month))
    refresh.build_months(spark, other(green, "lpep_pickup_datetime"), other(yellow, "tpep_pickup_datetime"), zones, db)

    def files():
        return {r[0] for t in (refresh.FACTS, refresh.MART) for r in spark.table(f"{db}.{t}").where(
            F.col(refresh.MONTH) != F.lit(month)).select(F.input_file_name()).distinct().collect()}
    before = files()
    for _ in range(2):  # the second delivery changes nothing
        refresh.refresh_month(spark, green, yellow, zones, month, db)
        assert_same_rows(spark_rows(spark.table(f"{db}.{refresh.FACTS}").drop(refresh.MONTH)), duckdb_frame(small_root, FACT_TRIPS_SQL))
        assert_same_rows(spark_rows(spark.table(f"{db}.{refresh.MART}").drop(refresh.MONTH)), duckdb_frame(small_root, MONTHLY_ZONE_REVENUE_SQL))
    assert files() == before and before
    # a corrected delivery leaves none of the old rows
    refresh.refresh_month(spark, green.limit(0), yellow.limit(0), zones, month, db)
    assert spark.table(f"{db}.{refresh.FACTS}").where(F.col(refresh.MONTH) == F.lit(month)).count() == 0
    assert spark.table(f"{db}.{refresh.MART}").where(F.col(refresh.MONTH) == F.lit(month)).count() == 0


def test_forecast_beats_the_week_before(spark, root):
    forecast = demand.zone_demand_forecast_job(spark, root)
    assert_matches_sql(forecast.drop("predicted_pickups"), root, demand.ACTUAL_DEMAND_SQL)
    assert forecast.where("predicted_pickups is null or predicted_pickups < 0").count() == 0
    error, baseline = demand.forecast_errors(spark.table("tripflow.zone_demand_forecast"))
    assert error <= 0.75 * baseline


def test_forecast_of_a_busy_zone_follows_its_own_week(spark):
    week = dt.datetime(2024, 1, 29)
    hours = [(1, week - dt.timedelta(hours=h), 900 if (168 - h % 168) % 24 == 3 else 100) for h in range(1, 169 * 4)]
    quiet = [(2, week - dt.timedelta(hours=5), 1)]
    zones = spark.createDataFrame([(1,), (2,), (3,)], "LocationID int")
    past = spark.createDataFrame(hours + quiet, "location_id int, hour timestamp, pickups long")
    got = demand.forecast_week(past, zones, week - dt.timedelta(weeks=4), week).toPandas()
    one = got[got.location_id == 1]
    assert len(got) == 3 * 168 and (one.predicted_pickups.where(one.hour.dt.hour == 3, 900) - 900).abs().max() < 9
    assert got[got.location_id == 3].predicted_pickups.max() == 0


def test_next_event_across_stretches_with_ties_and_nulls(spark):
    rng = random.Random(4)
    t = lambda m: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m)
    left = [(rng.choice([1, 2, None]), t(rng.randint(0, 3000)), k) for k in range(200)] + [(1, None, 200), (3, t(1), 201)]
    right = [(rng.choice([1, 1, 2, None]), t(rng.randint(0, 2500)), rng.randint(1, 5)) for _ in range(150)] + [(1, None, 1)]
    got = join_next(spark.createDataFrame(left, "k int, at timestamp, n int"), spark.createDataFrame(right, "z int, moment timestamp, v int"),
                    ("k", "at"), ("z", "moment"), ["v"])
    def following(k, at):
        return min(((m, v) for z, m, v in right if None not in (k, at, z, m) and z == k and m >= at), default=None)
    assert {r.n: r.next and tuple(r.next) for r in got.collect()} == {n: following(k, at) for k, at, n in left}


def test_peak_counts_long_intervals_on_all_their_days(spark):
    d = lambda day, h=0: dt.datetime(2024, 1, day, h)
    rows = [("a", d(1, 5), d(4, 5)), ("a", d(2, 6), d(2, 7)), ("a", d(2, 7), d(2, 8)), ("a", d(3, 1), d(3, 1)), ("a", d(4, 5), d(4, 6)), ("b", d(1), d(1, 1))]
    df = spark.createDataFrame(rows, "k string, b timestamp, e timestamp")
    got = {(r.k, r.day.day): (r.peak, r.peak_time) for r in peak_overlap(df, "k", F.col("b"), F.col("e")).collect()}
    assert got == {("a", 1): (1, d(1, 5)), ("a", 2): (2, d(2, 6)), ("a", 4): (1, d(4)), ("b", 1): (1, d(1))}


def test_history_gives_the_merged_table_of_any_batch(spark, root):
    rows = read_table(spark, root, "people_batches")
    history = people.person_history(rows)
    for b in (1, 4, 12):
        merged = people.load_merge_people(spark, rows.where(F.col("batch_id") <= b), f"people_until_{b}")
        cols = list(people.PERSON_COLUMNS)
        assert spark_rows(people.people_as_of(history, b).select(cols)) == spark_rows(people.person_columns(merged))


def test_append_without_a_column_gives_nulls(spark, small_root):
    rows = read_table(spark, small_root, "people_batches").where("batch_id <= 3")
    out = people.person_columns(people.load_append_evolve_people(spark, rows, "people_early"))
    assert out.count() == rows.count() and out.where("occupation is not null").count() == 0


def test_difference_counts_copies(spark):
    schema = "a int, b double, c string"
    first = spark.createDataFrame([(1, 0.0, None), (1, -0.0, None), (2, 1.0, "x"), (3, None, "y"), (3, None, "y")], schema)
    second = spark.createDataFrame([("x", 1.0, 2), (None, 0.0, 1), ("Y", None, 3), ("y", None, 3)], "c string, b double, a int")
    got = {(r.a, r.b, r.c): (r.copies_first, r.copies_second) for r in table_difference(first, second).collect()}
    assert got == {(1, 0.0, None): (2, 1), (3, None, "y"): (2, 1), (3, None, "Y"): (0, 1)}
    assert tables_equal(first, first.orderBy("a")) and not tables_equal(second, first)
    with pytest.raises(ValueError):
        table_difference(first, second.drop("a"))
