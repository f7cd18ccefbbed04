"""Trip questions against their reference SQL, plus property checks for estimates."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, duckdb_frame
from tripflow.plans import questions as Q
from tripflow.plans import questions_sql as S

CASES = [
    (Q.fhv_trips_started_on_day_job, S.FHV_TRIPS_STARTED_ON_DAY_SQL),
    (Q.fhv_longest_trip_hours_job, S.FHV_LONGEST_TRIP_HOURS_SQL),
    (Q.fhv_least_frequent_zone_job, S.FHV_LEAST_FREQUENT_ZONE_SQL),
    (Q.fhv_trips_with_zone_names_job, S.FHV_TRIPS_WITH_ZONE_NAMES_SQL),
    (Q.flag_safe_cast_job, S.FLAG_SAFE_CAST_SQL),
    (Q.hvfhv_one_license_job, S.HVFHV_ONE_LICENSE_SQL),
    (Q.hvfhv_base_codes_job, S.HVFHV_BASE_CODES_SQL),
    (Q.trips_within_day_job, S.TRIPS_WITHIN_DAY_SQL),
    (Q.longest_trip_days_job, S.LONGEST_TRIP_DAYS_SQL),
    (Q.boroughs_over_threshold_job, S.BOROUGHS_OVER_THRESHOLD_SQL),
    (Q.top_tip_destination_job, S.TOP_TIP_DESTINATION_SQL),
    (Q.zero_fare_count_job, S.ZERO_FARE_COUNT_SQL),
    (Q.distinct_vendors_job, S.DISTINCT_VENDORS_SQL),
    (Q.trip_surrogate_ids_job, S.TRIP_SURROGATE_IDS_SQL),
    (Q.snake_case_columns_job, S.SNAKE_CASE_COLUMNS_SQL),
    (Q.clean_trip_expectations_job, S.CLEAN_TRIP_EXPECTATIONS_SQL),
    (Q.global_trip_summary_job, S.GLOBAL_TRIP_SUMMARY_SQL),
    (Q.trips_per_pickup_year_job, S.TRIPS_PER_PICKUP_YEAR_SQL),
    (Q.payment_description_job, S.PAYMENT_DESCRIPTION_SQL),
    (Q.trip_dedupe_job, S.TRIP_DEDUPE_SQL),
    (Q.green_yellow_common_union_job, S.GREEN_YELLOW_COMMON_UNION_SQL),
    (Q.trips_per_service_job, S.TRIPS_PER_SERVICE_SQL),
    (Q.check_unique_trip_ids_job, S.CHECK_UNIQUE_TRIP_IDS_SQL),
    (Q.check_not_null_columns_job, S.CHECK_NOT_NULL_COLUMNS_SQL),
    (Q.check_zone_relationship_job, S.CHECK_ZONE_RELATIONSHIP_SQL),
    (Q.check_accepted_payment_types_job, S.CHECK_ACCEPTED_PAYMENT_TYPES_SQL),
    (Q.person_hashed_identifier_job, S.PERSON_HASHED_IDENTIFIER_SQL),
    (Q.fhv_trips_per_base_job, S.FHV_TRIPS_PER_BASE_SQL),
    (Q.trip_time_outliers_job, S.TRIP_TIME_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_question_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_approx_daily_pickup_zones_within_error(spark, root):
    est = {r.pickup_date: r.zones_estimate for r in Q.approx_daily_pickup_zones_job(spark, root).collect()}
    exact = dict(duckdb_frame(root, S.APPROX_DAILY_PICKUP_ZONES_EXACT_SQL))
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n + 1


def test_approx_route_median_rank_bound(spark, root):
    got = Q.approx_route_median_time_job(spark, root).collect()
    times = duckdb_frame(root, """
        SELECT PULocationID, DOLocationID, list(CAST(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)) AS BIGINT))
        FROM yellow_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2""")
    by_pair = {(a, b): sorted(v) for a, b, v in times}
    assert len(got) == len(by_pair)
    for r in got:
        values = by_pair[(r.pu_location_id, r.do_location_id)]
        n = len(values)
        assert r.trips == n
        lo = sum(1 for v in values if v < r.median_seconds) + 1
        hi = sum(1 for v in values if v <= r.median_seconds)
        assert r.median_seconds in values
        assert min(abs(x - n / 2) for x in range(lo, hi + 1)) <= 0.01 * n + 1


def test_snake_case_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID int, vendor_id int")
    with pytest.raises(ValueError):
        Q.snake_case_frame(df)


def test_base_id_native_equals_user_function(spark, small_root):
    from tripflow.functions.scalar import base_id, base_id_udf
    rows = [("B02884",), ("B00010",), ("",), (None,), ("B0A12",), ("X",), ("B99999999999999999999",), ("b00021",)]
    df = spark.createDataFrame(rows, "b string").select(base_id("b").alias("n"), base_id_udf("b").alias("u"))
    got = df.collect()
    assert [r.n for r in got] == [r.u for r in got]
    assert got[0].n == "s/b44" and got[1].n == "e/00a" and got[7].n == "s/015"


def test_hashed_identifier_ignores_case_and_outer_space(spark):
    from tripflow.functions.scalar import hashed_identifier
    import hashlib
    # Made-up names for the test.
    df = spark.createDataFrame([(" Ana Li\t",), ("ANA LI",), ("\nana li ",), (None,)], "n string")
    links = [r.l for r in df.select(hashed_identifier("n", "_", "x/{hash}").alias("l")).collect()]
    expected = "x/" + hashlib.sha1("ana li_".encode()).hexdigest()
    assert links == [expected, expected, expected, None]


def test_route_median_by_hour_rank_bound(spark, root):
    got = Q.route_median_time_by_hour_job(spark, root).collect()
    times = duckdb_frame(root, """
        SELECT PULocationID, DOLocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER),
          list(CAST(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)) AS BIGINT))
        FROM yellow_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2, 3""")
    groups = {(a, b, h): sorted(v) for a, b, h, v in times}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.pu_location_id, r.do_location_id, r.pickup_hour)]
        n = len(values)
        assert r.trips == n and r.median_seconds in values
        lo = sum(1 for v in values if v < r.median_seconds) + 1
        hi = sum(1 for v in values if v <= r.median_seconds)
        assert min(abs(x - n / 2) for x in range(lo, hi + 1)) <= 0.01 * n + 1
