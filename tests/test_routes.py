"""Route statistics and dynamic filters against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, spark_rows
from tripflow.plans import routes as R
from tripflow.plans import routes_sql as S

CASES = [
    (R.route_time_stats_job, S.ROUTE_TIME_STATS_SQL),
    (R.route_anomalies_job, S.ROUTE_ANOMALIES_SQL),
    (R.slowest_route_job, S.SLOWEST_ROUTE_SQL),
    (R.latest_dropoff_zones_job, S.LATEST_DROPOFF_ZONES_SQL),
    (R.busiest_recent_zones_job, S.BUSIEST_RECENT_ZONES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_route_query_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_slowest_route_with_ties_keeps_all(spark):
    stats = spark.createDataFrame([("a", "b", 5.0, 1), ("a", "c", 5.0, 2), ("b", "a", 1.0, 3)],
                                  "pickup_zone string, dropoff_zone string, avg_trip_seconds double, num_trips long")
    assert len(spark_rows(R.slowest_route(stats, with_ties=True))) == 2
    assert spark_rows(R.slowest_route(stats)) == [("a", "b", 5.0, 1)]


def test_route_anomalies_ordered_by_gap(spark, small_root):
    gaps = [r.trip_time_difference_seconds for r in R.route_anomalies_job(spark, small_root).collect()]
    assert gaps == sorted(gaps)
