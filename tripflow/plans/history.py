"""What was known about a route and a zone when a trip began: features for duration models that can't see the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.intervals import trailing_totals
from tripflow.plans.duration_model import DROPOFF, PICKUP, usable_trips
from tripflow.sources.tables import read_table

TRIP_HISTORY_FEATURES_SQL = """
WITH trips AS (
  SELECT row_number() OVER () AS id, VendorID, PULocationID AS pu, DOLocationID AS d, tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e,
    CAST(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS BIGINT) AS seconds, trip_distance FROM yellow_trips),
usable AS (SELECT * FROM trips WHERE seconds BETWEEN 60 AND 10800 AND trip_distance BETWEEN 0 AND 100),
routes AS (
  SELECT u.id, COUNT(*) AS n, SUM(o.seconds) / COUNT(*) AS mean FROM usable u
  JOIN usable o ON o.pu = u.pu AND o.d = u.d AND o.e < u.b AND o.e >= u.b - INTERVAL 28 DAY GROUP BY u.id),
zones AS (
  SELECT u.id, COUNT(*) AS n FROM usable u JOIN trips o ON o.pu = u.pu AND o.b < u.b AND o.b >= u.b - INTERVAL 1 HOUR GROUP BY u.id)
SELECT VendorID, b AS tpep_pickup_datetime, pu AS PULocationID, d AS DOLocationID, seconds AS trip_seconds,
  COALESCE(routes.n, 0) AS route_trips, routes.mean AS route_mean_seconds, COALESCE(zones.n, 0) AS zone_pickups
FROM usable LEFT JOIN routes USING (id) LEFT JOIN zones USING (id)"""


def trip_history_features(yellow: DataFrame, route_span: str = "28 days", zone_span: str = "1 hour") -> DataFrame:
    """Usable trips with what had happened before their pickup: finished trips of the route and pickups in the zone.

    A route's trips count from their dropoff on, when their duration is known.
    Nothing at or after the very moment of a pickup changes its features.
    """
    usable = usable_trips(yellow)
    trips = usable.select("VendorID", PICKUP, "PULocationID", "DOLocationID", F.col("actual_seconds").cast("long").alias("trip_seconds"))
    with_zone = trailing_totals(trips, yellow, ["PULocationID"], PICKUP, PICKUP, zone_span, {"zone_pickups": F.count("*")})
    with_both = trailing_totals(with_zone, usable, ["PULocationID", "DOLocationID"], PICKUP, DROPOFF, route_span,
                                {"route_trips": F.count("*"), "route_seconds": F.sum("actual_seconds")})
    mean = F.when(F.col("route_trips") > 0, F.col("route_seconds") / F.col("route_trips"))
    return with_both.select(*trips.columns, "route_trips", mean.alias("route_mean_seconds"), "zone_pickups")


def trip_history_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Each usable yellow trip with the history of its route and zone."""
    return trip_history_features(read_table(spark, root, "yellow_trips"))
