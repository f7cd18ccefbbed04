"""How trips follow and overlap each other in the zones and boroughs of the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.intervals import join_next, peak_overlap
from tripflow.operators.joins import join_dimension
from tripflow.plans.questions import green_yellow_common_union
from tripflow.sources.tables import read_table

NEXT_YELLOW_PICKUP_SQL = """
SELECT g.DOLocationID AS dropoff_zone, g.lpep_dropoff_datetime AS dropoff_datetime, y.at AS next_pickup_datetime,
  y.zone AS next_dropoff_zone, CAST(epoch(y.at) - epoch(g.lpep_dropoff_datetime) AS BIGINT) AS wait_seconds
FROM green_trips g ASOF LEFT JOIN (
  SELECT PULocationID, tpep_pickup_datetime AS at, MIN(DOLocationID) AS zone FROM yellow_trips GROUP BY 1, 2) y
ON g.DOLocationID = y.PULocationID AND g.lpep_dropoff_datetime <= y.at"""

BOROUGH_PEAK_TRIPS_SQL = """
WITH trips AS (
  SELECT Borough AS borough, b, e FROM (
    SELECT PULocationID, tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM yellow_trips
    UNION ALL SELECT PULocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips)
  JOIN zone_lookup ON PULocationID = LocationID WHERE b < e),
moments AS (
  SELECT DISTINCT borough, b AS m FROM trips UNION SELECT DISTINCT borough, date_trunc('day', b) FROM trips),
counts AS (
  SELECT s.borough, s.m, (SELECT COUNT(*) FROM trips t WHERE t.borough = s.borough AND t.b <= s.m AND t.e > s.m) AS n
  FROM moments s)
SELECT borough, CAST(m AS DATE) AS day, n AS peak_trips, m AS peak_time FROM counts
QUALIFY row_number() OVER (PARTITION BY borough, CAST(m AS DATE) ORDER BY n DESC, m) = 1"""


def next_yellow_pickup(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """For each green dropoff, the next yellow pickup in that zone and how long the taxi would wait for it."""
    dropoffs = green.select(F.col("DOLocationID").alias("dropoff_zone"), F.col("lpep_dropoff_datetime").alias("dropoff_datetime"))
    matched = join_next(dropoffs, yellow, ("dropoff_zone", "dropoff_datetime"), ("PULocationID", "tpep_pickup_datetime"), ["DOLocationID"])
    at = F.col("next.tpep_pickup_datetime")
    return matched.select(
        "dropoff_zone", "dropoff_datetime", at.alias("next_pickup_datetime"), F.col("next.DOLocationID").alias("next_dropoff_zone"),
        (F.unix_timestamp(at) - F.unix_timestamp("dropoff_datetime")).alias("wait_seconds"))


def next_yellow_pickup_job(spark: SparkSession, root: str) -> DataFrame:
    """The next yellow pickup in the zone of each green dropoff."""
    return next_yellow_pickup(read_table(spark, root, "green_trips"), read_table(spark, root, "yellow_trips"))


def borough_peak_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The most trips of a pickup borough under way at once on each day, and when that was first reached."""
    named = join_dimension(trips.select("PULocationID", "pickup_datetime", "dropoff_datetime"), zones, "PULocationID", "LocationID",
                           columns={"Borough": "borough"})
    peaks = peak_overlap(named, "borough", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return peaks.withColumnRenamed("peak", "peak_trips")


def borough_peak_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of green and yellow trips under way per borough and day."""
    trips = green_yellow_common_union(read_table(spark, root, "green_trips"), read_table(spark, root, "yellow_trips"))
    return borough_peak_trips(trips, read_table(spark, root, "zone_lookup"))
