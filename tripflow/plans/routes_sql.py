"""Reference SQL (DuckDB dialect) for route statistics and dynamic filters."""

_NAMED = """
  SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, t.trip_distance,
    CAST(floor(epoch(t.tpep_dropoff_datetime)) - floor(epoch(t.tpep_pickup_datetime)) AS BIGINT) AS secs
  FROM yellow_trips t
  JOIN zone_lookup pz ON t.PULocationID = pz.LocationID
  JOIN zone_lookup dz ON t.DOLocationID = dz.LocationID"""

ROUTE_STATS_SQL = f"""
SELECT pickup_zone, dropoff_zone, COUNT(*) AS num_trips, MIN(secs) AS min_trip_seconds,
  AVG(secs) AS avg_trip_seconds, MAX(secs) AS max_trip_seconds,
  MIN(trip_distance) AS min_trip_distance,
  sign(SUM(CAST(round(trip_distance * 1000000000) AS HUGEINT)))
    * ((2 * abs(SUM(CAST(round(trip_distance * 1000000000) AS HUGEINT))) + 10000000 * COUNT(trip_distance)) // (20000000 * COUNT(trip_distance)))
    / 100.0 AS avg_trip_distance,
  MAX(trip_distance) AS max_trip_distance
FROM ({_NAMED}) GROUP BY 1, 2"""

ROUTE_TIME_STATS_SQL = f"""
SELECT pickup_zone, dropoff_zone, num_trips, min_trip_seconds, avg_trip_seconds, max_trip_seconds
FROM ({ROUTE_STATS_SQL})"""

ROUTE_ANOMALIES_SQL = f"""
SELECT *, max_trip_seconds - avg_trip_seconds AS trip_time_difference_seconds
FROM ({ROUTE_STATS_SQL}) WHERE max_trip_seconds - avg_trip_seconds > 3600"""

SLOWEST_ROUTE_SQL = f"""
SELECT pickup_zone, dropoff_zone, avg_trip_seconds, num_trips FROM ({ROUTE_TIME_STATS_SQL})
ORDER BY avg_trip_seconds DESC, pickup_zone, dropoff_zone LIMIT 1"""

LATEST_DROPOFF_ZONES_SQL = """
SELECT z.Zone AS taxi_zone, t.tpep_dropoff_datetime AS latest_dropoff_time
FROM yellow_trips t JOIN zone_lookup z ON t.DOLocationID = z.LocationID
WHERE t.tpep_dropoff_datetime = (SELECT MAX(tpep_dropoff_datetime) FROM yellow_trips)"""

BUSIEST_RECENT_ZONES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY number_of_trips DESC, pickup_zone) AS INTEGER) AS rank, pickup_zone, number_of_trips
FROM (
  SELECT z.Zone AS pickup_zone, COUNT(*) AS number_of_trips
  FROM yellow_trips t JOIN zone_lookup z ON t.PULocationID = z.LocationID
  WHERE t.tpep_pickup_datetime >= (SELECT MAX(tpep_pickup_datetime) FROM yellow_trips) - INTERVAL 17 HOURS
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3)"""
