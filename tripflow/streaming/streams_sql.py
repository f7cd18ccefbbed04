"""Reference SQL (DuckDB dialect) for stream results, stated over the stored message table.

A drained stream must equal these batch queries over the same messages.
"""

from tripflow.plans.messages import DECODE_GREEN_JSON_SQL, DECODE_RIDE_JSON_SQL, DECODE_SHORT_JSON_SQL
from tripflow.plans.routes_sql import ROUTE_TIME_STATS_SQL

_FIELDS = "string_split(CAST(value AS VARCHAR), ', ')"


def _int_field(i: int) -> str:
    f = f"{_FIELDS}[{i}]"
    return f"CASE WHEN regexp_full_match(trim({f}), '[+-]?[0-9]+') THEN TRY_CAST(trim({f}) AS INTEGER) END"


def _float_field(i: int) -> str:
    return f"TRY_CAST(NULLIF({_FIELDS}[{i}], '') AS FLOAT)"


def _ts_field(i: int) -> str:
    return f"try_strptime({_FIELDS}[{i}], '%Y-%m-%d %H:%M:%S')"


DECODE_DELIMITED_RIDES_SQL = f"""
SELECT partition, "offset", {_int_field(1)} AS vendor_id, {_ts_field(2)} AS tpep_pickup_datetime,
  {_ts_field(3)} AS tpep_dropoff_datetime, {_int_field(4)} AS passenger_count, {_float_field(5)} AS trip_distance,
  {_int_field(6)} AS payment_type, {_float_field(7)} AS total_amount
FROM ride_messages WHERE topic = 'trips_text' AND value IS NOT NULL"""

STREAM_VENDOR_COUNTS_SQL = f"""
SELECT vendor_id, COUNT(*) AS rides FROM ({DECODE_DELIMITED_RIDES_SQL}) GROUP BY 1"""

STREAM_CONSOLE_PREVIEW_SQL = f"""
SELECT vendor_id, COUNT(*) AS count FROM ({DECODE_DELIMITED_RIDES_SQL}) GROUP BY 1"""

STREAM_DISTINCT_VENDORS_SQL = f"""
SELECT DISTINCT vendor_id FROM ({DECODE_DELIMITED_RIDES_SQL})"""

TOPIC_READ_EARLIEST_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM ride_messages WHERE topic = 'trips_text'"""

STREAM_SLIDING_VENDOR_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, vendor_id, COUNT(*) AS rides
FROM (
  SELECT vendor_id, unnest([time_bucket(INTERVAL 5 MINUTES, tpep_pickup_datetime) - INTERVAL 5 MINUTES,
                            time_bucket(INTERVAL 5 MINUTES, tpep_pickup_datetime)]) AS window_start
  FROM ({DECODE_DELIMITED_RIDES_SQL}) WHERE tpep_pickup_datetime IS NOT NULL)
GROUP BY 1, 2, 3"""

LIVE_SLOWEST_ROUTE_SQL = f"""
SELECT 1 AS rank, pickup_zone, dropoff_zone, avg_trip_seconds, num_trips FROM ({ROUTE_TIME_STATS_SQL})
ORDER BY avg_trip_seconds DESC, pickup_zone, dropoff_zone LIMIT 1"""

STREAM_KEYED_VENDOR_COUNTER_SQL = f"""
SELECT vendorId, COUNT(*) AS rides FROM ({DECODE_SHORT_JSON_SQL}) GROUP BY 1"""

STREAM_TUMBLING_EXPIRING_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, m.timestamp) AS window_start,
  time_bucket(INTERVAL 1 MINUTE, m.timestamp) + INTERVAL 1 MINUTE AS window_end, d.vendorId, COUNT(*) AS rides
FROM ({DECODE_SHORT_JSON_SQL}) d
JOIN (SELECT DISTINCT partition, "offset", timestamp FROM ride_messages WHERE topic = 'trips_short') m
  ON d.partition = m.partition AND d."offset" = m."offset"
WHERE m.timestamp IS NOT NULL
GROUP BY 1, 2, 3"""

STREAM_BRANCH_BY_AMOUNT_SQL = f"""
SELECT r.key, r.value, CASE WHEN d.total_amount >= 40.0 THEN 'rides_high' ELSE 'rides_low' END AS out_topic,
  d.partition, d."offset"
FROM ({DECODE_SHORT_JSON_SQL}) d
JOIN (SELECT DISTINCT key, value, partition, "offset" FROM ride_messages WHERE topic = 'trips_short') r
  ON d.partition = r.partition AND d."offset" = r."offset"
WHERE d.total_amount IS NOT NULL"""

#: One row for each message, without redelivered copies.
_ONCE = 'QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1'

RIDE_TOPICS_TO_TABLE_SQL = f"""
SELECT 'trips_text' AS topic, partition, "offset", {_int_field(1)} AS vendor_id, {_ts_field(2)} AS pickup_datetime,
  {_int_field(4)} AS passenger_count, CAST({_float_field(5)} AS DOUBLE) AS trip_distance, {_int_field(6)} AS payment_type,
  CAST({_float_field(7)} AS DOUBLE) AS total_amount
FROM ride_messages WHERE topic = 'trips_text' AND len({_FIELDS}) = 7 AND vendor_id IS NOT NULL AND total_amount IS NOT NULL {_ONCE}
UNION ALL
SELECT 'trips_json', partition, "offset", TRY_CAST(vendor_id AS INTEGER), tpep_pickup_datetime, passenger_count,
  CAST(trip_distance AS DOUBLE), TRY_CAST(payment_type AS INTEGER), CAST(total_amount AS DOUBLE)
FROM ({DECODE_RIDE_JSON_SQL}) WHERE TRY_CAST(vendor_id AS INTEGER) IS NOT NULL AND total_amount IS NOT NULL {_ONCE}
UNION ALL
SELECT 'trips_short', partition, "offset", TRY_CAST(vendorId AS INTEGER), NULL, passenger_count, trip_distance, payment_type, total_amount
FROM ({DECODE_SHORT_JSON_SQL}) WHERE TRY_CAST(vendorId AS INTEGER) IS NOT NULL AND total_amount IS NOT NULL {_ONCE}"""

STREAM_ONWARD_RIDES_SQL = f"""
WITH green AS (
  SELECT partition, "offset", DOLocationID AS zone, try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff
  FROM ({DECODE_GREEN_JSON_SQL}) {_ONCE}),
yellow AS (SELECT partition, "offset", pu_location_id AS zone, tpep_pickup_datetime AS pickup FROM ({DECODE_RIDE_JSON_SQL}) {_ONCE})
SELECT g.partition AS green_partition, g."offset" AS green_offset, y.partition AS yellow_partition, y."offset" AS yellow_offset,
  g.zone, dropoff AS dropoff_datetime, pickup AS pickup_datetime
FROM green g JOIN yellow y ON g.zone = y.zone AND pickup >= dropoff AND pickup <= dropoff + INTERVAL 4 HOUR"""
