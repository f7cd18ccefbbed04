"""Reference SQL (DuckDB dialect) for the revenue reports."""

from tripflow.plans.questions_sql import GREEN_YELLOW_COMMON_UNION_SQL

MONTHLY_REVENUE_REPORT_SQL = f"""
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
  SUM(fare_amount) AS revenue_monthly_fare, SUM(extra) AS revenue_monthly_extra,
  SUM(mta_tax) AS revenue_monthly_mta_tax, SUM(tip_amount) AS revenue_monthly_tip_amount,
  SUM(tolls_amount) AS revenue_monthly_tolls_amount,
  SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
  SUM(total_amount) AS revenue_monthly_total_amount,
  SUM(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
  AVG(passenger_count) AS avg_monthly_passenger_count, AVG(trip_distance) AS avg_monthly_trip_distance
FROM ({GREEN_YELLOW_COMMON_UNION_SQL}) GROUP BY 1, 2, 3"""


def _hourly(table: str, ts: str) -> str:
    return f"""SELECT date_trunc('hour', {ts}) AS hour, PULocationID AS zone, SUM(total_amount) AS amount,
  COUNT(*) AS number_records
FROM {table} WHERE {ts} >= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY 1, 2"""


HOURLY_ZONE_REVENUE_SQL = _hourly("green_trips", "lpep_pickup_datetime")

HOURLY_ZONE_REVENUE_YELLOW_SQL = _hourly("yellow_trips", "tpep_pickup_datetime")

HOURLY_REVENUE_REDUCED_SQL = f"""
SELECT hour, zone, amount AS revenue, number_records AS count FROM ({HOURLY_ZONE_REVENUE_SQL})"""

HOURLY_REVENUE_SIDE_BY_SIDE_SQL = f"""
WITH g AS ({_hourly('green_trips', 'lpep_pickup_datetime')}),
y AS ({_hourly('yellow_trips', 'tpep_pickup_datetime')}),
j AS (
  SELECT COALESCE(g.hour, y.hour) AS hour, COALESCE(g.zone, y.zone) AS zone,
    g.amount AS green_amount, g.number_records AS green_number_records,
    y.amount AS yellow_amount, y.number_records AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.hour, j.zone AS location_id, z.Borough AS borough, z.Zone AS zone_name, z.service_zone,
  green_amount, green_number_records, yellow_amount, yellow_number_records
FROM j JOIN zone_lookup z ON j.zone = z.LocationID"""

PREDICT_TRIP_DURATION_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, trip_distance * 5 AS predicted_duration
FROM green_trips"""

REVENUE_CUBE_SQL = f"""
SELECT Borough AS borough, service_type AS service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
  grouping(Borough) = 1 AS all_boroughs, grouping(service_type) = 1 AS all_services,
  grouping(CAST(date_trunc('month', pickup_datetime) AS DATE)) = 1 AS all_months,
  COUNT(*) AS trips, SUM(CAST(total_amount AS DECIMAL(38,9))) AS total_amount
FROM ({GREEN_YELLOW_COMMON_UNION_SQL}) LEFT JOIN zone_lookup ON PULocationID = LocationID
GROUP BY CUBE (Borough, service_type, CAST(date_trunc('month', pickup_datetime) AS DATE))"""
