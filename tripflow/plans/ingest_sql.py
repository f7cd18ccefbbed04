"""Reference SQL (DuckDB dialect) for the loading and storage jobs."""

_GREEN_COLUMNS = ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, "
                  "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
                  "tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, "
                  "trip_type, congestion_surcharge")

GREEN_QUARTER_CLEAN_EXPORT_SQL = """
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
  RatecodeID AS ratecode_id, PULocationID AS pu_location_id, DOLocationID AS do_location_id, passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
  total_amount, payment_type, trip_type, congestion_surcharge, CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2023-10-01 00:00:00+00' AND lpep_pickup_datetime < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND passenger_count > 0 AND trip_distance > 0"""

HVFHV_EVEN_FILES_SQL = "SELECT * FROM hvfhv_trips"

EXTERNAL_TRIP_TABLE_SQL = """
SELECT COUNT(*) AS table_rows, COUNT(DISTINCT PULocationID) AS distinct_pickup_zones FROM green_trips"""

TRIPS_PARTITIONED_BY_DAY_SQL = f"""
SELECT {_GREEN_COLUMNS}, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips"""

PARTITION_ROW_COUNTS_SQL = """
SELECT 'green_trips_by_day' AS table_name, COALESCE(strftime(CAST(lpep_pickup_datetime AS DATE), '%Y%m%d'), '__NULL__')
  AS partition_id, COUNT(*) AS total_rows
FROM green_trips GROUP BY 2"""

MONTH_ZONES_PRUNED_SQL = """
SELECT DISTINCT PULocationID FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND PULocationID IS NOT NULL"""

TRIPS_TABLE_CREATE_AND_INSERT_SQL = f"""
SELECT {_GREEN_COLUMNS} FROM green_trips WHERE year(lpep_pickup_datetime) IN (2023, 2024)"""

TRIPS_DATABASE_ROUND_TRIP_SQL = f"""
SELECT {_GREEN_COLUMNS} FROM green_trips UNION ALL SELECT {_GREEN_COLUMNS} FROM green_trips"""

YELLOW_TRIPS_EXPORT_SQL = """
SELECT 'TRIPS.YELLOW_EXPORT' AS table_name, COUNT(*) AS rows_sent, COUNT(*) AS rows_stored FROM yellow_trips"""
