"""Reference SQL (DuckDB dialect) for the trip questions, over the raw tables."""

from tripflow.plans.models_sql import STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL

FHV_TRIPS_STARTED_ON_DAY_SQL = """
SELECT COUNT(*) AS trips FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2024-01-16 00:00:00+00'"""

FHV_LONGEST_TRIP_HOURS_SQL = """
SELECT MAX((floor(epoch(dropOff_datetime)) - floor(epoch(pickup_datetime))) / 3600.0) AS max_hours FROM fhv_trips"""

FHV_LEAST_FREQUENT_ZONE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips, location_id) AS INTEGER) AS rank, location_id, zone, trips FROM (
  SELECT c.location_id, z.Zone AS zone, c.trips
  FROM (SELECT PUlocationID AS location_id, COUNT(*) AS trips FROM fhv_trips
        WHERE PUlocationID IS NOT NULL GROUP BY 1) c
  JOIN zone_lookup z ON c.location_id = z.LocationID
  ORDER BY trips, location_id LIMIT 1)"""

FHV_TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT f.dispatching_base_num, f.pickup_datetime, f.PUlocationID, z.Borough AS pickup_borough, z.Zone AS pickup_zone
FROM fhv_trips f LEFT JOIN zone_lookup z ON f.PUlocationID = z.LocationID"""

FLAG_SAFE_CAST_SQL = """
SELECT SR_Flag, CASE WHEN regexp_full_match(trim(SR_Flag), '[+-]?[0-9]+') THEN TRY_CAST(trim(SR_Flag) AS BIGINT) END
  AS sr_flag_int FROM fhv_trips"""

HVFHV_ONE_LICENSE_SQL = """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM hvfhv_trips WHERE hvfhs_license_num = 'HV0103'"""

HVFHV_BASE_CODES_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
  CASE WHEN n IS NULL THEN NULL
       ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END) || printf('%03x', n) END AS base_id,
  PULocationID, DOLocationID
FROM (SELECT *, CASE WHEN regexp_full_match(substr(dispatching_base_num, 2), '[0-9]+')
                     THEN TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) END AS n FROM hvfhv_trips)"""

TRIPS_WITHIN_DAY_SQL = """
SELECT COUNT(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2024-01-18 00:00:00+00' AND lpep_pickup_datetime < TIMESTAMPTZ '2024-01-19 00:00:00+00'
  AND lpep_dropoff_datetime >= TIMESTAMPTZ '2024-01-18 00:00:00+00' AND lpep_dropoff_datetime < TIMESTAMPTZ '2024-01-19 00:00:00+00'"""

LONGEST_TRIP_DAYS_SQL = """
SELECT 1 AS rank, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
FROM green_trips WHERE trip_distance IS NOT NULL
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC LIMIT 1"""

BOROUGHS_OVER_THRESHOLD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount_sum DESC, borough) AS INTEGER) AS rank, borough, total_amount_sum
FROM (
  SELECT z.Borough AS borough, SUM(g.total_amount) AS total_amount_sum
  FROM green_trips g JOIN zone_lookup z ON g.PULocationID = z.LocationID
  WHERE g.lpep_pickup_datetime >= TIMESTAMPTZ '2024-01-18 00:00:00+00'
    AND g.lpep_pickup_datetime < TIMESTAMPTZ '2024-01-19 00:00:00+00' AND z.Borough <> 'Unknown'
  GROUP BY 1 HAVING SUM(g.total_amount) > 100
  ORDER BY total_amount_sum DESC, borough LIMIT 3)"""

TOP_TIP_DESTINATION_SQL = """
SELECT pz.Zone AS pick_up_zone, dz.Zone AS drop_off_zone, g.tip_amount
FROM green_trips g
JOIN zone_lookup pz ON g.PULocationID = pz.LocationID
JOIN zone_lookup dz ON g.DOLocationID = dz.LocationID
WHERE pz.Zone = 'Lower Brightwater East' AND g.tip_amount IS NOT NULL
  AND g.lpep_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND g.lpep_pickup_datetime < TIMESTAMPTZ '2024-02-01 00:00:00+00'
ORDER BY g.tip_amount DESC, g.lpep_pickup_datetime, g.DOLocationID LIMIT 1"""

ZERO_FARE_COUNT_SQL = "SELECT COUNT(*) AS trips FROM green_trips WHERE fare_amount = 0"

DISTINCT_VENDORS_SQL = """
SELECT DISTINCT VendorID FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2023-10-01 00:00:00+00' AND lpep_pickup_datetime < TIMESTAMPTZ '2024-01-01 00:00:00+00'"""

TRIP_SURROGATE_IDS_SQL = """
SELECT VendorID, lpep_pickup_datetime,
  md5(COALESCE(CAST(VendorID AS VARCHAR), '_null_') || '-' || COALESCE(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_null_')) AS tripid
FROM green_trips"""

SNAKE_CASE_COLUMNS_SQL = """
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID AS ratecode_id,
  PULocationID AS pu_location_id, DOLocationID AS do_location_id, passenger_count, trip_distance, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
  congestion_surcharge
FROM green_trips"""

CLEAN_TRIP_EXPECTATIONS_SQL = """
SELECT * FROM (
  SELECT VendorID AS vendor_id, lpep_pickup_datetime, passenger_count, trip_distance,
    concat_ws(',', CASE WHEN NOT COALESCE(passenger_count > 0, FALSE) THEN 'passenger_count' END,
                   CASE WHEN NOT COALESCE(trip_distance > 0, FALSE) THEN 'trip_distance' END) AS failed
  FROM green_trips) WHERE failed <> ''"""

GLOBAL_TRIP_SUMMARY_SQL = """
SELECT COUNT(*) AS rows, MIN(tpep_pickup_datetime) AS min_pickup, MAX(tpep_pickup_datetime) AS max_pickup,
  SUM(total_amount) AS total_amount_sum, COUNT(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows
FROM yellow_trips"""

TRIPS_PER_PICKUP_YEAR_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, COUNT(*) AS trips FROM yellow_trips GROUP BY 1"""

PAYMENT_DESCRIPTION_SQL = """
SELECT payment_type, CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
  WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
FROM yellow_trips"""

_YELLOW_REST = ", ".join(f"{c} NULLS FIRST" for c in [
    "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge"])

TRIP_DEDUPE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime ORDER BY {_YELLOW_REST}) AS rn
  FROM yellow_trips) WHERE rn = 1"""

_COMMON = ("VendorID, {p} AS pickup_datetime, {d} AS dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
           "DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
           "improvement_surcharge, total_amount, payment_type, congestion_surcharge")

GREEN_YELLOW_COMMON_UNION_SQL = f"""
SELECT {_COMMON.format(p='lpep_pickup_datetime', d='lpep_dropoff_datetime')}, 'green' AS service_type FROM green_trips
UNION ALL
SELECT {_COMMON.format(p='tpep_pickup_datetime', d='tpep_dropoff_datetime')}, 'yellow' AS service_type FROM yellow_trips"""

TRIPS_PER_SERVICE_SQL = """
SELECT 'green' AS service_type, COUNT(*) AS trips FROM green_trips
UNION ALL SELECT 'yellow', COUNT(*) FROM yellow_trips"""

CHECK_UNIQUE_TRIP_IDS_SQL = """
SELECT tripid, COUNT(*) AS occurrences FROM (
  SELECT md5(CAST(VendorID AS VARCHAR) || '-' || COALESCE(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_null_')) AS tripid
  FROM yellow_trips WHERE VendorID IS NOT NULL)
GROUP BY 1 HAVING COUNT(*) > 1"""

CHECK_NOT_NULL_COLUMNS_SQL = """
SELECT 'yellow_trips' AS table_name, column_name, null_rows FROM (
  UNPIVOT (SELECT COUNT(*) FILTER (WHERE VendorID IS NULL) AS VendorID,
                  COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS tpep_pickup_datetime,
                  COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS tpep_dropoff_datetime,
                  COUNT(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
                  COUNT(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
                  COUNT(*) FILTER (WHERE RatecodeID IS NULL) AS RatecodeID,
                  COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS store_and_fwd_flag,
                  COUNT(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
                  COUNT(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID,
                  COUNT(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
                  COUNT(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
                  COUNT(*) FILTER (WHERE extra IS NULL) AS extra,
                  COUNT(*) FILTER (WHERE mta_tax IS NULL) AS mta_tax,
                  COUNT(*) FILTER (WHERE tip_amount IS NULL) AS tip_amount,
                  COUNT(*) FILTER (WHERE tolls_amount IS NULL) AS tolls_amount,
                  COUNT(*) FILTER (WHERE improvement_surcharge IS NULL) AS improvement_surcharge,
                  COUNT(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
                  COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS congestion_surcharge
           FROM yellow_trips) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'green_trips', column_name, null_rows FROM (
  UNPIVOT (SELECT COUNT(*) FILTER (WHERE VendorID IS NULL) AS VendorID,
                  COUNT(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS lpep_pickup_datetime,
                  COUNT(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS lpep_dropoff_datetime,
                  COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS store_and_fwd_flag,
                  COUNT(*) FILTER (WHERE RatecodeID IS NULL) AS RatecodeID,
                  COUNT(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
                  COUNT(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID,
                  COUNT(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
                  COUNT(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
                  COUNT(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
                  COUNT(*) FILTER (WHERE extra IS NULL) AS extra,
                  COUNT(*) FILTER (WHERE mta_tax IS NULL) AS mta_tax,
                  COUNT(*) FILTER (WHERE tip_amount IS NULL) AS tip_amount,
                  COUNT(*) FILTER (WHERE tolls_amount IS NULL) AS tolls_amount,
                  COUNT(*) FILTER (WHERE ehail_fee IS NULL) AS ehail_fee,
                  COUNT(*) FILTER (WHERE improvement_surcharge IS NULL) AS improvement_surcharge,
                  COUNT(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
                  COUNT(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
                  COUNT(*) FILTER (WHERE trip_type IS NULL) AS trip_type,
                  COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS congestion_surcharge
           FROM green_trips) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'fhv_trips', column_name, null_rows FROM (
  UNPIVOT (SELECT COUNT(*) FILTER (WHERE dispatching_base_num IS NULL) AS dispatching_base_num,
                  COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_datetime,
                  COUNT(*) FILTER (WHERE dropOff_datetime IS NULL) AS dropOff_datetime,
                  COUNT(*) FILTER (WHERE PUlocationID IS NULL) AS PUlocationID,
                  COUNT(*) FILTER (WHERE DOlocationID IS NULL) AS DOlocationID,
                  COUNT(*) FILTER (WHERE SR_Flag IS NULL) AS SR_Flag,
                  COUNT(*) FILTER (WHERE Affiliated_base_number IS NULL) AS Affiliated_base_number
           FROM fhv_trips) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"""

CHECK_ZONE_RELATIONSHIP_SQL = """
SELECT table_name, column_name, orphan_id, COUNT(*) AS rows FROM (
  SELECT 'green_trips' AS table_name, 'PULocationID' AS column_name, PULocationID AS orphan_id FROM green_trips
  UNION ALL SELECT 'green_trips', 'DOLocationID', DOLocationID FROM green_trips
  UNION ALL SELECT 'yellow_trips', 'PULocationID', PULocationID FROM yellow_trips
  UNION ALL SELECT 'yellow_trips', 'DOLocationID', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'fhv_trips', 'PUlocationID', PUlocationID FROM fhv_trips
  UNION ALL SELECT 'fhv_trips', 'DOlocationID', DOlocationID FROM fhv_trips)
WHERE orphan_id IS NOT NULL AND orphan_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY 1, 2, 3"""

CHECK_ACCEPTED_PAYMENT_TYPES_SQL = f"""
WITH g AS ({STG_GREEN_TRIPS_SQL}), y AS ({STG_YELLOW_TRIPS_SQL})
SELECT 'stg_green_trips' AS model, payment_type, COUNT(*) AS rows FROM g
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL
SELECT 'stg_yellow_trips', payment_type, COUNT(*) FROM y WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 2"""

PERSON_HASHED_IDENTIFIER_SQL = """
SELECT ID, Name, replace('https://certs.example.org/{hash}', '{hash}',
  sha1(lower(regexp_replace(Name, '^\\s+|\\s+$', '', 'g')) || '_')) AS link
FROM people_batches"""

APPROX_DAILY_PICKUP_ZONES_EXACT_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(DISTINCT PULocationID) AS exact
FROM yellow_trips GROUP BY 1"""

FHV_TRIPS_PER_BASE_SQL = """
SELECT upper(trim(dispatching_base_num)) AS base, COUNT(*) AS trips, COUNT(DISTINCT dispatching_base_num) AS raw_variants
FROM fhv_trips GROUP BY 1"""


def _outliers(table: str, pickup: str, dropoff: str, service: str) -> str:
    secs = f"(floor(epoch({dropoff})) - floor(epoch({pickup})))"
    return f"""SELECT '{service}' AS service, date_trunc('month', {pickup}) AS month, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE {secs} < 0) AS negative, COUNT(*) FILTER (WHERE {secs} = 0) AS zero,
  COUNT(*) FILTER (WHERE {secs} > 72000) AS over_20_hours
FROM {table} GROUP BY 2"""


TRIP_TIME_OUTLIERS_SQL = "\nUNION ALL\n".join([
    _outliers("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", "green"),
    _outliers("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", "yellow"),
    _outliers("fhv_trips", "pickup_datetime", "dropOff_datetime", "fhv")])
