"""Reference SQL (DuckDB dialect) for the trip models.

Each constant states, as plain SQL over the raw tables registered under
their own names, what the matching model returns. Tests run these and
compare with the Spark models.
"""

_GREEN_ORDER = ", ".join(f"{c} NULLS FIRST" for c in [
    "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "trip_type", "congestion_surcharge"])

_YELLOW_ORDER = ", ".join(f"{c} NULLS FIRST" for c in [
    "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge"])

_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
          "improvement_surcharge", "total_amount"]


def _staged_select(pickup: str, dropoff: str, trip_type: str, ehail: str) -> str:
    money = ",\n  ".join(
        f"CAST({ehail if c == 'ehail_fee' else c} AS DECIMAL(38,9)) AS {c}" for c in _MONEY)
    return f"""SELECT
  md5(COALESCE(CAST(VendorID AS VARCHAR), '_null_') || '-' ||
      COALESCE(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), '_null_')) AS tripid,
  CAST(VendorID AS BIGINT) AS vendorid,
  CAST(RatecodeID AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  {pickup} AS pickup_datetime,
  {dropoff} AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count,
  CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
  CAST({trip_type} AS BIGINT) AS trip_type,
  {money},
  COALESCE(CAST(payment_type AS BIGINT), 0) AS payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
    AS payment_type_description"""


_STG_GREEN_BODY = f"""{_staged_select('lpep_pickup_datetime', 'lpep_dropoff_datetime', 'trip_type', 'ehail_fee')}
FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY {_GREEN_ORDER}) AS rn
  FROM green_trips WHERE VendorID IS NOT NULL
) WHERE rn = 1"""

_STG_YELLOW_BODY = f"""{_staged_select('tpep_pickup_datetime', 'tpep_dropoff_datetime', '1', '0.0')}
FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime ORDER BY {_YELLOW_ORDER}) AS rn
  FROM yellow_trips WHERE VendorID IS NOT NULL
) WHERE rn = 1"""

_DIM_ZONES_BODY = """SELECT LocationID AS locationid, Borough AS borough, Zone AS zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zone_lookup"""


def _stg_fhv_body(year: int) -> str:
    return f"""SELECT dispatching_base_num,
  Affiliated_base_number AS affiliated_base_number,
  CAST(PUlocationID AS BIGINT) AS pickup_locationid,
  CAST(DOlocationID AS BIGINT) AS dropoff_locationid,
  pickup_datetime,
  dropOff_datetime AS dropoff_datetime,
  CASE WHEN regexp_full_match(trim(SR_Flag), '[+-]?[0-9]+') THEN TRY_CAST(trim(SR_Flag) AS BIGINT) END AS sr_flag
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMPTZ '{year}-01-01 00:00:00+00'
  AND pickup_datetime < TIMESTAMPTZ '{year + 1}-01-01 00:00:00+00'"""


STG_GREEN_TRIPS_SQL = _STG_GREEN_BODY
STG_YELLOW_TRIPS_SQL = _STG_YELLOW_BODY
STG_FHV_TRIPS_SQL = _stg_fhv_body(2024)
DIM_ZONES_SQL = _DIM_ZONES_BODY

_FACT_COLUMNS = """s.tripid, s.vendorid, s.service_type, s.ratecodeid, s.pickup_locationid,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, s.dropoff_locationid,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, s.pickup_datetime, s.dropoff_datetime,
  s.store_and_fwd_flag, s.passenger_count, s.trip_distance, s.trip_type, s.fare_amount, s.extra,
  s.mta_tax, s.tip_amount, s.tolls_amount, s.ehail_fee, s.improvement_surcharge, s.total_amount,
  s.payment_type, s.payment_type_description"""

_FACT_TRIPS_WITH = f"""WITH stg_green AS ({_STG_GREEN_BODY}),
stg_yellow AS ({_STG_YELLOW_BODY}),
dim AS ({_DIM_ZONES_BODY}),
known AS (SELECT * FROM dim WHERE borough <> 'Unknown'),
stacked AS (
  SELECT *, 'Green' AS service_type FROM stg_green
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM stg_yellow
),
fact_trips AS (
  SELECT {_FACT_COLUMNS}
  FROM stacked s
  JOIN known pz ON s.pickup_locationid = pz.locationid
  JOIN known dz ON s.dropoff_locationid = dz.locationid
)"""

FACT_TRIPS_SQL = f"{_FACT_TRIPS_WITH}\nSELECT * FROM fact_trips"

_FACT_FHV_WITH = f"""WITH stg AS ({_stg_fhv_body(2024)}),
known AS (SELECT * FROM ({_DIM_ZONES_BODY}) WHERE borough <> 'Unknown'),
fact_fhv_trips AS (
  SELECT s.dispatching_base_num, s.affiliated_base_number, s.pickup_locationid, s.dropoff_locationid,
    s.pickup_datetime, s.dropoff_datetime, s.sr_flag, 'FHV' AS service_type,
    pz.borough AS pickup_borough, pz.zone AS pickup_zone,
    dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
  FROM stg s
  JOIN known pz ON s.pickup_locationid = pz.locationid
  JOIN known dz ON s.dropoff_locationid = dz.locationid
  WHERE s.pickup_locationid IS NOT NULL AND s.dropoff_locationid IS NOT NULL
)"""

FACT_FHV_TRIPS_SQL = f"{_FACT_FHV_WITH}\nSELECT * FROM fact_fhv_trips"

MONTHLY_ZONE_REVENUE_SQL = f"""{_FACT_TRIPS_WITH}
SELECT pickup_zone AS revenue_zone,
  date_trunc('month', pickup_datetime) AS revenue_month,
  service_type,
  SUM(fare_amount) AS revenue_monthly_fare,
  SUM(extra) AS revenue_monthly_extra,
  SUM(mta_tax) AS revenue_monthly_mta_tax,
  SUM(tip_amount) AS revenue_monthly_tip_amount,
  SUM(tolls_amount) AS revenue_monthly_tolls_amount,
  SUM(ehail_fee) AS revenue_monthly_ehail_fee,
  SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
  SUM(total_amount) AS revenue_monthly_total_amount,
  COUNT(tripid) AS total_monthly_trips,
  AVG(passenger_count) AS avg_monthly_passenger_count,
  CAST(AVG(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM fact_trips
GROUP BY 1, 2, 3"""

MONTHLY_SERVICE_TRIPS_SQL = f"""{_FACT_TRIPS_WITH.replace('WITH ', 'WITH ', 1)},
fhv_stg AS ({_stg_fhv_body(2024)}),
fhv_known AS (SELECT * FROM ({_DIM_ZONES_BODY}) WHERE borough <> 'Unknown'),
fhv_facts AS (
  SELECT s.pickup_datetime, 'FHV' AS service_type FROM fhv_stg s
  JOIN fhv_known pz ON s.pickup_locationid = pz.locationid
  JOIN fhv_known dz ON s.dropoff_locationid = dz.locationid
)
SELECT date_trunc('month', pickup_datetime) AS month, service_type, COUNT(*) AS trips
FROM (SELECT pickup_datetime, service_type FROM fact_trips
      UNION ALL SELECT pickup_datetime, service_type FROM fhv_facts)
GROUP BY 1, 2"""

MODEL_TEST_SUITE_SQL = f"""{_FACT_TRIPS_WITH},
mart AS (
  SELECT pickup_zone, date_trunc('month', pickup_datetime) AS m, service_type,
    SUM(total_amount) AS revenue_monthly_total_amount
  FROM fact_trips GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM (
SELECT 'stg_green_trips' AS model, 'pickup_locationid' AS column_name, 'relationships' AS test,
  'warn' AS severity, COUNT(*) AS failures
FROM stg_green WHERE pickup_locationid IS NOT NULL
  AND pickup_locationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
UNION ALL
SELECT 'stg_green_trips', 'dropoff_locationid', 'relationships', 'warn', COUNT(*)
FROM stg_green WHERE dropoff_locationid IS NOT NULL
  AND dropoff_locationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
UNION ALL
SELECT 'stg_green_trips', 'payment_type', 'accepted_values', 'warn', COUNT(DISTINCT payment_type)
FROM stg_green WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)
UNION ALL
SELECT 'stg_yellow_trips', 'tripid', 'unique', 'warn', COUNT(*)
FROM (SELECT tripid FROM stg_yellow WHERE tripid IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'stg_yellow_trips', 'tripid', 'not_null', 'warn', COUNT(*) FROM stg_yellow WHERE tripid IS NULL
UNION ALL
SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null', 'error', COUNT(*)
FROM mart WHERE revenue_monthly_total_amount IS NULL)"""
