"""Questions in SQL over trip files that are stored by service, year and month."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.session import fresh_path
from tripflow.sources import fs
from tripflow.sources.catalog import spread_by
from tripflow.sources.tables import parquet_scan_glob, read_table, sql_over_views

#: Over one table for each service and the zone lookup.
BOROUGH_SERVICE_SHARE_SQL = """
WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, PULocationID AS pickup_zone FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, PULocationID FROM green_trips
  UNION ALL SELECT 'fhv', pickup_datetime, PUlocationID FROM fhv_trips
  UNION ALL SELECT 'hvfhv', pickup_datetime, PULocationID FROM hvfhv_trips),
counts AS (
  SELECT CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, COALESCE(Borough, 'Unknown') AS borough, service, COUNT(*) AS trips
  FROM trips LEFT JOIN zone_lookup ON pickup_zone = LocationID GROUP BY 1, 2, 3)
SELECT pickup_month, borough, service, trips, trips / SUM(trips) OVER (PARTITION BY pickup_month, borough) AS share FROM counts"""


def store_months(trips: DataFrame, pickup: str, path: str) -> None:
    """Write trips as Parquet into folders ``year=YYYY/month=M`` of their UTC pickup."""
    months = trips.withColumns({"year": F.year(pickup), "month": F.month(pickup)})
    spread_by(months, ["year", "month"]).write.partitionBy("year", "month").parquet(path)


def ask_months(spark: SparkSession, stored: str, zones: DataFrame, months: str = "year=*/month=*",
               question: str = BOROUGH_SERVICE_SHARE_SQL) -> DataFrame:
    """Answer a question in SQL from the month folders that a pattern picks, such as ``year=2024/month=[12]``.

    The question may use ``yellow_trips``, ``green_trips``, ``fhv_trips``,
    ``hvfhv_trips`` and ``zone_lookup``. A service without a folder that fits has no trips.
    """
    tables = {}
    for service, schema in schemas.SERVICE_SCHEMAS.items():
        pattern = os.path.join(stored, service, months)
        found = fs.matching_files(spark, f"{pattern}/*.parquet")
        tables[f"{service}_trips"] = parquet_scan_glob(spark, pattern) if found else spark.createDataFrame([], schema)
    return sql_over_views(spark, question, zone_lookup=zones, **tables)


def borough_service_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Each service's share of the pickups per borough and month."""
    stored = fresh_path(spark, "trips-by-month")
    for service in schemas.SERVICE_SCHEMAS:
        store_months(read_table(spark, root, f"{service}_trips"), schemas.TRIP_TIMES[service][0], os.path.join(stored, service))
    return ask_months(spark, stored, read_table(spark, root, "zone_lookup"))
