"""Building and testing the trip warehouse.

Staging models are kept as (temporary) views, so they cost nothing until a
table reads them; the dimension, facts and mart are stored as catalog tables
in the ``tripflow`` database under the shared folder. Each job here takes
the Spark session and the folder holding the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.quality import (Check, check_accepted_values, check_relationship,
                                        check_unique, report_results, run_check_suite)
from tripflow.plans import models as M
from tripflow.session import configure
from tripflow.sources.catalog import store_table
from tripflow.sources.tables import read_table

DEFAULT_FHV_YEAR = 2024
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


def store_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Keep ``df`` as a named (session) view; nothing is computed."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def stg_green_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging model of green trips over ``root``."""
    return M.stg_green_trips(read_table(spark, root, "green_trips"))


def stg_yellow_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging model of yellow trips over ``root``."""
    return M.stg_yellow_trips(read_table(spark, root, "yellow_trips"))


def stg_fhv_trips_job(spark: SparkSession, root: str, year: int = DEFAULT_FHV_YEAR) -> DataFrame:
    """Staging model of for-hire trips of one pickup year over ``root``."""
    return M.stg_fhv_trips(read_table(spark, root, "fhv_trips"), year)


def dim_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension, stored as a table."""
    return store_table(spark, M.dim_zones(read_table(spark, root, "zone_lookup")), "dim_zones")


def fact_trips_frame(spark: SparkSession, root: str) -> DataFrame:
    """The green and yellow trip facts as a lazy frame (nothing stored)."""
    dim = M.dim_zones(read_table(spark, root, "zone_lookup"))
    return M.fact_trips(M.stg_green_trips(read_table(spark, root, "green_trips")),
                        M.stg_yellow_trips(read_table(spark, root, "yellow_trips")), dim)


def fact_fhv_trips_frame(spark: SparkSession, root: str, year: int = DEFAULT_FHV_YEAR) -> DataFrame:
    """The for-hire trip facts as a lazy frame (nothing stored)."""
    dim = M.dim_zones(read_table(spark, root, "zone_lookup"))
    return M.fact_fhv_trips(M.stg_fhv_trips(read_table(spark, root, "fhv_trips"), year), dim)


def fact_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of green and yellow trips, stored as a table."""
    return store_table(spark, fact_trips_frame(spark, root), "fact_trips")


def fact_fhv_trips_job(spark: SparkSession, root: str, year: int = DEFAULT_FHV_YEAR) -> DataFrame:
    """Fact table of for-hire trips, stored as a table."""
    return store_table(spark, fact_fhv_trips_frame(spark, root, year), "fact_fhv_trips")


def monthly_zone_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue mart over the trip facts, stored as a table."""
    return store_table(spark, M.monthly_zone_revenue(fact_trips_frame(spark, root)), "monthly_zone_revenue")


def monthly_zone_revenue_frame(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue mart as a lazy frame (nothing stored)."""
    return M.monthly_zone_revenue(fact_trips_frame(spark, root))


def monthly_service_trips_job(spark: SparkSession, root: str, year: int = DEFAULT_FHV_YEAR) -> DataFrame:
    """Trips per month and service over both fact tables."""
    return M.monthly_service_trips(fact_trips_frame(spark, root), fact_fhv_trips_frame(spark, root, year))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def model_checks(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame,
                 mart: DataFrame) -> list[Check]:
    """The six declared data tests of the trip models."""
    # trip ids are MD5 sums in hexadecimal digits; as plain bytes they take half the room in the shuffle.
    # Any other text stays as it is, so an id is never null and all tests can share the staged rows
    ids = stg_yellow.where("tripid IS NOT NULL").select(F.coalesce(F.unhex("tripid"), F.col("tripid").cast("binary")).alias("tripid"))
    return [
        Check("stg_green_trips", "pickup_locationid", "relationships", "warn",
              _count(check_relationship(stg_green, "pickup_locationid", zones, "LocationID"))),
        Check("stg_green_trips", "dropoff_locationid", "relationships", "warn",
              _count(check_relationship(stg_green, "dropoff_locationid", zones, "LocationID"))),
        Check("stg_green_trips", "payment_type", "accepted_values", "warn",
              _count(check_accepted_values(stg_green, "payment_type", ACCEPTED_PAYMENT_TYPES))),
        Check("stg_yellow_trips", "tripid", "unique", "warn",
              _count(check_unique(ids, "tripid"))),
        Check("stg_yellow_trips", "tripid", "not_null", "warn",
              _count(stg_yellow.where(F.col("tripid").isNull()))),
        Check("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error",
              _count(mart.where(F.col("revenue_monthly_total_amount").isNull()))),
    ]


def model_test_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the model data tests; one row per test with failures and status."""
    configure(spark)
    zones = read_table(spark, root, "zone_lookup")
    green = M.stg_green_trips(read_table(spark, root, "green_trips"))
    yellow = M.stg_yellow_trips(read_table(spark, root, "yellow_trips"))
    mart = M.monthly_zone_revenue(M.fact_trips(green, yellow, M.dim_zones(zones)))
    return run_check_suite(model_checks(green, yellow, zones, mart), raise_on_error=False)


def build_warehouse(spark: SparkSession, root: str, db: str = "tripflow",
                    fhv_year: int = DEFAULT_FHV_YEAR, test_run: bool = False) -> DataFrame:
    """Build every model in dependency order, then run the data tests.

    Staging models become views and the rest tables in ``db``; rebuilding
    replaces each one. Output: model, materialized, rows. A failing test of
    severity 'error' raises after the report is computed; warnings pass.
    """
    configure(spark)
    zones = read_table(spark, root, "zone_lookup")
    built: list[tuple[str, str, DataFrame]] = []
    g = store_view(spark, M.stg_green_trips(read_table(spark, root, "green_trips"), test_run=test_run),
                   "stg_green_trips")
    y = store_view(spark, M.stg_yellow_trips(read_table(spark, root, "yellow_trips"), test_run=test_run),
                   "stg_yellow_trips")
    f = store_view(spark, M.stg_fhv_trips(read_table(spark, root, "fhv_trips"), fhv_year, test_run=test_run),
                   "stg_fhv_trips")
    built += [("stg_green_trips", "view", g), ("stg_yellow_trips", "view", y), ("stg_fhv_trips", "view", f)]
    dim = store_table(spark, M.dim_zones(zones), "dim_zones", db)
    facts = store_table(spark, M.fact_trips(g, y, dim), "fact_trips", db)
    fhv_facts = store_table(spark, M.fact_fhv_trips(f, dim), "fact_fhv_trips", db)
    mart = store_table(spark, M.monthly_zone_revenue(facts), "monthly_zone_revenue", db)
    built += [("dim_zones", "table", dim), ("fact_trips", "table", facts),
              ("fact_fhv_trips", "table", fhv_facts), ("monthly_zone_revenue", "table", mart)]
    # Row counts and data tests run as one query, so Spark computes each staging view once for both.
    counts = None
    for name, kind, df in built:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("materialized"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    tests = run_check_suite(model_checks(g, y, zones, mart), raise_on_error=False)
    both = counts.select(F.lit("count").alias("kind"), "model", F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("string").alias("test"), "materialized", "rows",
                         F.lit(None).cast("string").alias("status")).unionByName(
        tests.select(F.lit("test").alias("kind"), "model", "column_name", "test",
                     F.col("severity").alias("materialized"), F.col("failures").alias("rows"), "status"))
    rows = both.collect()
    report_tests(spark, [r for r in rows if r.kind == "test"])
    return spark.createDataFrame([(r.model, r.materialized, r.rows) for r in rows if r.kind == "count"],
                                 "model string, materialized string, rows bigint")


def report_tests(spark: SparkSession, rows: list) -> None:
    """Log every data test result, then fail if a test of severity 'error' failed."""
    report_results([(r.model, r.column_name, r.test, r.materialized, r.rows, r.status) for r in rows])


def warehouse_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from the raw tables under ``root``."""
    return build_warehouse(spark, root)
