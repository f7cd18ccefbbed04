"""Trip models: staging, zone dimension, facts and the monthly revenue mart.

::

    green_trips  -> stg_green_trips  --+
    yellow_trips -> stg_yellow_trips --+-> fact_trips -> monthly_zone_revenue
    zone_lookup  -> dim_zones        --+
    fhv_trips    -> stg_fhv_trips ---------> fact_fhv_trips

Each model is a function from DataFrames to a DataFrame; ``build_warehouse``
materialises them in dependency order. Zone joins broadcast the checked,
fixed-size zone dimension, so the trip facts are never shuffled for a join;
the only shuffles are the dedupe and the final aggregation, both of which
combine rows on the map side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.scalar import payment_description, safe_cast, trip_id
from tripflow.operators.dedupe import dedupe_by_key
from tripflow.operators.filters import filter_year_month
from tripflow.operators.joins import join_dimension_roles
from tripflow.operators.setops import union_all
from tripflow.operators.topk import limit_rows

MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
         "improvement_surcharge", "total_amount"]
DECIMAL = "decimal(38,9)"

STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *MONEY, "payment_type", "payment_type_description",
]

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    *MONEY, "payment_type", "payment_type_description",
]

TEST_RUN_ROWS = 100


def _decimal(c: str):
    return F.col(c).try_cast(DECIMAL)


def stage_taxi_trips(raw: DataFrame, pickup: str, dropoff: str, order_by: Sequence[str] | None = None,
                     test_run: bool = False) -> DataFrame:
    """Staging model shared by green and yellow trips (21 columns).

    Drops null vendors, keeps the first row per (VendorID, pickup) under
    ``order_by`` (default: the other columns ascending, nulls first), adds
    the trip id, casts ids to BIGINT and money to DECIMAL(38,9), defaults a
    null payment type to 0 and describes it. Columns the service lacks
    (``trip_type``, ``ehail_fee``) must be supplied by the caller.
    """
    kept = dedupe_by_key(raw.where(F.col("VendorID").isNotNull()), ["VendorID", pickup], order_by)
    staged = kept.select(
        trip_id("VendorID", pickup).alias("tripid"),
        F.col("VendorID").cast("bigint").alias("vendorid"),
        F.col("RatecodeID").cast("bigint").alias("ratecodeid"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        _decimal("trip_distance").alias("trip_distance"),
        F.col("trip_type").cast("bigint").alias("trip_type"),
        *[_decimal(c).alias(c) for c in MONEY],
        F.coalesce(F.col("payment_type").cast("bigint"), F.lit(0).cast("bigint")).alias("payment_type"),
        payment_description("payment_type").alias("payment_type_description"),
    )
    return limit_rows(staged, TEST_RUN_ROWS, test_run)


def stg_green_trips(green: DataFrame, order_by: Sequence[str] | None = None, test_run: bool = False) -> DataFrame:
    """Staging model of green trips."""
    return stage_taxi_trips(green, "lpep_pickup_datetime", "lpep_dropoff_datetime", order_by, test_run)


def stg_yellow_trips(yellow: DataFrame, order_by: Sequence[str] | None = None, test_run: bool = False) -> DataFrame:
    """Staging model of yellow trips: as green, with trip_type 1 and ehail_fee 0."""
    raw = yellow.withColumns({"trip_type": F.lit(1), "ehail_fee": F.lit(0.0)})
    if order_by is None:
        order_by = [c for c in yellow.columns if c not in ("VendorID", "tpep_pickup_datetime")]
    return stage_taxi_trips(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", order_by, test_run)


def stg_fhv_trips(fhv: DataFrame, year: int, test_run: bool = False) -> DataFrame:
    """Staging model of for-hire trips of one pickup year: rename and cast, no dedupe."""
    kept = filter_year_month(fhv, "pickup_datetime", year)
    staged = kept.select(
        F.col("dispatching_base_num"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_locationid"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        safe_cast("SR_Flag", "bigint").alias("sr_flag"),
    )
    return limit_rows(staged, TEST_RUN_ROWS, test_run)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: lower-case names, service zone 'Boro' read as 'Green'."""
    return zones.select(
        F.col("LocationID").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def _known_zones(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("borough") != "Unknown")


def _name_both_zones(trips: DataFrame, dim: DataFrame) -> DataFrame:
    return join_dimension_roles(
        trips, _known_zones(dim),
        roles={"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
        pk="locationid", columns={"borough": "borough", "zone": "zone"})


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Green and yellow trips with both zones in a known borough, named (26 columns)."""
    stacked = union_all(stg_green.withColumn("service_type", F.lit("Green")),
                        stg_yellow.withColumn("service_type", F.lit("Yellow")))
    return _name_both_zones(stacked, dim).select(*FACT_COLUMNS)


FHV_FACT_COLUMNS = [
    "dispatching_base_num", "affiliated_base_number", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "sr_flag", "service_type", "pickup_borough",
    "pickup_zone", "dropoff_borough", "dropoff_zone",
]


def fact_fhv_trips(stg_fhv: DataFrame, dim: DataFrame) -> DataFrame:
    """For-hire trips with both zones present and known, tagged 'FHV' (12 columns)."""
    present = stg_fhv.where(F.col("pickup_locationid").isNotNull() & F.col("dropoff_locationid").isNotNull())
    tagged = present.withColumn("service_type", F.lit("FHV"))
    return _name_both_zones(tagged, dim).select(*FHV_FACT_COLUMNS)


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue mart per pickup zone name, month and service.

    Eight exact decimal sums, the count of trips with an id, and the mean
    passenger count and distance. Zone ids sharing a name merge.
    """
    sums = [F.sum(c).alias("revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
            for c in MONEY]
    return (facts
            .groupBy(F.col("pickup_zone").alias("revenue_zone"),
                     F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
                     "service_type")
            .agg(*sums,
                 F.count("tripid").alias("total_monthly_trips"),
                 F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance")))


def monthly_service_trips(facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Trips per month and service over both fact tables (dashboard tile)."""
    stacked = union_all(facts.select("pickup_datetime", "service_type"),
                        fhv_facts.select("pickup_datetime", "service_type"))
    return (stacked.groupBy(F.date_trunc("month", "pickup_datetime").alias("month"), "service_type")
            .agg(F.count(F.lit(1)).alias("trips")))
