"""Everyday questions about the trip tables.

Each ``*_job`` function takes the Spark session and the folder of raw
tables and returns a lazy DataFrame; parameters have the defaults used by
the reports. Filters on timestamps are half-open ranges on the raw column
so they reach the Parquet scan; zone names come from a broadcast of the
size-checked zone lookup; top-k answers use sort-and-limit (no full sort).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import scalar as S
from tripflow.operators import aggregates as A
from tripflow.operators import filters as P
from tripflow.operators import quality as Q
from tripflow.operators.dedupe import dedupe_by_key
from tripflow.operators.joins import join_dimension
from tripflow.operators.setops import union_common_columns
from tripflow.operators.topk import top_k
from tripflow.plans import models as M
from tripflow.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- for-hire trips

def fhv_trips_started_on_day(fhv: DataFrame, day: dt.date | str) -> DataFrame:
    """Number of for-hire trips whose pickup falls on ``day`` (UTC)."""
    return P.filter_on_day(fhv, ["pickup_datetime"], day).agg(F.count(F.lit(1)).alias("trips"))


def fhv_trips_started_on_day_job(spark: SparkSession, root: str, day: str = "2024-01-15") -> DataFrame:
    """Number of for-hire trips that started on one day."""
    return fhv_trips_started_on_day(_t(spark, root, "fhv_trips"), day)


def fhv_longest_trip_hours(fhv: DataFrame) -> DataFrame:
    """Largest trip length in hours (whole seconds / 3600), outliers kept."""
    hours = S.duration_hours("pickup_datetime", "dropOff_datetime")
    return fhv.agg(F.max(hours).alias("max_hours"))


def fhv_longest_trip_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Length in hours of the longest for-hire trip, outliers kept."""
    return fhv_longest_trip_hours(_t(spark, root, "fhv_trips"))


def least_frequent_zone(trips: DataFrame, zones: DataFrame, zone_col: str, k: int = 1,
                        keep_unmatched: bool = False) -> DataFrame:
    """The ``k`` pickup zones with the fewest trips (ties: smaller id).

    Counts are taken per zone id first (one row per zone reaches the join),
    then names are attached; unmatched ids are dropped unless
    ``keep_unmatched``.
    """
    counts = A.count_by(trips.where(F.col(zone_col).isNotNull()), [F.col(zone_col).alias("location_id")], "trips")
    named = join_dimension(counts, zones, "location_id", "LocationID", "left" if keep_unmatched else "inner",
                           columns={"Zone": "zone"})
    ranked = top_k(named, [F.col("trips").asc(), F.col("location_id").asc()], k)
    return ranked.select("rank", "location_id", "zone", "trips")


def fhv_least_frequent_zone_job(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Pickup zone(s) with the fewest for-hire trips, among zones that have any."""
    return least_frequent_zone(_t(spark, root, "fhv_trips"), _t(spark, root, "zone_lookup"), "PUlocationID", k)


def fhv_trips_with_zone_names(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Every for-hire trip with its pickup zone's borough and name (null if unknown)."""
    named = join_dimension(fhv.select("dispatching_base_num", "pickup_datetime", "PUlocationID"), zones,
                           "PUlocationID", "LocationID", "left",
                           columns={"Borough": "pickup_borough", "Zone": "pickup_zone"})
    return named.select("dispatching_base_num", "pickup_datetime", "PUlocationID", "pickup_borough", "pickup_zone")


def fhv_trips_with_zone_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Every for-hire trip with its pickup zone's borough and name."""
    return fhv_trips_with_zone_names(_t(spark, root, "fhv_trips"), _t(spark, root, "zone_lookup"))


def normalized_base(c) -> F.Column:
    """Dispatching base number as upper-case text without surrounding spaces ('b07341 ' -> 'B07341')."""
    return F.upper(F.trim(c))


def fhv_trips_per_base_job(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips per dispatching base, merging case and space variants of the base number.

    Columns: base, trips, raw_variants (how many distinct spellings were seen).
    Aggregated per raw spelling first, so a base carrying a large share of
    trips is combined on the map side before the shuffle.
    """
    fhv = _t(spark, root, "fhv_trips").select("dispatching_base_num")
    per_spelling = fhv.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("n"))
    return (per_spelling.groupBy(normalized_base(F.col("dispatching_base_num")).alias("base"))
            .agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("raw_variants")))


def flag_safe_cast_job(spark: SparkSession, root: str, default: int | None = None) -> DataFrame:
    """SR_Flag and its lenient BIGINT value ('1' -> 1, 'Y' -> null or ``default``)."""
    fhv = _t(spark, root, "fhv_trips")
    return fhv.select("SR_Flag", S.safe_cast("SR_Flag", "bigint", default).alias("sr_flag_int"))


# ---------------------------------------------------------------- high-volume trips

def hvfhv_one_license(hv: DataFrame, licence: str) -> DataFrame:
    """Times and zones of the trips of one licence number (exact match)."""
    return P.select_where(hv, ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"],
                          F.col("hvfhs_license_num") == licence)


def hvfhv_one_license_job(spark: SparkSession, root: str, licence: str = "HV0103") -> DataFrame:
    """Times and zones of the high-volume trips of one licence."""
    return hvfhv_one_license(_t(spark, root, "hvfhv_trips"), licence)


def hvfhv_base_codes(hv: DataFrame) -> DataFrame:
    """Dates, coded base id and zones of each high-volume trip."""
    return hv.select(S.date_of("pickup_datetime").alias("pickup_date"),
                     S.date_of("dropoff_datetime").alias("dropoff_date"),
                     S.base_id("dispatching_base_num").alias("base_id"),
                     "PULocationID", "DOLocationID")


def hvfhv_base_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """High-volume trips with dates, zones and a coded base id."""
    return hvfhv_base_codes(_t(spark, root, "hvfhv_trips"))


# ---------------------------------------------------------------- green trips

def trips_within_day(green: DataFrame, day: dt.date | str) -> DataFrame:
    """Number of trips that both start and end on ``day`` (UTC)."""
    kept = P.filter_on_day(green, ["lpep_pickup_datetime", "lpep_dropoff_datetime"], day)
    return kept.agg(F.count(F.lit(1)).alias("trips"))


def trips_within_day_job(spark: SparkSession, root: str, day: str = "2024-01-18") -> DataFrame:
    """Number of green trips that started and ended on one day."""
    return trips_within_day(_t(spark, root, "green_trips"), day)


def longest_trip_days(green: DataFrame, k: int = 1) -> DataFrame:
    """Pickup days of the ``k`` longest trips by distance (ties: earlier pickup)."""
    rows = green.where(F.col("trip_distance").isNotNull())
    best = top_k(rows, [F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc()], k)
    return best.select("rank", S.date_of("lpep_pickup_datetime").alias("pickup_date"), "trip_distance")


def longest_trip_days_job(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Pickup days of the green trips with the largest distance."""
    return longest_trip_days(_t(spark, root, "green_trips"), k)


def boroughs_over_threshold(green: DataFrame, zones: DataFrame, day: dt.date | str, threshold: float,
                            k: int = 3) -> DataFrame:
    """Boroughs whose total amount on ``day`` exceeds ``threshold``, top ``k``.

    'Unknown' is excluded before the join, so unmatched and unknown pickups
    both drop out; the sum is per borough after a broadcast zone join.
    """
    day_rows = P.filter_on_day(green.select("lpep_pickup_datetime", "PULocationID", "total_amount"),
                               ["lpep_pickup_datetime"], day)
    known = zones.where(F.col("Borough") != "Unknown")
    named = join_dimension(day_rows, known, "PULocationID", "LocationID", columns={"Borough": "borough"})
    sums = A.sum_having(named, "borough", "total_amount", threshold, "total_amount_sum")
    return top_k(sums, [F.col("total_amount_sum").desc(), F.col("borough").asc()], k).select(
        "rank", "borough", "total_amount_sum")


def boroughs_over_threshold_job(spark: SparkSession, root: str, day: str = "2024-01-18",
                                threshold: float = 100.0, k: int = 3) -> DataFrame:
    """Boroughs whose green-trip total on a day is above a threshold, largest first, top k."""
    return boroughs_over_threshold(_t(spark, root, "green_trips"), _t(spark, root, "zone_lookup"),
                                   day, threshold, k)


def top_tip_destination(green: DataFrame, zones: DataFrame, zone_name: str, year: int, month: int) -> DataFrame:
    """Dropoff zone of the largest tip from pickup zone ``zone_name`` in one month."""
    month_rows = P.filter_year_month(green, "lpep_pickup_datetime", year, month).where(
        F.col("tip_amount").isNotNull())
    pickup_ids = zones.where(F.col("Zone") == zone_name).select("LocationID", F.col("Zone").alias("pick_up_zone"))
    from_zone = join_dimension(month_rows, pickup_ids, "PULocationID", "LocationID")
    named = join_dimension(from_zone, zones, "DOLocationID", "LocationID", columns={"Zone": "drop_off_zone"})
    best = top_k(named, [F.col("tip_amount").desc(), F.col("lpep_pickup_datetime").asc(),
                         F.col("DOLocationID").asc()], 1, rank_col=None)
    return best.select("pick_up_zone", "drop_off_zone", "tip_amount")


def top_tip_destination_job(spark: SparkSession, root: str, zone_name: str = "Lower Brightwater East",
                            year: int = 2024, month: int = 1) -> DataFrame:
    """Dropoff zone of the largest tip from one pickup zone in one month."""
    return top_tip_destination(_t(spark, root, "green_trips"), _t(spark, root, "zone_lookup"), zone_name, year, month)


def zero_fare_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of green trips with a fare of exactly zero (-0.0 included)."""
    green = _t(spark, root, "green_trips")
    return green.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trips"))


def distinct_vendors(green: DataFrame, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Distinct vendor ids (null included) among trips of the given months."""
    return A.distinct_values(P.filter_months(green, "lpep_pickup_datetime", months), ["VendorID"])


def distinct_vendors_job(spark: SparkSession, root: str,
                         months: Sequence[tuple[int, int]] = ((2023, 10), (2023, 11), (2023, 12))) -> DataFrame:
    """Distinct vendor ids among green trips of the chosen months."""
    return distinct_vendors(_t(spark, root, "green_trips"), months)


def trip_surrogate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Every green trip with its trip id (nulls written as '_null_')."""
    green = _t(spark, root, "green_trips")
    tripid = S.trip_id("VendorID", "lpep_pickup_datetime").alias("tripid")
    return green.select("VendorID", "lpep_pickup_datetime", tripid)


def snake_case_frame(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; name collisions fail."""
    names = [S.snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"snake-casing {df.columns} makes duplicate names {names}")
    return df.toDF(*names)


def snake_case_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Green trips with every column renamed to snake case."""
    return snake_case_frame(_t(spark, root, "green_trips"))


REQUIRED_CLEAN_COLUMNS = ["vendor_id", "passenger_count", "trip_distance"]


def clean_trip_expectations_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of snake-cased green trips failing passenger_count > 0 or trip_distance > 0."""
    trips = snake_case_frame(_t(spark, root, "green_trips"))
    predicates = {"passenger_count": F.col("passenger_count") > 0, "trip_distance": F.col("trip_distance") > 0}
    failing = Q.check_expectations(trips, REQUIRED_CLEAN_COLUMNS, predicates)
    return failing.select("vendor_id", "lpep_pickup_datetime", "passenger_count", "trip_distance", "failed")


# ---------------------------------------------------------------- yellow trips

def global_trip_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count, pickup range, total amount and null-vendor rows of yellow trips."""
    yellow = _t(spark, root, "yellow_trips")
    return A.global_summary(yellow, {
        "rows": F.count(F.lit(1)),
        "min_pickup": F.min("tpep_pickup_datetime"),
        "max_pickup": F.max("tpep_pickup_datetime"),
        "total_amount_sum": F.sum("total_amount"),
        "null_vendor_rows": F.count_if(F.col("VendorID").isNull()),
    })


def trips_per_pickup_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips per UTC pickup year, showing rows outside the expected period."""
    yellow = _t(spark, root, "yellow_trips")
    return A.count_by(yellow, [F.year("tpep_pickup_datetime").alias("pickup_year")], "trips")


def payment_description_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment type of each yellow trip described in words."""
    yellow = _t(spark, root, "yellow_trips")
    return yellow.select("payment_type", S.payment_description("payment_type").alias("payment_type_description"))


def trip_dedupe_job(spark: SparkSession, root: str, keys: Sequence[str] = ("VendorID", "tpep_pickup_datetime"),
                    order_by: Sequence[str] | None = None) -> DataFrame:
    """One yellow trip per key (default vendor and pickup), first under ``order_by``."""
    return dedupe_by_key(_t(spark, root, "yellow_trips"), list(keys), order_by)


def approx_daily_pickup_zones_job(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup zones per UTC pickup day (HyperLogLog++).

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations, so even hundreds of days stay inside it.
    """
    yellow = _t(spark, root, "yellow_trips")
    return A.approx_distinct_by(yellow, [S.date_of("tpep_pickup_datetime").alias("pickup_date")],
                                "PULocationID", "zones_estimate", rsd)


def approx_route_median_time_job(spark: SparkSession, root: str, accuracy: int = 500) -> DataFrame:
    """Approximate median trip seconds per directed zone-id pair, with exact trip counts.

    The sketch's rank error is at most n / accuracy; 500 keeps the median
    within 0.002 n of the middle rank, well inside a 0.01 n bound, while a
    group's sketch stays small however many trips the route has.
    """
    yellow = _t(spark, root, "yellow_trips").where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    keyed = yellow.select(F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"),
                          S.seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("secs"))
    return A.approx_median_by(keyed, ["pu_location_id", "do_location_id"], F.col("secs"), "median_seconds",
                              accuracy, count_alias="trips")


def route_median_time_by_hour_job(spark: SparkSession, root: str, accuracy: int = 500) -> DataFrame:
    """Approximate median trip seconds per directed zone-id pair and UTC pickup hour of day.

    Shows how trip times on a route move through the day. Rank error is at
    most n / accuracy per group, with exact trip counts.
    """
    yellow = _t(spark, root, "yellow_trips").where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    keyed = yellow.select(F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"),
                          F.hour("tpep_pickup_datetime").alias("pickup_hour"),
                          S.seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("secs"))
    return A.approx_median_by(keyed, ["pu_location_id", "do_location_id", "pickup_hour"], F.col("secs"),
                              "median_seconds", accuracy, count_alias="trips")


# ---------------------------------------------------------------- both taxi services

LONG_TRIP_SECONDS = 20 * 3600


def trip_time_outliers(trips: DataFrame, pickup: str, dropoff: str, service: str) -> DataFrame:
    """Per pickup month: trips, and those with negative, zero or over-20-hour durations."""
    secs = S.seconds_between(pickup, dropoff)
    return (trips.groupBy(S.date_bucket("month", pickup).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(secs < 0).alias("negative"),
                 F.count_if(secs == 0).alias("zero"),
                 F.count_if(secs > LONG_TRIP_SECONDS).alias("over_20_hours"))
            .select(F.lit(service).alias("service"), "month", "trips", "negative", "zero", "over_20_hours"))


def trip_time_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service and month with negative, zero or over-20-hour durations, kept by the models."""
    green = trip_time_outliers(_t(spark, root, "green_trips"), "lpep_pickup_datetime", "lpep_dropoff_datetime", "green")
    yellow = trip_time_outliers(_t(spark, root, "yellow_trips"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                "yellow")
    fhv = trip_time_outliers(_t(spark, root, "fhv_trips"), "pickup_datetime", "dropOff_datetime", "fhv")
    return green.unionByName(yellow).unionByName(fhv)


def green_yellow_common_union(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow trips on their shared columns (green's order), tagged lower case."""
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime",
                                  "lpep_dropoff_datetime": "dropoff_datetime"})
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime",
                                   "tpep_dropoff_datetime": "dropoff_datetime"})
    return union_common_columns({"green": g, "yellow": y}, "service_type")


def green_yellow_common_union_job(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow trips on their shared columns, tagged by service."""
    return green_yellow_common_union(_t(spark, root, "green_trips"), _t(spark, root, "yellow_trips"))


def trips_per_service_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service over the stacked green and yellow trips."""
    union = green_yellow_common_union_job(spark, root)
    return A.count_by(union.select("service_type"), ["service_type"], "trips")


# ---------------------------------------------------------------- data tests on raw tables

def check_unique_trip_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Trip ids found on more than one raw yellow row (non-null vendors only)."""
    yellow = _t(spark, root, "yellow_trips").where(F.col("VendorID").isNotNull())
    ids = yellow.select(S.trip_id("VendorID", "tpep_pickup_datetime").alias("tripid"))
    return Q.check_unique(ids, "tripid", "occurrences")


RAW_TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips")


def check_not_null_columns_job(spark: SparkSession, root: str, tables: Sequence[str] = RAW_TRIP_TABLES) -> DataFrame:
    """Null count of every column of the raw trip tables (one scan per table)."""
    out = None
    for name in tables:
        df = _t(spark, root, name)
        one = Q.check_not_null(df, df.columns, name)
        out = one if out is None else out.unionByName(one)
    return out


ZONE_REFERENCES = {"green_trips": ["PULocationID", "DOLocationID"], "yellow_trips": ["PULocationID", "DOLocationID"],
                   "fhv_trips": ["PUlocationID", "DOlocationID"]}


def check_zone_relationship_job(spark: SparkSession, root: str) -> DataFrame:
    """Non-null zone ids with no zone lookup row, per table and column, with row counts.

    Each table is read once: the ids of all its zone columns are counted
    together, and the few distinct ones are then looked up.
    """
    counts = None
    for table, columns in ZONE_REFERENCES.items():
        ids = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("orphan_id")) for c in columns]))
        one = _t(spark, root, table).select(F.lit(table).alias("table_name"), ids).groupBy("table_name", "column_name", "orphan_id").agg(
            F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return Q.check_relationship(counts, "orphan_id", _t(spark, root, "zone_lookup"), "LocationID")


def check_accepted_payment_types_job(spark: SparkSession, root: str,
                                     accepted: Sequence[int] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Staged payment types outside the accepted list, with row counts per model."""
    staged = {"stg_green_trips": M.stg_green_trips(_t(spark, root, "green_trips")),
              "stg_yellow_trips": M.stg_yellow_trips(_t(spark, root, "yellow_trips"))}
    out = None
    for model, df in staged.items():
        one = Q.check_accepted_values(df.select("payment_type"), "payment_type", list(accepted)).select(
            F.lit(model).alias("model"), "payment_type", "rows")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- people

CERT_SUFFIX = "_"
CERT_TEMPLATE = "https://certs.example.org/{hash}"


def person_hashed_identifier_job(spark: SparkSession, root: str, suffix: str = CERT_SUFFIX,
                                 template: str = CERT_TEMPLATE) -> DataFrame:
    """Hashed, URL-formatted identifier for each person name."""
    people = _t(spark, root, "people_batches")
    return people.select("ID", "Name", S.hashed_identifier("Name", suffix, template).alias("link"))


__all__ = [n for n in dir() if n.endswith("_job")]
