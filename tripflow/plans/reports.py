"""Revenue reports over raw green and yellow trips.

All reports are single aggregates over the trip scans with map-side
partial aggregation; the side-by-side report aggregates both services
first, so its full outer join shuffles one row per (hour, zone).

Run the monthly report from the command line::

    python -m tripflow.plans.reports --green G --yellow Y --output OUT [--table NAME] [--single-file]
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.aggregates import reduce_by_key
from tripflow.operators.filters import filter_since
from tripflow.operators.joins import join_dimension, join_full_outer
from tripflow.operators.predict import batch_predict, distance_times_five
from tripflow.plans.questions import green_yellow_common_union
from tripflow.session import configure, fresh_path, local_session
from tripflow.sources.catalog import external_table
from tripflow.sources.files import write_parquet
from tripflow.sources.tables import read_table

REPORT_CUTOFF = "2024-01-01 00:00:00"

_REPORT_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}


def monthly_revenue_report(union: DataFrame) -> DataFrame:
    """Per pickup zone id, month and service: eight sums and two averages."""
    return (union.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          F.date_trunc("month", "pickup_datetime").alias("revenue_month"), "service_type")
            .agg(*[F.sum(src).alias(name) for name, src in _REPORT_SUMS.items()],
                 F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def publish_monthly_revenue_report(spark: SparkSession, green: DataFrame, yellow: DataFrame, output: str,
                                   table: str = "revenue_report", single_file: bool = False) -> DataFrame:
    """Compute the report, write it to ``output`` (overwriting) and publish it as a table."""
    report = monthly_revenue_report(green_yellow_common_union(green, yellow))
    write_parquet(report, output, "overwrite", 1 if single_file else None)
    return external_table(spark, table, "parquet", output)


def monthly_revenue_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue report per zone id, month and service, written and published as a table."""
    output = fresh_path(spark, "revenue-report")
    return publish_monthly_revenue_report(spark, read_table(spark, root, "green_trips"),
                                          read_table(spark, root, "yellow_trips"), output)


def hourly_zone_revenue(trips: DataFrame, ts_col: str, since: dt.datetime | str = REPORT_CUTOFF) -> DataFrame:
    """Revenue (sum of total_amount) and trip count per pickup hour and zone from ``since``."""
    recent = filter_since(trips.select(ts_col, "PULocationID", "total_amount"), ts_col, since)
    return (recent.groupBy(F.date_trunc("hour", ts_col).alias("hour"), F.col("PULocationID").alias("zone"))
            .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records")))


def hourly_zone_revenue_job(spark: SparkSession, root: str, service: str = "green",
                            since: str = REPORT_CUTOFF) -> DataFrame:
    """Hourly zone revenue of one service, written as Parquet and read back."""
    ts = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}[service]
    result = hourly_zone_revenue(read_table(spark, root, f"{service}_trips"), ts, since)
    path = fresh_path(spark, f"revenue-{service}")
    write_parquet(result, path)
    return spark.read.parquet(path)


def hourly_zone_revenue_yellow_job(spark: SparkSession, root: str, since: str = REPORT_CUTOFF) -> DataFrame:
    """Hourly zone revenue of yellow trips, the other half of the side-by-side report."""
    return hourly_zone_revenue_job(spark, root, "yellow", since)


def join_green_yellow_revenue(green: DataFrame, yellow: DataFrame, since: str = REPORT_CUTOFF) -> DataFrame:
    """Green and yellow hourly zone revenue side by side on (hour, zone), keys from either side.

    Both sides are aggregated before the join, so the sort-merge join
    shuffles one row per (hour, zone) and side.
    """
    g = hourly_zone_revenue(green, "lpep_pickup_datetime", since)
    y = hourly_zone_revenue(yellow, "tpep_pickup_datetime", since)
    return join_full_outer(g, y, ["hour", "zone"], ("green_", "yellow_"))


def name_revenue_zones(joined: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep (hour, zone) pairs whose zone is in the lookup and add its borough, name and service zone."""
    named = join_dimension(joined, zones, "zone", "LocationID",
                           columns={"Borough": "borough", "Zone": "zone_name", "service_zone": "service_zone"})
    return named.select("hour", F.col("zone").alias("location_id"), "borough", "zone_name", "service_zone",
                        "green_amount", "green_number_records", "yellow_amount", "yellow_number_records")


def hourly_revenue_side_by_side_job(spark: SparkSession, root: str, since: str = REPORT_CUTOFF) -> DataFrame:
    """Write the joined revenue, then the named result, as Parquet; return the named result."""
    configure(spark)
    joined = join_green_yellow_revenue(read_table(spark, root, "green_trips"),
                                       read_table(spark, root, "yellow_trips"), since)
    joined_path = fresh_path(spark, "revenue-joined")
    write_parquet(joined, joined_path)
    named = name_revenue_zones(spark.read.parquet(joined_path), read_table(spark, root, "zone_lookup"))
    named_path = fresh_path(spark, "revenue-named")
    write_parquet(named, named_path)
    return spark.read.parquet(named_path)


def hourly_revenue_reduced(green: DataFrame, since: str = REPORT_CUTOFF) -> DataFrame:
    """Reduce-by-key form of the hourly green revenue: (revenue, count) per (hour, zone)."""
    ts = "lpep_pickup_datetime"
    recent = filter_since(green, ts, since)
    keys: dict[str, Column] = {"hour": F.date_trunc("hour", ts), "zone": F.col("PULocationID")}
    measures: dict[str, Column] = {"revenue": F.col("total_amount"), "count": F.lit(1).cast("bigint")}
    return reduce_by_key(recent, keys, measures)


def hourly_revenue_reduced_job(spark: SparkSession, root: str, since: str = REPORT_CUTOFF) -> DataFrame:
    """Reduce-by-key hourly revenue and trip count per zone for green trips."""
    return hourly_revenue_reduced(read_table(spark, root, "green_trips"), since)


PREDICT_COLUMNS = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]


def predict_trip_duration_job(spark: SparkSession, root: str, model=distance_times_five) -> DataFrame:
    """Score every green trip with ``model`` partition by partition."""
    return batch_predict(read_table(spark, root, "green_trips"), PREDICT_COLUMNS, model)


def revenue_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup borough, service and month, with every subtotal over them.

    ``all_*`` tells a subtotal from trips without a borough, as both have a null
    there. Trips are summed per group first, so only groups take part in the cube.
    """
    groups = trips.groupBy("PULocationID", "service_type", F.trunc("pickup_datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast("decimal(38,9)")).alias("total_amount"))
    named = join_dimension(groups, zones, "PULocationID", "LocationID", "left", {"Borough": "borough"})
    return (named.withColumnRenamed("service_type", "service").cube("borough", "service", "month")
            .agg(*[(F.grouping(c) == 1).alias(f"all_{c}s") for c in ("borough", "service", "month")],
                 F.sum("trips").alias("trips"), F.sum("total_amount").cast("decimal(38,9)").alias("total_amount")))


def revenue_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue by borough, service and month, with every subtotal."""
    trips = green_yellow_common_union(read_table(spark, root, "green_trips"), read_table(spark, root, "yellow_trips"))
    return revenue_cube(trips, read_table(spark, root, "zone_lookup"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Monthly revenue report over green and yellow trips")
    parser.add_argument("--green", required=True, help="green trips Parquet (file, folder or glob)")
    parser.add_argument("--yellow", required=True, help="yellow trips Parquet (file, folder or glob)")
    parser.add_argument("--output", required=True, help="report output folder (overwritten)")
    parser.add_argument("--table", default="revenue_report", help="catalog table to publish")
    parser.add_argument("--single-file", action="store_true", help="write the report as one file")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session("revenue-report")
    configure(spark)
    published = publish_monthly_revenue_report(spark, spark.read.parquet(args.green), spark.read.parquet(args.yellow),
                                               args.output, args.table, args.single_file)
    print(f"published {args.table}: {published.count()} rows at {args.output}")


if __name__ == "__main__":
    main()
