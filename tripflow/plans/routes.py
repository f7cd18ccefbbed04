"""Route statistics and dynamic filters over yellow trips.

A route is a directed pair of zone *names*, so ids sharing a name merge.
Both ends are named by broadcast joins against the size-checked zone
lookup (map side), then a single partial/final aggregate per route runs.
Averages are carried as sums and counts so live views can merge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.scalar import seconds_between
from tripflow.operators.joins import join_dimension, join_dimension_roles, rows_at_latest, rows_in_trailing_interval
from tripflow.operators.topk import rows_at_max, top_k
from tripflow.sources.tables import read_table

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def name_route_ends(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose two zone ids match the lookup, with pickup_zone and dropoff_zone names."""
    return join_dimension_roles(trips, zones, {"pickup": "PULocationID", "dropoff": "DOLocationID"},
                                "LocationID", {"Zone": "zone"})


def route_partials(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mergeable per-route partial statistics (counts, sums, extremes).

    Distances are summed as decimals, so the order of merging doesn't matter;
    NaN and infinite ones have no part in the mean.
    """
    distance = F.col("trip_distance").try_cast("decimal(24,9)")
    secs = seconds_between(PICKUP, DROPOFF)
    named = name_route_ends(trips.select(PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance"), zones)
    return named.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum(secs).alias("sum_trip_seconds"),
        F.min(secs).alias("min_trip_seconds"),
        F.max(secs).alias("max_trip_seconds"),
        F.count(distance).alias("n_distance"),
        F.sum(distance).alias("sum_distance"),
        F.min("trip_distance").alias("min_trip_distance"),
        F.max("trip_distance").alias("max_trip_distance"),
    )


def rounded_mean(total: Column, n: Column) -> Column:
    """Mean of ``n`` exact decimals with sum ``total``, rounded once, half away from zero, to 2 places."""
    return F.when(n > 0, F.round(total / n, 2).cast("double"))


def finish_route_stats(partials: DataFrame) -> DataFrame:
    """Per-route count, trip-second and distance statistics from partials."""
    return partials.select(
        "pickup_zone", "dropoff_zone", "num_trips", "min_trip_seconds",
        (F.col("sum_trip_seconds") / F.col("num_trips")).cast("double").alias("avg_trip_seconds"),
        "max_trip_seconds", "min_trip_distance",
        rounded_mean(F.col("sum_distance"), F.col("n_distance")).alias("avg_trip_distance"),
        "max_trip_distance")


def route_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return finish_route_stats(route_partials(trips, zones))


def route_time_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip count and min, mean and max trip seconds per named route."""
    return route_stats(trips, zones).select("pickup_zone", "dropoff_zone", "num_trips", "min_trip_seconds",
                                            "avg_trip_seconds", "max_trip_seconds")


def route_anomalies(trips: DataFrame, zones: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Routes whose longest trip exceeds the mean by more than the threshold."""
    stats = route_stats(trips, zones).withColumn(
        "trip_time_difference_seconds", F.col("max_trip_seconds") - F.col("avg_trip_seconds"))
    return (stats.where(F.col("trip_time_difference_seconds") > threshold_seconds)
            .orderBy("trip_time_difference_seconds", "pickup_zone", "dropoff_zone"))


def slowest_route(stats: DataFrame, with_ties: bool = False) -> DataFrame:
    """The route(s) with the highest average trip time."""
    cols = ["pickup_zone", "dropoff_zone", "avg_trip_seconds", "num_trips"]
    if with_ties:
        return rows_at_max(stats, "avg_trip_seconds").select(*cols)
    order: list[Column] = [F.col("avg_trip_seconds").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()]
    return top_k(stats, order, 1, rank_col=None).select(*cols)


def latest_dropoff_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Dropoff zone of every trip ending at the latest dropoff time (over all trips)."""
    at_latest = rows_at_latest(trips.select(DROPOFF, "DOLocationID"), DROPOFF)
    named = join_dimension(at_latest, zones, "DOLocationID", "LocationID", columns={"Zone": "taxi_zone"})
    return named.select("taxi_zone", F.col(DROPOFF).alias("latest_dropoff_time"))


def busiest_recent_zones(trips: DataFrame, zones: DataFrame, interval: str = "17 hours", k: int = 3) -> DataFrame:
    """Top ``k`` pickup zone names by trips within ``interval`` before the latest pickup."""
    recent = rows_in_trailing_interval(trips.select(PICKUP, "PULocationID"), PICKUP, interval)
    named = join_dimension(recent, zones, "PULocationID", "LocationID", columns={"Zone": "pickup_zone"})
    counts = named.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("number_of_trips"))
    return top_k(counts, [F.col("number_of_trips").desc(), F.col("pickup_zone").asc()], k).select(
        "rank", "pickup_zone", "number_of_trips")


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "yellow_trips"), read_table(spark, root, "zone_lookup")


def route_time_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Trip count and min, mean and max trip seconds per named route."""
    return route_time_stats(*_tables(spark, root))


def route_anomalies_job(spark: SparkSession, root: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Routes whose longest trip exceeds the mean by more than a threshold."""
    return route_anomalies(*_tables(spark, root), threshold_seconds)


def slowest_route_job(spark: SparkSession, root: str, with_ties: bool = False) -> DataFrame:
    """Route(s) with the highest average trip time."""
    return slowest_route(route_time_stats(*_tables(spark, root)), with_ties)


def latest_dropoff_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """Dropoff zones of the trips ending at the latest dropoff time."""
    return latest_dropoff_zones(*_tables(spark, root))


def busiest_recent_zones_job(spark: SparkSession, root: str, interval: str = "17 hours", k: int = 3) -> DataFrame:
    """Top pickup zones by trips within the trailing interval before the latest pickup."""
    return busiest_recent_zones(*_tables(spark, root), interval, k)
