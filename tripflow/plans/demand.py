"""Forecasting hourly taxi pickups per zone.

Most zones see few pickups an hour, so what one week had says little about the
next. A zone's usual number of pickups, spread over the hours of the week as
the whole city's are, says more. Zones busy enough to have a week of their own
depart from it: the forecast moves from the city's week to the zone's as its
counts grow (the mean of a gamma distribution updated by them).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.filters import filter_time_range
from tripflow.sources.catalog import store_table
from tripflow.sources.tables import read_table

log = logging.getLogger(__name__)

HISTORY_START, WEEK = dt.datetime(2023, 10, 1), dt.datetime(2024, 3, 25)
HOURS = 168
#: So many pickups in one hour of the week weigh as much as what the city's week makes of the zone.
PRIOR = 50.0

ACTUAL_DEMAND_SQL = f"""
SELECT LocationID AS location_id, hour, COUNT(PULocationID) AS actual_pickups
FROM zone_lookup CROSS JOIN (SELECT unnest(generate_series(
  TIMESTAMPTZ '{WEEK}+00', TIMESTAMPTZ '{WEEK}+00' + INTERVAL 167 HOUR, INTERVAL 1 HOUR)) AS hour)
LEFT JOIN yellow_trips ON PULocationID = LocationID AND date_trunc('hour', tpep_pickup_datetime) = hour GROUP BY 1, 2"""


def hourly_demand(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """(location_id, hour, pickups) for the hours from ``start`` to before ``end`` that had any."""
    picked = filter_time_range(trips, "tpep_pickup_datetime", start, end)
    return picked.groupBy(F.col("PULocationID").alias("location_id"), F.date_trunc("hour", "tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("pickups"))


def week_grid(zones: DataFrame, week: dt.datetime) -> DataFrame:
    """Every zone with every hour of a week, numbered from 0."""
    hours = F.posexplode(F.sequence(F.lit(week), F.lit(week + dt.timedelta(hours=HOURS - 1)), F.expr("INTERVAL 1 HOUR")))
    return zones.select(F.col("LocationID").alias("location_id"), hours.alias("slot", "hour"))


def forecast_week(demand: DataFrame, zones: DataFrame, history_start: dt.datetime, week: dt.datetime) -> DataFrame:
    """(location_id, hour, predicted_pickups, last_week) for all hours of the week that begins at ``week``.

    ``demand`` is that of :func:`hourly_demand`; only whole weeks between
    ``history_start`` and ``week`` are used. ``last_week`` is the demand seven
    days earlier. A zone that never had a pickup is expected to have none.
    """
    weeks = (week - history_start) // dt.timedelta(weeks=1)
    if weeks < 1:
        raise ValueError("a forecast needs a week of history")
    past = demand.where((F.col("hour") >= F.lit(week - weeks * dt.timedelta(weeks=1))) & (F.col("hour") < F.lit(week)))
    known = zones.select(F.col("LocationID").alias("location_id"))
    until = F.floor((F.unix_timestamp("hour") - F.unix_timestamp(F.lit(week))) / 3600)
    past = past.join(known, "location_id", "left_semi").withColumn("slot", F.pmod(until, F.lit(HOURS)).cast("int"))
    recent = F.when(F.col("hour") >= F.lit(week - dt.timedelta(weeks=1)), F.col("pickups"))
    by_slot = past.groupBy("location_id", "slot").agg(F.sum("pickups").alias("seen"), F.sum(recent).alias("last_week"))
    by_zone = by_slot.groupBy("location_id").agg(F.sum("seen").alias("zone_seen"))
    city = by_slot.groupBy("slot").agg(F.sum("seen").alias("city_seen"))
    share = city.select("slot", (F.col("city_seen") / city.agg(F.sum("city_seen")).scalar()).alias("share"))
    rows = (week_grid(zones, week).join(by_slot, ["location_id", "slot"], "left").join(by_zone, "location_id", "left")
            .join(share, "slot", "left"))
    seen, usual = (F.coalesce(c, F.lit(0.0)) for c in (F.col("seen"), F.col("zone_seen") * F.col("share")))
    predicted = F.when(usual > 0, usual * (PRIOR + seen) / (PRIOR + usual)).otherwise(seen) / weeks
    return rows.select("location_id", "hour", predicted.alias("predicted_pickups"), F.coalesce("last_week", F.lit(0)).alias("last_week"))


def forecast_errors(forecast: DataFrame) -> tuple[float, float]:
    """Root mean squared error of the forecast, and that of repeating the week before."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual_pickups"), 2)))
    return tuple(forecast.agg(error("predicted_pickups"), error("last_week")).first())


def zone_demand_forecast_job(spark: SparkSession, root: str, history_start: dt.datetime = HISTORY_START,
                             week: dt.datetime = WEEK) -> DataFrame:
    """Forecast the pickups of each zone and hour of a week from the weeks before it, beside what came."""
    trips, zones = read_table(spark, root, "yellow_trips"), read_table(spark, root, "zone_lookup")
    forecast = forecast_week(hourly_demand(trips, history_start, week), zones, history_start, week)
    actual = hourly_demand(trips, week, week + dt.timedelta(hours=HOURS)).withColumnRenamed("pickups", "actual_pickups")
    both = forecast.join(actual, ["location_id", "hour"], "left").fillna(0, ["actual_pickups"])
    both = store_table(spark, both, "zone_demand_forecast")
    log.info("root mean squared error %.4f; repeating the week before %.4f", *forecast_errors(both))
    return both.select("location_id", "hour", "actual_pickups", "predicted_pickups")
