"""Keeping the stored trip facts and the revenue mart up to date month by month.

Both tables have one partition for each pickup month. Trips are deduplicated by
pickup time and revenue is summed per month, so a month depends on its own
trips alone: a delivery is modelled by itself and then takes the place of its
month. Nothing else is read or written, whatever the tables' size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.filters import filter_year_month
from tripflow.plans import models as M
from tripflow.sources.catalog import replace_partition, store_table

FACTS, MART, MONTH = "fact_trips", "monthly_zone_revenue", "pickup_month"


def _facts(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    facts = M.fact_trips(M.stg_green_trips(green), M.stg_yellow_trips(yellow), M.dim_zones(zones))
    return facts.withColumn(MONTH, F.trunc("pickup_datetime", "month"))


def _mart(facts: DataFrame) -> DataFrame:
    return M.monthly_zone_revenue(facts).withColumn(MONTH, F.to_date("revenue_month"))


def build_months(spark: SparkSession, green: DataFrame, yellow: DataFrame, zones: DataFrame, db: str) -> DataFrame:
    """Store facts and mart of all given trips in ``db``, one partition per month; returns the facts."""
    facts = store_table(spark, _facts(green, yellow, zones), FACTS, db, partition_by=[MONTH])
    store_table(spark, _mart(facts), MART, db, partition_by=[MONTH])
    return facts


def refresh_month(spark: SparkSession, green: DataFrame, yellow: DataFrame, zones: DataFrame, month: dt.date, db: str) -> DataFrame:
    """Replace one month of facts and mart in ``db`` by what its newly delivered trips give; returns the facts.

    Rows of other months in the delivery are ignored. Delivering the same trips
    again changes nothing, and a corrected delivery leaves none of the old rows.
    If the job fails between the two tables, running it again mends the mart.
    """
    green = filter_year_month(green, "lpep_pickup_datetime", month.year, month.month)
    yellow = filter_year_month(yellow, "tpep_pickup_datetime", month.year, month.month)
    first = month.replace(day=1)
    facts = replace_partition(spark, _facts(green, yellow, zones), FACTS, MONTH, str(first), db)
    replace_partition(spark, _mart(facts.where(F.col(MONTH) == F.lit(first))), MART, MONTH, str(first), db)
    return facts


def month_totals(facts: DataFrame) -> DataFrame:
    """Trips and exact revenue per service and month; only the partitions' needed columns are read."""
    return facts.groupBy("service_type", MONTH).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(38,9)").alias("total_amount"))
