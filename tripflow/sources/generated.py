"""Rows generated from an inclusive integer range, computed by the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def generated_source(spark: SparkSession, start: int, end: int, exprs: dict[str, Column],
                     num_partitions: int | None = None) -> DataFrame:
    """One row per integer ``id`` in [start, end] with the named column expressions of ``id``.

    Example: ``generated_source(spark, 1, 5, {"root": F.sqrt("id")})``.
    """
    ids = spark.range(start, end + 1, numPartitions=num_partitions)
    return ids.select("id", *[e.alias(n) for n, e in exprs.items()])


def people_records(spark: SparkSession, start: int, end: int, age_offset: int, city: str,
                   with_occupation: bool = False) -> DataFrame:
    """Person records for ids in [start, end]: Person_<id>, age offset + id, a city, optional Job_<id>."""
    exprs = {"Name": F.concat(F.lit("Person_"), F.col("id").cast("string")),
             "Age": F.col("id") + F.lit(age_offset), "City": F.lit(city)}
    if with_occupation:
        exprs["Occupation"] = F.concat(F.lit("Job_"), F.col("id").cast("string"))
    return generated_source(spark, start, end, exprs).withColumnRenamed("id", "ID")
