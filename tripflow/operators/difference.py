"""Comparing two tables row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """The distinct rows that two tables don't hold equally often, with copies_first and copies_second.

    Columns are matched by name. Nulls count as equal, and so do 0.0 and -0.0.
    Both tables go through one aggregate, which counts copies before rows are
    moved, so a row that repeats very often doesn't gather in one task.
    """
    if sorted(first.columns) != sorted(second.columns):
        raise ValueError(f"the tables have different columns: {first.columns} and {second.columns}")
    both = first.withColumn("_second", F.lit(0)).unionByName(second.withColumn("_second", F.lit(1)))
    n = F.count(F.lit(1))
    copies = both.groupBy(*first.columns).agg(
        (n - F.sum("_second")).alias("copies_first"), F.sum("_second").alias("copies_second"))
    return copies.where("copies_first <> copies_second")


def tables_equal(first: DataFrame, second: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often."""
    return table_difference(first, second).isEmpty()
