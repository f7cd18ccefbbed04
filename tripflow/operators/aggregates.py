"""Grouped and global aggregates.

All of these are declarative ``agg`` calls, so Spark plans a partial
aggregate before the shuffle and a final one after it: a key holding a
third of the rows is combined on the map side and costs one row per task
in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_summary(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row of named aggregate expressions over the whole frame."""
    return df.agg(*[expr.alias(name) for name, expr in measures.items()])


def count_by(df: DataFrame, keys: Sequence[str | Column], count_name: str = "count") -> DataFrame:
    """Row count per key (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def count_distinct(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Exact number of distinct non-null values, as one row."""
    return df.agg(F.count_distinct(F.col(col)).alias(alias or f"distinct_{col}"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def approx_distinct_by(df: DataFrame, keys: Sequence[str | Column], col: str, alias: str,
                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``col`` per key.

    Sketches merge across tasks, so memory per group is bounded whatever
    the group's size.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(col), rsd).alias(alias))


def approx_median_by(df: DataFrame, keys: Sequence[str], value: Column, alias: str,
                     accuracy: int = 10_000, count_alias: str | None = None) -> DataFrame:
    """Approximate median per key with rank error about 1/accuracy of the group.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    hot group is summarised on the map side instead of being gathered.
    """
    aggs = [F.percentile_approx(value, 0.5, accuracy).alias(alias)]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def sum_having(df: DataFrame, key: str, measure: str, threshold: float, alias: str) -> DataFrame:
    """Per-key sum of non-null ``measure``, keeping keys strictly above ``threshold``."""
    return df.groupBy(key).agg(F.sum(measure).alias(alias)).where(F.col(alias) > threshold)


def reduce_by_key(df: DataFrame, keys: dict[str, Column], measures: dict[str, Column]) -> DataFrame:
    """User-defined aggregation: key each row, then add up per-key measure tuples.

    ``keys`` and ``measures`` map output names to expressions; measures are
    summed (a count is a sum of ones). Partial sums are combined on the map
    side before the shuffle, as a reduce-by-key would.
    """
    keyed = df.select(*[e.alias(n) for n, e in keys.items()], *[e.alias(n) for n, e in measures.items()])
    return keyed.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in measures])
