"""Sorting, limits and top-k.

``top_k`` sorts then limits, which Spark plans as TakeOrderedAndProject:
each task keeps its own k best rows and only those reach the final merge,
so no full sort of the input happens. Callers pass a complete set of
tie-breakers so the chosen rows are determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: Sequence[Column], nth: int | None = None) -> DataFrame:
    """Sort by ``order``; with ``nth`` keep only the n-th row (1-based)."""
    out = df.orderBy(*order)
    if nth is not None:
        out = out.offset(nth - 1).limit(1)
    return out


def limit_rows(df: DataFrame, n: int, enabled: bool = True) -> DataFrame:
    """Cap a result at ``n`` rows when ``enabled`` (a test-run switch)."""
    return df.limit(n) if enabled else df


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals its maximum (ties kept)."""
    top = df.agg(F.max(col).alias("__max"))
    return df.join(F.broadcast(top), F.col(col) == F.col("__max"), "left_semi")
