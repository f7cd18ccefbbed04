"""Row filters and projections.

Time filters are written as half-open ranges on the bare timestamp column
(``ts >= a AND ts < b``) rather than as ``to_date(ts) = day`` so that the
predicate reaches the Parquet scan (row-group statistics) and, on a table
partitioned by date, can be paired with a partition filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(value: dt.datetime | dt.date | str) -> Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    return F.to_timestamp(F.lit(value.isoformat()))


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def day_bounds(day: dt.date | str) -> tuple[Column, Column]:
    """Start of ``day`` and of the next day, as UTC timestamps."""
    d = _as_date(day)
    return _ts(d), _ts(d + dt.timedelta(days=1))


def month_bounds(year: int, month: int) -> tuple[Column, Column]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return _ts(start), _ts(end)


def in_range(ts: str | Column, start: Column, end: Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= start) & (c < end)


def select_where(df: DataFrame, cols: Sequence[str], predicate: Column) -> DataFrame:
    """Project ``cols`` of rows meeting ``predicate``; the tested column need not be kept."""
    return df.where(predicate).select(*cols)


def filter_positive(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every column is strictly positive; nulls are dropped too."""
    cond = None
    for c in cols:
        term = F.col(c) > 0
        cond = term if cond is None else cond & term
    return df.where(cond)


def filter_on_day(df: DataFrame, ts_cols: Sequence[str], day: dt.date | str) -> DataFrame:
    """Rows whose timestamps all fall on ``day`` (UTC)."""
    start, end = day_bounds(day)
    cond = None
    for c in ts_cols:
        term = in_range(c, start, end)
        cond = term if cond is None else cond & term
    return df.where(cond)


def filter_time_range(df: DataFrame, ts_col: str, start: dt.date | str, end: dt.date | str | None = None) -> DataFrame:
    """Rows whose date lies in the inclusive range [start, end] (open-ended when end is None)."""
    lo = _ts(_as_date(start))
    if end is None:
        return df.where(F.col(ts_col) >= lo)
    hi = _ts(_as_date(end) + dt.timedelta(days=1))
    return df.where(in_range(ts_col, lo, hi))


def filter_since(df: DataFrame, ts_col: str, since: dt.datetime | str) -> DataFrame:
    """Rows at or after an instant."""
    return df.where(F.col(ts_col) >= _ts(since))


def filter_year_month(df: DataFrame, ts_col: str, year: int, month: int | None = None) -> DataFrame:
    """Rows of one calendar year, optionally one month of it (UTC)."""
    if month is None:
        start, end = _ts(dt.date(year, 1, 1)), _ts(dt.date(year + 1, 1, 1))
    else:
        start, end = month_bounds(year, month)
    return df.where(in_range(ts_col, start, end))


def filter_months(df: DataFrame, ts_col: str, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Rows whose timestamp falls in any of the given (year, month) pairs."""
    cond = None
    for y, m in months:
        start, end = month_bounds(y, m)
        term = in_range(ts_col, start, end)
        cond = term if cond is None else cond | term
    return df.where(cond)
