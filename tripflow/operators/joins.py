"""Joins against dimensions and dynamic filters.

Whether a dimension is broadcast is left to Spark's own threshold
(``spark.sql.autoBroadcastJoinThreshold``), which looks at the size of its
files; a larger one is joined by a shuffle. A computed dimension should be
stored first, so that its true size is known. Dynamic filters compare with a
table's own maximum, a single value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str, how: str = "inner",
                   columns: dict[str, str] | None = None) -> DataFrame:
    """Equi-join ``fact.fk = dim.pk`` and add the dimension's columns.

    ``columns`` maps dimension columns to output names (all but ``pk`` when
    omitted). ``how`` is 'inner', 'left' (keep unmatched facts) or 'left_semi'.
    """
    names = columns or {c: c for c in dim.columns if c != pk}
    key = "__dim_key"
    side = dim.select(F.col(pk).alias(key), *[F.col(c).alias(n) for c, n in names.items()])
    joined = fact.join(side, fact[fk] == side[key], how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(key)


def join_dimension_roles(fact: DataFrame, dim: DataFrame, roles: dict[str, str], pk: str,
                         columns: dict[str, str], how: str = "inner") -> DataFrame:
    """Join one dimension once per role (e.g. pickup and dropoff zone).

    ``roles`` maps a role prefix to the fact's key column; ``columns`` maps
    dimension columns to a suffix, giving output columns ``<role>_<suffix>``.
    """
    side = dim.select(pk, *columns)
    out = fact
    for role, fk in roles.items():
        key = f"__{role}_key"
        named = side.select(F.col(pk).alias(key), *[F.col(c).alias(f"{role}_{s}") for c, s in columns.items()])
        out = out.join(named, out[fk] == named[key], how).drop(key)
    return out


def join_full_outer(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    prefixes: tuple[str, str]) -> DataFrame:
    """Full outer join on ``keys``: keys merge, the other columns get prefixes.

    Both sides should be aggregated first so the sort-merge join shuffles
    one row per key.
    """
    lp, rp = prefixes
    lsel = left.select(*keys, *[F.col(c).alias(f"{lp}{c}") for c in left.columns if c not in keys])
    rsel = right.select(*keys, *[F.col(c).alias(f"{rp}{c}") for c in right.columns if c not in keys])
    return lsel.join(rsel, list(keys), "full_outer")


def latest_value(df: DataFrame, ts_col: str, alias: str = "__latest") -> DataFrame:
    """One-row frame holding the maximum of ``ts_col`` over all of ``df``."""
    return df.agg(F.max(ts_col).alias(alias))


def rows_at_latest(df: DataFrame, ts_col: str) -> DataFrame:
    """Rows whose ``ts_col`` equals its maximum over the whole frame; ties kept."""
    return df.where(F.col(ts_col) == latest_value(df, ts_col).scalar())


def rows_in_trailing_interval(df: DataFrame, ts_col: str, interval: Column | str) -> DataFrame:
    """Rows with ``ts_col >= max(ts_col) - interval`` (inclusive).

    ``interval`` is a Column or text such as '17 hours'.
    """
    span = F.expr(f"INTERVAL {interval}") if isinstance(interval, str) else interval
    return df.where(F.col(ts_col) >= latest_value(df, ts_col).scalar() - span)
