"""Keeping one row per key.

The survivor is the first row of its key under an ordering, found with
``row_number() = 1`` over a window partitioned by the key. Spark plans this
with a partial window-group limit *before* the shuffle: every map task
sorts its own rows and forwards at most one row per key, so a key repeated
on a third of all rows never has to meet in one task, and the exchange
carries one row per key per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None,
                  sort_exprs: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``keys`` value (nulls equal), the first under an ordering.

    ``order_by`` lists columns compared ascending with nulls first; by
    default all non-key columns in input order. ``sort_exprs`` gives
    arbitrary sort expressions instead. The remaining columns then break
    ties, so the survivor is always fully determined.
    """
    cols = df.columns
    if sort_exprs is not None:
        order = list(sort_exprs)
        used: list[str] = []
    else:
        used = list(order_by) if order_by is not None else [c for c in cols if c not in keys]
        order = [F.col(c).asc_nulls_first() for c in used]
    ties = [F.col(c).asc_nulls_first() for c in cols if c not in keys and c not in used]
    w = Window.partitionBy(*keys).orderBy(*order, *ties)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
