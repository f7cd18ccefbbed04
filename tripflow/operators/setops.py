"""Stacking tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack same-shaped frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_common_columns(frames: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Keep the columns every frame shares (first frame's order), tag, stack.

    ``frames`` maps a tag value to its frame; the tag goes in ``tag_col``.
    """
    items = list(frames.items())
    first = items[0][1].columns
    common = [c for c in first if all(c in f.columns for _, f in items[1:])]
    tagged = [f.select(*common, F.lit(tag).alias(tag_col)) for tag, f in items]
    return union_all(*tagged)
