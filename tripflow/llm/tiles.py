"""Compare the members of groups pairwise in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_within_groups(rows: DataFrame, group: str, item: str, find: Callable[[pa.Table], np.ndarray], size: int) -> DataFrame:
    """(a, b): links between members (``item``, a long) of the same ``group``.

    ``find`` gets a table of members and returns for each the place of one it
    is connected with, its own if none. A group of more than ``size`` members
    is cut into parts, and every pair of parts is compared apart, so each two
    members meet somewhere and no task holds more than two parts. Only a
    spanning forest of the links leaves a task, never all pairs.
    """
    full = rows.groupBy(group).count().where(F.col("count") > size).select(
        group, F.ceil(F.col("count") / size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(item, F.lit(0)), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda j: F.least(part, j) * F.col("parts") + F.greatest(part, j))
    tile = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("_tile")
    tiles = rows.join(full, group, "left").select(*rows.columns, tile)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _runs(batches, group, "_tile"):
            root = find(members)
            linked = np.flatnonzero(root != np.arange(len(root)))
            if len(linked):
                items = members.column(item).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(items[linked]), pa.array(items[root[linked]])], ["a", "b"])
    return tiles.repartition(group, "_tile").sortWithinPartitions(group, "_tile").mapInArrow(links, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of sorted batches in runs of equal keys, without runs of one row."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if rest is not None:
            rows = pa.concat_tables([rest, rows]).combine_chunks()
        if not rows.num_rows:
            continue
        new = np.zeros(rows.num_rows - 1, bool)
        for key in keys:
            values = rows.column(key).to_numpy()
            new |= values[1:] != values[:-1]
        edges = np.concatenate(([0], np.flatnonzero(new) + 1))
        for k in np.flatnonzero(np.diff(edges) > 1):
            yield rows.slice(edges[k], edges[k + 1] - edges[k])
        rest = rows.slice(edges[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest
