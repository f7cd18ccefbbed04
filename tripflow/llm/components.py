"""Connected components of a large graph, as a few rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import discard, stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: link all larger neighbours of
    a node to the smallest one, then link its smaller neighbours to it. The
    number of rounds grows with the logarithm of a component's size. A node
    with very many edges is aggregated before the shuffle and joined back,
    which Spark can split; no component is ever gathered in one task. Loops
    (a = b) and repeated edges are harmless; edges with a null end are ignored.
    """
    e = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    e = stored(e.where(edges["a"].isNotNull() & edges["b"].isNotNull() & (F.col("u") != F.col("v"))).distinct(), "edges")
    before = None
    while True:
        both = e.union(e.select("v", "u"))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        last, e = e, stored(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(small.select("u", "m")).distinct(), "edges")
        discard(last)
        now = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
