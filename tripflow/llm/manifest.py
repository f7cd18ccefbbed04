"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to them.

Rows are the leaves of one tree for each value of a column, and the roots of
those trees are the leaves of a last tree. Each tree is cut into blocks of a
fixed number of leaves, which are reduced side by side; their tops are the
leaves of the next tier, until each tree has one node left. On the way back,
every block is cogrouped with the nodes beside its way to the root, so one task
finishes the proofs of its rows with a bounded number of digests at hand.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import place_in_partition, stored

#: Levels of a tree that one task reduces: 4096 leaves.
LEVELS = 12
_NODE = "tree string, pos long, size long, digest string"
_OUTER = "tree string, pos long, path array<string>, subroot string, root string"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of some values: ``-`` for null, otherwise the number of UTF-8 bytes, ``:`` and the value as text."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in text]), 256)


def digest(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def block_levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of a block of a tree with ``size`` nodes, from ``nodes`` to the one on top, ``height`` levels up at most."""
    levels = [nodes]
    for _ in range(min(height, (size - 1).bit_length())):
        last = levels[-1]
        levels.append([digest(last[k:k + 2]) for k in range(0, len(last), 2)])
    return levels


def sibling_path(levels: list[list[str]], k: int) -> list[str]:
    """For each level the digest beside node ``k``'s way up, marked ``<`` if it comes first and ``>`` if not; empty if there is none."""
    path = []
    for nodes in levels[:-1]:
        path.append(f"<{nodes[k - 1]}" if k & 1 else f">{nodes[k + 1]}" if k + 1 < len(nodes) else "")
        k >>= 1
    return path


def fold(node: str, path: Sequence[str]) -> str:
    """The root that a leaf and the digests beside its way lead to."""
    for beside in path:
        node = digest((beside[1:], node) if beside[:1] == "<" else (node, beside[1:]))
    return node


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` (tree, ...) with ``pos``, the place in its tree by ``order``, and ``size``, the tree's number of leaves."""
    part, row = place_in_partition()
    keys = ["tree", *order]
    placed = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_part", part).withColumn("_row", row), "leaves")
    # one row for each partition and each tree at most
    runs = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return placed.join(runs, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _block(height: int) -> Column:
    return F.shiftright("pos", height).alias("block")


def reduced(nodes: DataFrame, height: int) -> DataFrame:
    """The next tier: the top of each block of ``nodes`` (tree, pos, size, digest)."""
    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        levels = block_levels(block.sort_values("pos")["digest"].tolist(), size, height)
        return pd.DataFrame([(key[0], key[1], -(-size >> height), levels[-1][0])], columns=["tree", "pos", "size", "digest"])
    return nodes.select("tree", "pos", "size", "digest").groupBy("tree", _block(height)).applyInPandas(top, _NODE)


def tiers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """``leaves`` and the tiers above them; in the last one each tree has one node."""
    found = [leaves]
    while len(found) == 1 or (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        found.append(stored(reduced(found[-1], height), "nodes"))
    return found


def below(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """What lies beside the way of each of ``nodes`` up to the root, given ``outer``, the same for the tops of their blocks."""
    def extend(key: tuple, block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        levels, rest = block_levels(block["digest"].tolist(), int(block["size"].iloc[0]), height), top.iloc[0]
        paths = [[*sibling_path(levels, k), *rest["path"]] for k in range(len(block))]
        return pd.DataFrame({"tree": key[0], "pos": block["pos"], "path": paths, "subroot": rest["subroot"], "root": rest["root"]})
    return (nodes.select("tree", "pos", "size", "digest").groupBy("tree", _block(height))
            .cogroup(outer.groupBy("tree", F.col("pos").alias("block"))).applyInPandas(extend, _OUTER))


def prove_rows(rows: DataFrame, columns: Sequence[str], tree: str, key: str, received: dict[str, Column] | None = None,
               height: int = LEVELS) -> DataFrame:
    """``key``, leaf, subroot, root, proof (with its digest), folded_root and verified for every one of ``rows``.

    A leaf is the digest of ``columns``. There is one tree for each value of
    ``tree``, with its leaves by ``key`` (null first). Its root is ``subroot``; the
    subroots, ordered by that value (null first), are the leaves of ``root``.
    ``received`` tells which values a copy of the rows has instead; folded_root
    is what the copy's row and the original proof lead to, and ``verified``
    whether that is the root. Rows with the same key are ordered by their
    leaves, so the manifest doesn't depend on how rows are stored. Nulls are
    values of their own; other columns are ignored. No rows give no rows.
    One task reduces ``height`` levels of a tree.
    """
    copy = {c: F.col(c) for c in columns} | (received or {})
    # the mark keeps a null apart from an empty value, and in front of it
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(key).alias("_key"), row_digest([F.col(c) for c in columns]).alias("digest"),
                         row_digest([copy[c] for c in columns]).alias("received"))
    trees = tiers(stored(numbered(leaves, ["_key", "digest"]), "leaves"), height)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = tiers(stored(numbered(subroots, ["name"]), "subroots"), height)
    outer = tops[-1].select("tree", "pos", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(tops[:-1]):
        outer = below(nodes, outer, height)
    outer = outer.join(tops[0].select("pos", "name", "digest"), "pos").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(trees[1:-1]):
        outer = below(nodes, outer, height)

    def finish(_: tuple, block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        leaf, rest = block["digest"].tolist(), top.iloc[0]
        levels = block_levels(leaf, int(block["size"].iloc[0]), height)
        paths = [[*sibling_path(levels, k), *rest["path"]] for k in range(len(block))]
        folded = [fold(node, path) for node, path in zip(block["received"], paths)]
        return pd.DataFrame({
            "_key": block["_key"], "leaf": leaf, "subroot": rest["subroot"], "root": rest["root"], "proof": paths,
            "proof_sha256": [digest([x[1:] for x in path]) for path in paths],
            "folded_root": folded, "verified": [x == rest["root"] for x in folded]})
    # as text, keys keep all their digits beside nulls
    blocks = trees[0].withColumn("_key", F.col("_key").cast("string")).groupBy("tree", _block(height))
    proved = blocks.cogroup(outer.groupBy("tree", F.col("pos").alias("block"))).applyInPandas(
        finish, "_key string, leaf string, subroot string, root string, proof array<string>, proof_sha256 string, folded_root string, verified boolean")
    return proved.select(F.col("_key").cast(rows.schema[key].dataType).alias(key), *proved.columns[1:])
