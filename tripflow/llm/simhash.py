"""Find near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for the majority of that bit over the hashes of
a text's word shingles, so similar texts get similar fingerprints. Documents
whose fingerprints differ in a few bits are linked, and everything that links
reach is one group.

The comparison is exact. Two fingerprints within the radius must agree on
some blocks of their bits, so only fingerprints that share such blocks meet.
Within a block they are sorted by population count and compared in tiles with
exclusive-or and bit counts; tile pairs whose population counts differ by more
than the radius are skipped, since so must their fingerprints. Equal
fingerprints are compared once, and a tile returns a spanning forest of the
links it found, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.frames import corpus_table, stored
from tripflow.llm.tiles import link_within_groups

SEED = 42
#: Rows and columns of one comparison in memory.
TILE = 256
#: A block with more fingerprints than this is split over several tasks.
SPLIT = 8192


def simhash(text: str | None, shingle: int, seed: int = SEED) -> int:
    """The unsigned 64-bit fingerprint of a text's word shingles (no words: 0).

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words than a shingle is one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - shingle + 1)
    last = ends[min(shingle, len(found)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))
    return prints(text)


def _roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the place of the first one that links reach; ``prints`` is sorted by population count."""
    n, weight = len(prints), np.bitwise_count(prints).astype(np.int64)
    root = np.arange(n)
    for a in range(0, n, TILE):
        for b in range(a, n, TILE):
            if weight[b] - weight[min(a + TILE, n) - 1] > radius:
                break
            x, y = np.nonzero(np.bitwise_count(prints[a:a + TILE, None] ^ prints[None, b:b + TILE]) <= radius)
            x, y = x + a, y + b
            while len(x):
                rx, ry = root[x], root[y]
                apart = rx != ry
                x, y, rx, ry = x[apart], y[apart], rx[apart], ry[apart]
                np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
                while (root[root] != root).any():
                    root = root[root]
    return root


def near_fingerprints(prints: DataFrame, radius: int, shared: int = 2) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints of ``prints`` within ``radius`` bits of each other.

    The bits are cut into ``radius + shared`` blocks. Two fingerprints within
    the radius agree on at least ``shared`` of them, so each meets the others
    once for every choice of ``shared`` blocks. More shared blocks mean more
    copies of each row but far fewer comparisons on very large inputs.
    """
    cuts = np.linspace(0, 64, radius + shared + 1).astype(int)
    masks = [sum((1 << int(b)) - (1 << int(a)) for a, b in zip(cuts[list(c)], cuts[[k + 1 for k in c]]))
             for c in combinations(range(radius + shared), shared)]
    signed = [int(np.array(m, np.uint64).view(np.int64)) for m in masks]
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)]
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("block"))

    def connected(members: pa.Table) -> np.ndarray:
        found = members.column("fingerprint").to_numpy().view(np.uint64)
        order = np.argsort(np.bitwise_count(found), kind="stable")
        root = np.empty_like(order)
        root[order] = order[_roots(found[order], radius)]
        return root
    return link_within_groups(rows, "block", "fingerprint", connected, SPLIT)


def group_by_fingerprint(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, group, component_id) for each distinct fingerprint of ``prints`` (doc_id, fingerprint).

    ``group`` is the smallest fingerprint that links reach and ``component_id``
    the smallest document id there, null if none of the documents has an id.
    """
    groups = connected_components(near_fingerprints(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = stored(first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"), "groups")
    least = named.where("component is not null").groupBy("component").agg(F.min("first").alias("least"))
    return named.join(least, "component", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"),
        F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id"))


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id for every row of ``docs`` (doc_id, text).

    Null, empty and blank texts share the fingerprint 0 and link like any
    others. Repeated ids and rows keep their rows. Other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    return prints.join(group_by_fingerprint(prints, radius), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (four-word shingles, four bits)."""
    found = near_duplicates(corpus_table(spark, tables, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
