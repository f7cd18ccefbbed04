"""Deal documents into shards with a consistent-hash ring whose shards have bounded loads.

Every shard owns many virtual nodes on a ring. A document lies on the ring by
the hash of its id and belongs to the next virtual node. A shard takes
documents up to its quota; those beyond it continue clockwise to the next
shard with room. With quotas that add up to the number of documents the
shards differ by one document at most; with some slack fewer documents move
when a shard is added.

Everything runs as DataFrame operations. The ring order is a range sort, so a
document's place on the ring, its shard and its slot follow from arithmetic on
row numbers; only the number of documents between two virtual nodes reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import corpus_table, partition_starts, place_in_partition, small_frame, stored

#: The ring is cut into two to the power of this many cells, or as many as there are virtual nodes; those stand at cell borders.
CELL_BITS = 16
VIRTUAL_NODES = 128


def ring_arcs(spark: SparkSession, shards: int, virtual_nodes: int, bits: int) -> list[tuple[int, int, int]]:
    """(first cell, last cell, shard) of the ring's arcs, clockwise.

    An arc's cells belong to the virtual node at its end; what lies behind the
    last virtual node belongs to the first. Where two nodes meet in one cell
    the lower shard has it; a shard that would be left without any gets the
    next free cell, so each one owns an arc.
    """
    nodes = spark.range(shards * virtual_nodes).select(
        F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"), (F.col("id") % virtual_nodes).alias("node"))
    nodes = nodes.withColumn("cell", F.shiftrightunsigned(F.xxhash64("shard", "node"), 64 - bits).cast("int"))
    owner = {r.cell: r.shard for r in nodes.groupBy("cell").agg(F.min("shard").alias("shard")).collect()}
    for shard in sorted(set(range(shards)) - set(owner.values())):
        cell = shard * (1 << bits) // shards
        while cell in owner:
            cell = (cell + 1) % (1 << bits)
        owner[cell] = shard
    arcs, first = [], 0
    for cell in sorted(owner):
        arcs.append((first, cell, owner[cell]))
        first = cell + 1
    if first < 1 << bits:
        arcs.append((first, (1 << bits) - 1, arcs[0][2]))
    return arcs


def quotas(rows: int, shards: int, slack: float) -> list[int]:
    """The most documents each shard takes: equal shares, one apart at most, raised by ``slack``."""
    share, rest = divmod(rows, shards)
    return [int((share + (s < rest)) * (1 + slack)) + (slack > 0) for s in range(shards)]


def deal_arcs(counts: list[int], owners: list[int], room: list[int]) -> list[list[tuple[int, int]]]:
    """For each arc the (shard, number of documents) it is dealt to, in ring order.

    First every arc offers its documents to its own shard, then what is left
    goes one arc further clockwise, until all have a place.
    """
    room, dealt = list(room), [[] for _ in counts]
    left = {k: n for k, n in enumerate(counts) if n}
    hop = 0
    while left:
        for k in list(left):
            shard = owners[(k + hop) % len(owners)]
            take = min(left[k], room[shard])
            if take:
                dealt[k].append((shard, take))
                room[shard] -= take
                left[k] -= take
                if not left[k]:
                    del left[k]
        hop += 1
    return dealt


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0,
                    virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards``: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 length plus one; ``slot`` numbers a shard's
    documents from 0 without gaps. A null text counts as empty. Null and
    repeated ids share one place on the ring and are dealt like any others, so
    even a single id with most of the rows is spread over shards and tasks.
    Other columns are ignored; no rows give no rows.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    spark = docs.sparkSession
    bits = max(CELL_BITS, (shards * virtual_nodes).bit_length())
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("doc_id").alias("place"), F.monotonically_increasing_id().alias("tie"))
    rows = rows.withColumn("cell", F.shiftrightunsigned("place", 64 - bits).cast("int"))
    # equal ids follow each other by text; the running number only lets identical rows lie in several partitions
    order = ["cell", "place", "doc_id", "text_crc32", "size", "tie"]
    part, row = place_in_partition()
    ring = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("doc_id", "size", "text_crc32", "cell", part.alias("part"), row.alias("row")), "ring")

    arcs = ring_arcs(spark, shards, virtual_nodes, bits)
    cells = small_frame(spark, [{"arc": k, "a": a, "b": b} for k, (a, b, _) in enumerate(arcs)],
                        "arc int, a int, b int").select("arc", F.explode(F.sequence("a", "b")).alias("cell"))
    counted = ring.groupBy("cell").count().join(F.broadcast(cells), "cell").groupBy("arc").agg(F.sum("count").alias("n"))
    sizes = {r.arc: r.n for r in counted.collect()}
    counts = [sizes.get(k, 0) for k in range(len(arcs))]
    dealt = deal_arcs(counts, [s for _, _, s in arcs], quotas(sum(counts), shards, slack))

    pieces, start, filled = [], 0, [0] * shards
    for (a, b, _), parts in zip(arcs, dealt):
        runs = []
        for shard, n in parts:
            runs.append({"start": start, "shard": shard, "slot": filled[shard]})
            start += n
            filled[shard] += n
        pieces.append({"a": a, "b": b, "runs": runs})
    # one row for each cell: small enough to broadcast whatever the input
    plan = small_frame(spark, pieces, "a int, b int, runs array<struct<start: long, shard: int, slot: long>>")
    plan = plan.select(F.explode(F.sequence("a", "b")).alias("cell"), "runs")
    number = F.col("part_start") + F.col("row")
    run = F.element_at(F.filter("runs", lambda r: r["start"] <= F.col("number")), -1)
    return (ring.join(F.broadcast(partition_starts(ring, "part", F.lit(1))), "part")
            .withColumn("number", number).join(F.broadcast(plan), "cell")
            .withColumn("run", run)
            .select("doc_id", "size", "text_crc32", F.col("run.shard").alias("shard"),
                    (F.col("run.slot") + F.col("number") - F.col("run.start")).alias("slot")))


def document_shards_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    dealt = shard_documents(corpus_table(spark, tables, "documents"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
