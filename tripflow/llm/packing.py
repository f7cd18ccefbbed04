"""Pack documents into fixed-length training sequences, similar documents side by side.

Each text becomes a vector of hashed byte four-grams, projected to a few
dimensions. Its place on a Hilbert curve through that space is one number that
keeps neighbours together, so a range sort by it orders the corpus by
similarity without comparing documents. The token ids are then laid end to end
along the curve and cut at every sequence length, so only the very last
sequence has padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import corpus_table, partition_starts, place_in_partition, stored
from tripflow.llm.tokens import ship_tokenizer, shipped_ids, tokenizer_path

DIMENSIONS = 4
#: Bits of each coordinate; with four dimensions a key fits a signed 64-bit integer.
BITS = 15
FEATURES = 1024
END_ID = 1


def _projection() -> np.ndarray:
    """Random signs, the same on every worker."""
    return np.random.default_rng(0).choice([-1.0, 1.0], (FEATURES, DIMENSIONS))


def text_point(text: str | None, signs: np.ndarray) -> np.ndarray:
    """A text's coordinates, 0 to 2**BITS - 1; texts under four bytes lie in the middle."""
    b = (text or "").encode("utf-8", "surrogatepass")
    middle = 1 << (BITS - 1)
    if len(b) < 4:
        return np.full(DIMENSIONS, middle, np.int64)
    grams = np.ndarray(len(b) - 3, "<u4", b, strides=(1,)) * np.uint32(2654435761)
    grams >>= np.uint32(22)
    counts = np.bincount(grams, minlength=FEATURES)
    at = counts @ signs / np.linalg.norm(counts)
    # projections of unit vectors spread around 0 by about 1
    return np.clip(middle + at * middle / 4, 0, 2 * middle - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of integer ``points`` (rows) on the Hilbert curve, as integers.

    From the highest bit down, each orthant's rotation and reflection is undone
    on the lower bits; the Gray code of what remains is the place.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for k in range(bits - 1, 0, -1):
        low = (1 << k) - 1
        for i in range(n):
            high = (x[i] >> k & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> k & 1, (1 << k) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> k & 1
    return key


def curve_key(text: Column) -> Column:
    """Each text's place on the curve."""
    @F.arrow_udf("long")
    def keys(texts: pa.Array) -> pa.Array:
        signs = _projection()
        points = [text_point(t.as_py(), signs) for t in texts]
        return pa.array(hilbert_keys(np.array(points, np.int64).reshape(-1, DIMENSIONS)))
    return keys(text)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """doc_id, n_tokens, ids and start (ids of the partition's earlier documents)."""
    ids_of, end, start = shipped_ids(tokenizer), np.array([end_id], "<u4").tobytes(), 0
    for batch in batches:
        ids = [ids_of.text_ids(t.as_py()) + end for t in batch.column("text")]
        n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = start + np.cumsum(n) - n
        start += int(n.sum())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(starts), pa.array(ids, pa.binary())],
                                         ["doc_id", "n_tokens", "start", "ids"])


def pack_documents(docs: DataFrame, tokenizer: str, length: int, end_id: int = END_ID) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) in sequences of ``length`` tokens.

    Returns doc_id, doc_tokens (with the end id), start (the piece's place in
    its document), length, sequence_id and offset (its place in the sequence),
    and ids (little-endian unsigned 32-bit integers). Every id of every
    document lies in exactly one piece. ``tokenizer`` is the path of a
    tokenizer file. Null and empty texts are their end id alone; repeated rows
    are packed each time; other columns are ignored.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer)
    # equal texts share a key: the running number lets a large group of copies lie in several partitions
    order = ["key", "doc_id", "tie"]
    rows = docs.select("doc_id", "text", curve_key(F.col("text")).alias("key"), F.monotonically_increasing_id().alias("tie"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    part, row = place_in_partition()
    encoded = (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
               .mapInArrow(lambda x: _encode(x, name, end_id), f"doc_id {kind}, n_tokens long, start long, ids binary")
               .withColumn("part", part))
    encoded = stored(encoded, "encoded")
    first = F.col("part_start") + F.col("start")
    last = first + F.col("n_tokens") - 1
    placed = encoded.join(F.broadcast(partition_starts(encoded, "part", F.col("n_tokens"))), "part").select(
        "doc_id", "n_tokens", "ids", first.alias("first"),
        F.explode(F.sequence(F.floor(first / length), F.floor(last / length))).alias("sequence_id"))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("first"))
    end = F.least(F.col("n_tokens"), (F.col("sequence_id") + 1) * length - F.col("first"))
    return placed.select(
        "doc_id", F.col("n_tokens").alias("doc_tokens"), start.alias("start"), (end - start).alias("length"),
        "sequence_id", (F.col("first") + start - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")).alias("ids"))


def packed_sequences_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as byte-pair ids in sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(corpus_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"), 2048)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
