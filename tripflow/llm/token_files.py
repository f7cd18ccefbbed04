"""Write a corpus as token ids in ORC files, and read documents back by id.

Ids are stored as integer lists, which ORC keeps with run-length encoding. The
files are range-partitioned and sorted by document id, with row indexes and
Bloom filters on it, so a lookup skips most stripes by their metadata and a
full read runs one task for each stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import corpus_table, partition_starts, place_in_partition
from tripflow.llm.tokens import ship_tokenizer, shipped_ids, tokenizer_path
from tripflow.session import fresh_path

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}
END_ID = 1


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """doc_id, ids, n_tokens and start (ids of the partition's earlier documents)."""
    ids_of, end, start = shipped_ids(tokenizer), np.array([end_id], "<u4").tobytes(), 0
    for batch in batches:
        ids = [ids_of.text_ids(t.as_py()) + end for t in batch.column("text")]
        n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ends = np.cumsum(n)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()),
                                         pa.array(np.frombuffer(b"".join(ids), "<i4")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(n), pa.array(start + ends - n)],
                                         ["doc_id", "ids", "n_tokens", "start"])
        start += int(n.sum())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) into ORC files under ``path``, in ascending order of doc_id.

    ``end_id`` closes each document; a null or empty text is that id alone.
    Null ids come first, and rows with equal ids are ordered by a hash of their
    text. Other columns are ignored.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", "by_text", "tie"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("by_text"), F.monotonically_increasing_id().alias("tie"))
    encoded = (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
               .mapInArrow(lambda x: _encode(x, name, end_id), f"doc_id {kind}, ids array<int>, n_tokens long, start long"))
    encoded.withColumn("part", place_in_partition()[0]).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ids, n_tokens, and start: the number of ids of all documents before it."""
    files = spark.read.orc(path)
    return (files.join(F.broadcast(partition_starts(files, "part", F.col("n_tokens"))), "part")
            .select("doc_id", "ids", "n_tokens", (F.col("part_start") + F.col("start")).alias("start")))


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """doc_id and ids of some documents; stripes that can't hold them are skipped."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def ids_checksum(ids: Column) -> Column:
    """Number (n) and unsigned CRC-32 (crc) of each list of ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("struct<n: long, crc: long>")
    def checksum(ids: pa.Array) -> pa.Array:
        at = ids.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
        crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        return pa.StructArray.from_arrays([pa.array(np.diff(at).astype(np.int64)), pa.array(crcs, pa.int64())], ["n", "crc"])
    return checksum(ids)


def token_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = fresh_path(spark, "token-files")
    write_token_files(corpus_table(spark, tables, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    read = read_token_files(spark, path).withColumn("sum", ids_checksum("ids"))
    return read.select("doc_id", "start", F.col("sum.n").alias("n_tokens"), F.col("sum.crc").alias("ids_crc32"))
