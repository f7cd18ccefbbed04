"""Convert legacy ARC web archives to WARC.

An ARC file starts with a version block that names the fields of its header
lines; every record is one such line and as many bytes as the line declares.
The converter writes the equivalent WARC records: identifiers, timestamps,
types and digests are derived from the ARC record alone, so converting again
gives the same archive. A payload that occurs several times is stored once;
its other records become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header fields by ARC version.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
#: Payloads from this size on are stored once.
MIN_REVISIT = 1000
_BATCH_BYTES = 8 << 20
_RECORD = {"record_id": "string", "type": "string", "url": "string", "date": "string", "ip": "string", "mime": "string",
           "header": "binary", "payload": "binary", "payload_bytes": "long", "payload_digest": "string"}
_ARROW = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}


def opened(content: bytes) -> io.BufferedIOBase:
    """A file's content as a stream, unpacked if it is gzip."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header (with the blank line) and body; other blocks have no header."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    cut = min(ends, default=len(block))
    return block[:cut], block[cut:]


def read_block(file: io.BufferedIOBase, length: str | bytes, name: str) -> bytes:
    """A record's block; fails if the file ends before the declared length."""
    block = file.read(int(length))
    if len(block) < int(length):
        raise ValueError(f"{name}: a record declares {int(length)} bytes, but only {len(block)} are left")
    return block


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, described as WARC needs them."""
    file, fields, number = opened(content), ARC_FIELDS[b"1"], 0
    while line := file.readline():
        if not line.strip():
            continue
        values = line.rstrip(b"\r\n").split(b" ")
        if number == 0 and line.startswith(b"filedesc:"):
            block = read_block(file, values[-1], name)
            fields = ARC_FIELDS.get(block[:1], fields)
            kind, header, payload = "warcinfo", b"", block
        else:
            # only the URL may hold blanks, so the other fields count from the end
            values = [b" ".join(values[:len(values) - len(fields) + 1]), *values[len(values) - len(fields) + 1:]]
            block = read_block(file, values[-1], name)
            header, payload = split_http(block)
            kind = "response" if header else "resource"
        if len(values) != len(fields) and kind != "warcinfo":
            raise ValueError(f"{name}: record {number} has a malformed header line {line[:200]!r}")
        row = dict(zip(fields if kind != "warcinfo" else ARC_FIELDS[b"1"], (v.decode("utf-8", "replace") for v in values)))
        d = row["date"].ljust(14, "0")
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}", "type": kind, "url": row["url"],
               "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", "ip": row["ip"], "mime": row["mime"],
               "header": header, "payload": payload, "payload_bytes": len(payload),
               "payload_digest": hashlib.sha1(payload).hexdigest()}
        number += 1


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file: record_id, type, refers_to, header, payload_bytes, payload_digest and payload."""
    file = opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: {line[:100]!r} is no WARC record")
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8").partition(":")
            fields[key.lower()] = value.strip()
        header, payload = split_http(read_block(file, fields["content-length"], name))
        revisit = fields["warc-type"] == "revisit"
        yield {"record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"],
               "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None, "header": header, "payload": payload,
               "payload_bytes": int(fields["warc-payload-length"]) if revisit else len(payload),
               "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()}


def _records(files: DataFrame, read, columns: dict[str, str]) -> DataFrame:
    """Apply a reader to (path, content) rows; records leave a task in batches of bounded size."""
    schema = pa.schema([(k, _ARROW[v]) for k, v in columns.items()])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for record in read(path.as_py(), content.as_py()):
                    rows.append({k: record[k] for k in columns})
                    size += len(record["payload"]) * ("payload" in columns) + 1000
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)
    return files.select("path", "content").mapInArrow(parse, ", ".join(f"{k} {v}" for k, v in columns.items()))


def read_arc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of ARC files given as (path, content), as Spark's ``binaryFile`` source returns them.

    Without ``payloads`` only their sizes and digests leave the workers.
    """
    return _records(files, arc_records, {k: v for k, v in _RECORD.items() if payloads or k != "payload"})


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the WARC files in a folder, with or without their payloads."""
    columns = {k: _RECORD.get(k, "string") for k in
               ("record_id", "type", "refers_to", "header", "payload", "payload_bytes", "payload_digest")
               if payloads or k != "payload"}
    return _records(spark.read.format("binaryFile").load(path), warc_records, columns)


def warc_bytes() -> Column:
    """A record's WARC form, but for the last line break."""
    revisit = F.col("original").isNotNull()
    block = F.concat(F.col("header"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    http = F.octet_length("header") > 0
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        F.when(F.col("type") == "warcinfo", "").otherwise(line("WARC-Target-URI", F.col("url"))),
        F.when(F.col("ip").isin("0.0.0.0", "-", ""), "").otherwise(line("WARC-IP-Address", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<"), "original.record_id", F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("original.url")),
            line("WARC-Refers-To-Date", F.col("original.date")),
            line("WARC-Payload-Length", F.col("payload_bytes").cast("string")))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    return F.concat(F.encode(head, "UTF-8"), block, F.lit(b"\r\n"))


def convert_archives(files: DataFrame, path: str, prefer: Column, min_revisit: int = MIN_REVISIT) -> None:
    """Write the records of ARC ``files`` (path, content) as gzipped WARC files under ``path``.

    Of the HTTP responses with equal payloads of at least ``min_revisit``
    bytes, the one with the largest ``prefer`` (an expression over
    :func:`read_arc`'s columns; ties: the largest record id) keeps its payload
    and the others refer to it. Payloads only meet by digest in a join that
    Spark can split, so one page may make up most of the archive.
    """
    records = read_arc(files)
    large = (F.col("type") == "response") & (F.col("payload_bytes") >= min_revisit)
    described = read_arc(files, payloads=False)
    original = F.max(F.struct(prefer.alias("rank"), "record_id", "url", "date")).alias("original")
    repeated = (described.where(large).groupBy("payload_digest").agg(original, F.count("*").alias("n"))
                .where("n > 1").select(F.col("payload_digest").alias("digest"), "original"))
    joined = records.join(repeated, large & (F.col("payload_digest") == F.col("digest")), "left")
    marked = joined.withColumn("original", F.when(F.col("original.record_id") != F.col("record_id"), F.col("original")))
    marked.select(warc_bytes().cast("string")).write.options(lineSep="\r\n", compression="gzip").text(path)
