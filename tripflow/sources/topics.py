"""Topics: keyed, partitioned message logs with the Kafka envelope columns.

Two transports share one envelope (key, value, topic, partition, offset,
timestamp, timestampType):

* ``FileTopic``: a folder of Parquet files on shared storage. Publishing
  appends files; Spark's file stream source reads it from the earliest
  file on, and a checkpoint records which files a query has consumed.
* ``KafkaTopic``: a broker, through Spark's Kafka source and sink. It needs
  the Kafka connector on the classpath and a reachable broker.

Publishing assigns each message a partition from its key (equal keys land
in one partition) and an offset from its place in the frame, after all that
the topic already holds. Offsets increase within a partition but have gaps, so
they need no shuffle and a hot key doesn't hold up the write.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import ENVELOPE
from tripflow.sources import fs
from tripflow.session import configure, fresh_path


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files under ``folder``; ``file_glob`` narrows which files."""

    folder: str
    file_glob: str | None = None


@dataclass(frozen=True)
class KafkaTopic:
    """A broker topic; ``options`` are passed to Spark's Kafka source or sink."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)


def stored_topic(root: str, table: str = "ride_messages") -> FileTopic:
    """The stored message table ``<root>/<table>.parquet`` as a topic source."""
    return FileTopic(root, f"{table}.parquet")


def _resolve(spark: SparkSession, transport: FileTopic) -> FileTopic:
    """A stored topic named by file glob may also be a folder of files; read the folder then."""
    if transport.file_glob and "*" not in transport.file_glob:
        folder = f"{transport.folder.rstrip('/')}/{transport.file_glob}"
        if fs.is_dir(spark, folder):
            return FileTopic(folder)
    return transport


def read_topic(spark: SparkSession, transport: FileTopic | KafkaTopic, topic: str | None = None) -> DataFrame:
    """All messages of a topic as a batch frame, earliest first."""
    configure(spark)
    if isinstance(transport, KafkaTopic):
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", transport.bootstrap_servers)
                .option("subscribe", topic).option("startingOffsets", "earliest")
                .options(**transport.options).load())
    transport = _resolve(spark, transport)
    reader = spark.read.schema(ENVELOPE)
    if transport.file_glob:
        reader = reader.option("pathGlobFilter", transport.file_glob)
    df = reader.parquet(transport.folder)
    return df.where(F.col("topic") == topic) if topic else df


def read_topic_stream(spark: SparkSession, transport: FileTopic | KafkaTopic, topic: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over a topic, starting from the earliest message."""
    configure(spark)
    if isinstance(transport, KafkaTopic):
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", transport.bootstrap_servers)
                .option("subscribe", topic).option("startingOffsets", "earliest")
                .options(**transport.options).load())
    transport = _resolve(spark, transport)
    reader = spark.readStream.schema(ENVELOPE)
    if transport.file_glob:
        reader = reader.option("pathGlobFilter", transport.file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(transport.folder)
    return df.where(F.col("topic") == topic) if topic else df


def _as_bytes(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


OFFSETS_DIR = "_offsets"


def _offsets_path(transport: FileTopic) -> str:
    return f"{transport.folder.rstrip('/')}/{OFFSETS_DIR}"


def _next_offset(spark: SparkSession, transport: FileTopic, topic: str) -> int:
    """The topic's next free offset: from its high-water file, else one scan of the topic.

    Names starting with '_' are invisible to Spark's file listing, so the
    high-water files never appear as messages.
    """
    marks = _offsets_path(transport)
    files = sorted(f for f in fs.list_names(spark, marks) if f.startswith(f"{topic}-") and f.endswith(".json"))
    if files:
        return json.loads(fs.read_text(spark, f"{marks}/{files[-1]}"))["next_offset"]
    if not any(n.endswith(".parquet") for n in fs.list_names(spark, transport.folder)):
        return 0
    last = read_topic(spark, transport, topic).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish(spark: SparkSession, messages: DataFrame, topic: str, transport: FileTopic | KafkaTopic,
            partitions: int = 4) -> dict[str, float]:
    """Publish (key, value) messages to ``topic``; a re-run appends. One publisher per topic at a time.

    Returns the number of messages and the rate in messages per second,
    measured from start until the data is durably written (flushed).
    """
    configure(spark)
    started = time.perf_counter()
    rows = _as_bytes(messages)
    if isinstance(transport, KafkaTopic):
        (rows.withColumn("topic", F.lit(topic)).write.format("kafka")
         .option("kafka.bootstrap.servers", transport.bootstrap_servers).options(**transport.options).save())
        n = rows.count()
    else:
        first = _next_offset(spark, transport, topic)
        batch_dir = fresh_path(spark, "publish-batch")
        rows.select("key", "value", F.lit(topic).alias("topic"),
                    F.pmod(F.hash("key"), F.lit(partitions)).cast("int").alias("partition"),
                    (F.lit(first) + F.monotonically_increasing_id()).alias("offset"),
                    F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")).write.parquet(batch_dir)
        n, last = spark.read.schema(ENVELOPE).parquet(batch_dir).agg(F.count(F.lit(1)), F.max("offset")).first()
        stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        fs.move_files(spark, batch_dir, transport.folder, stamp)
        fs.write_text(spark, f"{_offsets_path(transport)}/{topic}-{stamp}.json",
                      json.dumps({"next_offset": first if last is None else last + 1}))
    elapsed = time.perf_counter() - started
    return {"messages": float(n), "seconds": elapsed, "messages_per_second": n / elapsed if elapsed else 0.0}
