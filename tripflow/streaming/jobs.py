"""Streaming jobs over ride message topics.

Each job reads a topic from its earliest message, decodes it with the same
expressions as the batch decoders, and keeps its result in a sink that
survives restarts: a checkpoint per query records the consumed input and
the aggregation state, and the result tables ignore replayed batches.
The ``*_job`` functions run a query until the input is drained and return
the result table; the builder functions return the streaming frames for
long-running use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.codecs import decode_delimited, encode_delimited
from tripflow.plans.messages import decode_green_json, decode_short_json
from tripflow.session import configure, fresh_path
from tripflow.sources.topics import FileTopic, KafkaTopic, publish, read_topic, read_topic_stream, stored_topic
from tripflow.streaming.runner import new_checkpoint, run_until_drained, start
from tripflow.streaming.sinks import AppendLog, VersionedTable, append_sink, drain, newest_rows, replace_sink

# Versions a long-running job keeps of each result table (the newest, and the one before it).
KEEP_VERSIONS = 2


def decoded_rides(messages: DataFrame) -> DataFrame:
    """Delimited ride messages (batch or stream) decoded into typed rides."""
    return messages.where(F.col("value").isNotNull()).select("partition", "offset", *decode_delimited("value"))


def ride_stream(spark: SparkSession, transport: FileTopic | KafkaTopic, topic: str = "trips_text",
                max_files_per_trigger: int | None = None) -> DataFrame:
    return decoded_rides(read_topic_stream(spark, transport, topic, max_files_per_trigger))


# ---------------------------------------------------------------- running counts

def vendor_counts(rides: DataFrame) -> DataFrame:
    """Running number of rides per vendor (null vendor its own group)."""
    return rides.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("rides"))


def run_vendor_counts(spark: SparkSession, transport: FileTopic | KafkaTopic, table: VersionedTable,
                      checkpoint: str, topic: str = "trips_text", max_files_per_trigger: int | None = None):
    """Complete-mode vendor counts: after each micro-batch the table holds all counts so far."""
    rides = ride_stream(spark, transport, topic, max_files_per_trigger)
    return run_until_drained(vendor_counts(rides), "complete", checkpoint, replace_sink(table))


def stream_vendor_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Running ride counts per vendor from the delimited ride topic."""
    table = VersionedTable(spark, fresh_path(spark, "vendor-counts"), keep=KEEP_VERSIONS)
    run_vendor_counts(spark, stored_topic(root), table, new_checkpoint(spark, "vendor-counts"))
    return table.read()


# ---------------------------------------------------------------- windows

def windowed_counts(rows: DataFrame, time_col: str, key: str, length: str, slide: str | None = None,
                    watermark: str | None = None) -> DataFrame:
    """Rows per (event-time window, key); windows align to 1970-01-01 UTC, null times land nowhere."""
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    win = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    counted = rows.where(F.col(time_col).isNotNull()).groupBy(win.alias("w"), key).agg(
        F.count(F.lit(1)).alias("rides"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "rides")


WINDOW_KEYS = ["window_start", "window_end"]


def sliding_vendor_counts(rides: DataFrame, length: str = "10 minutes", slide: str = "5 minutes",
                          time_col: str = "tpep_pickup_datetime", watermark: str | None = None) -> DataFrame:
    return windowed_counts(rides, time_col, "vendor_id", length, slide, watermark)


def stream_sliding_vendor_counts_job(spark: SparkSession, root: str, length: str = "10 minutes",
                                     slide: str = "5 minutes") -> DataFrame:
    """Rides per vendor in sliding pickup-time windows; no watermark, so nothing is dropped as late."""
    table = AppendLog(spark, fresh_path(spark, "sliding-counts"))
    counts = sliding_vendor_counts(ride_stream(spark, stored_topic(root)), length, slide)
    run_until_drained(counts, "update", new_checkpoint(spark, "sliding"), append_sink(table))
    return newest_rows(table.read(), [*WINDOW_KEYS, "vendor_id"])


def count_messages(counts: DataFrame, with_window: bool = True) -> DataFrame:
    """Encode counts as messages: key vendor id, value 'count[, window_start, window_end]'."""
    fields = ["rides", "window_start", "window_end"] if with_window else ["rides"]
    return encode_delimited(counts, fields, "vendor_id")


def write_stream_to_topic(df: DataFrame, topic: str, transport: FileTopic | KafkaTopic, output_mode: str,
                          checkpoint: str, available_now: bool = True):
    """Write a stream of (key, value) rows to a topic in append, update or complete mode.

    Kafka takes the stream directly. A file topic is append-only, so each
    micro-batch is published through ``foreachBatch``; a batch id seen
    before (a replay after a restart) is recorded in a log and not
    published twice.
    """
    if isinstance(transport, KafkaTopic):
        writer = (df.select(F.col("key").cast("binary"), F.col("value").cast("binary")).writeStream
                  .format("kafka").outputMode(output_mode).option("checkpointLocation", checkpoint)
                  .option("kafka.bootstrap.servers", transport.bootstrap_servers).option("topic", topic)
                  .options(**transport.options))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    published = AppendLog(df.sparkSession, f"{checkpoint.rstrip('/')}-published")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if published.committed(batch_id):
            drain(batch)
            return
        report = publish(batch.sparkSession, batch.select("key", "value"), topic, transport)
        published.append(batch_id, batch.sparkSession.createDataFrame(
            [(batch_id, int(report["messages"]))], "batch_id long, messages long"))

    return start(df, output_mode, checkpoint, sink, available_now=available_now)


def ride_stream_vendor_counts(spark: SparkSession, source: FileTopic | KafkaTopic, out: FileTopic,
                              out_topic: str, table: AppendLog, checkpoint: str,
                              max_files_per_trigger: int | None = None):
    """Topic in, decode, sliding vendor counts, encode, topic out (changed counts per batch)."""
    counts = sliding_vendor_counts(ride_stream(spark, source, "trips_text", max_files_per_trigger))
    keep = append_sink(table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            drain(batch)
            return
        batch = batch.persist()
        try:
            publish(batch.sparkSession, count_messages(batch), out_topic, out)
            keep(batch, batch_id)
        finally:
            batch.unpersist()

    return run_until_drained(counts, "update", checkpoint, sink)


def ride_stream_vendor_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Topic in, decode, sliding vendor counts, topic out; returns the final counts."""
    table = AppendLog(spark, fresh_path(spark, "ride-counts"))
    out = FileTopic(fresh_path(spark, "topic-vendor-counts"))
    ride_stream_vendor_counts(spark, stored_topic(root), out, "vendor_counts", table,
                              new_checkpoint(spark, "ride-counts"))
    return newest_rows(table.read(), [*WINDOW_KEYS, "vendor_id"])


def short_ride_stream(spark: SparkSession, transport: FileTopic | KafkaTopic, topic: str = "trips_short",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded short JSON rides, with the message timestamp."""
    messages = read_topic_stream(spark, transport, topic, max_files_per_trigger)
    return decode_short_json(messages, keep=("partition", "offset", "timestamp"))


def run_keyed_vendor_counter(spark: SparkSession, transport: FileTopic | KafkaTopic, table: AppendLog,
                             checkpoint: str, max_files_per_trigger: int | None = None):
    """Counter per vendorId; each batch emits only changed counters.

    Started again with the same table and checkpoint, it counts on from where it stopped.
    """
    rides = short_ride_stream(spark, transport, max_files_per_trigger=max_files_per_trigger)
    counts = rides.groupBy("vendorId").agg(F.count(F.lit(1)).alias("rides"))
    return run_until_drained(counts, "update", checkpoint, append_sink(table))


def stream_keyed_vendor_counter_job(spark: SparkSession, root: str) -> DataFrame:
    """Ride counter per vendorId over the short JSON topic."""
    table = AppendLog(spark, fresh_path(spark, "keyed-counter"))
    run_keyed_vendor_counter(spark, stored_topic(root), table, new_checkpoint(spark, "keyed-counter"))
    return newest_rows(table.read(), ["vendorId"])


def run_tumbling_expiring_counts(spark: SparkSession, transport: FileTopic | KafkaTopic, table: AppendLog,
                                 checkpoint: str, length: str = "1 minute", expires: str = "1 hour",
                                 max_files_per_trigger: int | None = None):
    """Rides per vendorId in windows of message time whose state expires; can be restarted."""
    rides = short_ride_stream(spark, transport, max_files_per_trigger=max_files_per_trigger)
    counts = windowed_counts(rides, "timestamp", "vendorId", length, watermark=expires)
    return run_until_drained(counts, "update", checkpoint, append_sink(table))


def stream_tumbling_expiring_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rides per vendorId in one-minute windows of message time; window state expires after an hour."""
    table = AppendLog(spark, fresh_path(spark, "tumbling"))
    run_tumbling_expiring_counts(spark, stored_topic(root), table, new_checkpoint(spark, "tumbling"))
    return newest_rows(table.read(), [*WINDOW_KEYS, "vendorId"])


def stream_popular_destinations_job(spark: SparkSession, root: str, length: str = "5 minutes") -> DataFrame:
    """Green rides per dropoff zone in processing-time windows, largest first (complete mode)."""
    table = VersionedTable(spark, fresh_path(spark, "destinations"), keep=KEEP_VERSIONS)
    rides = decode_green_json(read_topic_stream(spark, stored_topic(root), "green_json"))
    stamped = rides.withColumn("processed_at", F.current_timestamp())
    counts = (stamped.groupBy(F.window("processed_at", length).alias("w"), "DOLocationID")
              .agg(F.count(F.lit(1)).alias("rides"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "DOLocationID", "rides")
              .orderBy(F.desc("rides"), "window_start", "DOLocationID"))
    run_until_drained(counts, "complete", new_checkpoint(spark, "destinations"), replace_sink(table))
    return table.read().orderBy(F.desc("rides"), "window_start", "DOLocationID")


# ---------------------------------------------------------------- routing and tables

HIGH_AMOUNT = 40.0


def branch_by_amount(messages: DataFrame, high: str, low: str, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """Messages unchanged with the topic each goes to: ``high`` when total_amount >= threshold."""
    decoded = decode_short_json(messages, keep=("key", "value", "partition", "offset"))
    kept = decoded.where(F.col("total_amount").isNotNull())
    route = F.when(F.col("total_amount") >= threshold, F.lit(high)).otherwise(F.lit(low))
    return kept.select("key", "value", route.alias("out_topic"), "partition", "offset")


def run_branch_by_amount(spark: SparkSession, source: FileTopic | KafkaTopic, out: FileTopic | KafkaTopic,
                         log: AppendLog, checkpoint: str, high: str = "rides_high", low: str = "rides_low",
                         max_files_per_trigger: int | None = None):
    """Forward trips_short messages to two topics from one query, logging where each went; can be restarted."""
    routed = branch_by_amount(read_topic_stream(spark, source, "trips_short", max_files_per_trigger), high, low)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            drain(batch)
            return
        batch = batch.persist()
        try:
            for name in (high, low):
                publish(batch.sparkSession, batch.where(F.col("out_topic") == name).select("key", "value"), name, out)
            log.append(batch_id, batch)
        finally:
            batch.unpersist()

    return run_until_drained(routed, "append", checkpoint, sink)


def stream_branch_by_amount_job(spark: SparkSession, root: str) -> DataFrame:
    """Forward trips_short messages to two topics by amount; returns the routing log."""
    log = AppendLog(spark, fresh_path(spark, "branch-log"))
    run_branch_by_amount(spark, stored_topic(root), FileTopic(fresh_path(spark, "topic-branches")), log,
                         new_checkpoint(spark, "branch"))
    return log.read()


def stream_distinct_vendors_job(spark: SparkSession, root: str, table: str = "ride_stream",
                                template: str = "SELECT DISTINCT vendor_id FROM {table}") -> DataFrame:
    """Keep decoded rides in a named catalog table while streaming, then query it with SQL."""
    from tripflow.session import database
    full = f"{database(spark)}.{table}"
    path = fresh_path(spark, "ride-table")
    rides = ride_stream(spark, stored_topic(root))
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=path, source="parquet", schema=rides.schema)
    query = (rides.writeStream.outputMode("append").option("checkpointLocation", new_checkpoint(spark, "rides"))
             .trigger(availableNow=True).toTable(full))
    query.awaitTermination()
    spark.sql(f"REFRESH TABLE {full}")
    return spark.sql(template.format(table=full))


def peek_one(batch: DataFrame, batch_id: int) -> DataFrame:
    """Example per-batch function: the batch id, its size and one row of it."""
    first = batch.limit(1)
    size = batch.agg(F.count(F.lit(1)).alias("rows"))
    return size.crossJoin(first).select(F.lit(batch_id).cast("long").alias("batch_id"), "rows",
                                        *[c for c in first.columns])


def printing_sink(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """Print each micro-batch whole, with full values; ``table`` keeps what was printed last.

    Meant for results that a person can read: every row passes through the driver.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            drain(batch)
            return
        table.write(batch_id, batch)
        printed = table.read(batch_id)
        printed.show(max(1, printed.count()), truncate=False)
    return run


def stream_console_preview_job(spark: SparkSession, root: str, processing_time: str = "5 seconds") -> DataFrame:
    """Print the running ride counts per vendor at a fixed interval; returns the last table printed."""
    table = VersionedTable(spark, fresh_path(spark, "preview"), keep=KEEP_VERSIONS)
    counts = vendor_counts(ride_stream(spark, stored_topic(root))).withColumnRenamed("rides", "count")
    run_until_drained(counts, "complete", new_checkpoint(spark, "preview"), printing_sink(table),
                      processing_time=processing_time)
    return table.read()


def stream_batch_peek_job(spark: SparkSession, root: str,
                          fn: Callable[[DataFrame, int], DataFrame] = peek_one) -> DataFrame:
    """Call ``fn`` on every micro-batch of decoded rides; its outputs are collected in a table."""
    log = AppendLog(spark, fresh_path(spark, "peek"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            drain(batch)
            return
        batch = batch.persist()
        try:
            log.append(batch_id, fn(batch, batch_id))
        finally:
            batch.unpersist()

    run_until_drained(ride_stream(spark, stored_topic(root), max_files_per_trigger=1), "append",
                      new_checkpoint(spark, "peek"), sink)
    return log.read()


def topic_read_earliest_job(spark: SparkSession, root: str, topic: str = "trips_text") -> DataFrame:
    """Subscribe to a topic from its earliest message; the messages land in a Parquet file sink."""
    configure(spark)
    out = fresh_path(spark, "topic-copy")
    stream = read_topic_stream(spark, stored_topic(root), topic)
    query = start(stream, "append", new_checkpoint(spark, "topic-copy"), fmt="parquet", path=out)
    query.awaitTermination()
    return spark.read.parquet(out)
