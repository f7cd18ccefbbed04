"""Starting streaming queries and running them until the input is drained."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.session import configure, fresh_path
from tripflow.sources import fs


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored trip table (``<root>/<name>.parquet``, a file or a folder of files) read as a stream."""
    configure(spark)
    schema = schemas.SERVICE_SCHEMAS[name.removesuffix("_trips")]
    path = os.path.join(root, f"{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def start(df: DataFrame, output_mode: str, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
          available_now: bool = True, processing_time: str | None = None, query_name: str | None = None,
          fmt: str | None = None, path: str | None = None) -> StreamingQuery:
    """Start ``df`` with one checkpoint location; ``sink`` runs per micro-batch (foreachBatch)."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    elif fmt:
        writer = writer.format(fmt)
    return writer.start(path) if path else writer.start()


def run_until_drained(df: DataFrame, output_mode: str, checkpoint: str,
                      sink: Callable[[DataFrame, int], None] | None = None, state_partitions: int | None = None,
                      processing_time: str | None = None, **kwargs) -> StreamingQuery:
    """Run ``df`` over everything available now, in as many micro-batches as it takes, then stop.

    With ``processing_time`` the micro-batches start at that interval.

    ``state_partitions`` sizes the state of a new stateful query (default:
    the cluster's default parallelism, one state partition per core). A
    query restarted from a checkpoint keeps the number it started with.
    """
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = start(df, output_mode, checkpoint, sink, available_now=processing_time is None,
                      processing_time=processing_time, **kwargs)
        if processing_time:
            query.processAllAvailable()
            query.stop()
        query.awaitTermination()
    finally:
        spark.conf.set(key, previous)
    if query.exception():
        raise query.exception()
    return query


def new_checkpoint(spark: SparkSession, name: str) -> str:
    return fresh_path(spark, f"checkpoint-{name}")
