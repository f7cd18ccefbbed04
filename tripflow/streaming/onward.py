"""Matching two streams: green taxi dropoffs with yellow rides that leave the same zone soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.scalar import TIMESTAMP_TEXT, parse_timestamp
from tripflow.plans.messages import decode_green_json, decode_ride_json
from tripflow.session import fresh_path
from tripflow.sources.topics import FileTopic, KafkaTopic, read_topic_stream, stored_topic
from tripflow.streaming.runner import new_checkpoint, run_until_drained
from tripflow.streaming.sinks import AppendLog, drain

PAIR_COLUMNS = ["green_partition", "green_offset", "yellow_partition", "yellow_offset", "zone", "dropoff_datetime", "pickup_datetime"]


def onward_pairs(green: DataFrame, yellow: DataFrame, within_hours: int = 4, late: str = "2 days") -> DataFrame:
    """Green rides with each yellow ride that leaves their dropoff zone within some hours; unmatched ones come with nulls.

    Both are streams of messages. A message counts once however often it is
    delivered. Rides are remembered until ``late`` and ``within_hours`` have
    passed, by the times in the messages; then they can't match any more, and a
    green ride without a match comes out. Rides are dealt out by zone and
    stretch of time, so a busy zone is spread over tasks. Green rides without a
    readable time or zone never match.
    """
    stretch = within_hours * 3600
    g = decode_green_json(green, keep=("partition", "offset", "timestamp"))
    dropoff = parse_timestamp(F.col("lpep_dropoff_datetime"), TIMESTAMP_TEXT)
    g = g.select(F.col("partition").alias("green_partition"), F.col("offset").alias("green_offset"), F.col("DOLocationID").alias("zone"),
                 dropoff.alias("dropoff_datetime"), F.coalesce(dropoff, "timestamp").alias("green_time"))
    g = g.withWatermark("green_time", late).dropDuplicates(["green_partition", "green_offset", "green_time"])
    g = g.withColumn("green_stretch", F.when(F.col("dropoff_datetime").isNotNull(), F.floor(F.unix_timestamp("green_time") / stretch)))
    y = decode_ride_json(yellow).where("pu_location_id is not null and tpep_pickup_datetime is not null").select(
        F.col("partition").alias("yellow_partition"), F.col("offset").alias("yellow_offset"), F.col("pu_location_id").alias("yellow_zone"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"))
    y = y.withWatermark("pickup_datetime", late).dropDuplicates(["yellow_partition", "yellow_offset", "pickup_datetime"])
    # a pickup can only follow dropoffs of its own stretch and the one before
    own = F.floor(F.unix_timestamp("pickup_datetime") / stretch)
    y = y.withColumn("yellow_stretch", F.explode(F.array(own, own - 1)))
    soon = (F.col("pickup_datetime") >= F.col("green_time")) & (
        F.col("pickup_datetime") <= F.col("green_time") + F.expr(f"INTERVAL {within_hours} HOURS"))
    return g.join(y, (F.col("zone") == F.col("yellow_zone")) & (F.col("green_stretch") == F.col("yellow_stretch")) & soon,
                  "left_outer").select(*PAIR_COLUMNS)


def match_onward_rides(spark: SparkSession, source: FileTopic | KafkaTopic, pairs: AppendLog, unmatched: AppendLog, checkpoint: str,
                       within_hours: int = 4, late: str = "2 days", max_files_per_trigger: int | None = None):
    """Keep matched rides in ``pairs`` and green rides that can't find a match any more in ``unmatched``; can be restarted."""
    green, yellow = (read_topic_stream(spark, source, t, max_files_per_trigger) for t in ("green_json", "trips_json"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if pairs.committed(batch_id):
            drain(batch)
            return
        batch = batch.persist()
        try:
            alone = F.col("yellow_offset").isNull()
            unmatched.append(batch_id, batch.where(alone).select("green_partition", "green_offset", "zone", "dropoff_datetime"))
            pairs.append(batch_id, batch.where(~alone))
        finally:
            batch.unpersist()

    return run_until_drained(onward_pairs(green, yellow, within_hours, late), "append", checkpoint, sink)


def stream_onward_rides_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of green dropoffs and yellow pickups in the same zone up to four hours later."""
    pairs, unmatched = AppendLog(spark, fresh_path(spark, "onward-rides")), AppendLog(spark, fresh_path(spark, "unmatched-rides"))
    match_onward_rides(spark, stored_topic(root), pairs, unmatched, new_checkpoint(spark, "onward"))
    return pairs.read()
