"""Landing rides from topics of several message formats in one table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.codecs import DELIMITED_RIDE_FIELDS, DELIMITER, decode_delimited, lenient
from tripflow.plans.messages import decode_avro_rides, decode_ride_json, decode_short_json
from tripflow.session import fresh_path
from tripflow.sources.topics import FileTopic, KafkaTopic, read_topic_stream, stored_topic
from tripflow.streaming.runner import new_checkpoint, run_until_drained
from tripflow.streaming.sinks import AppendLog, drain

MESSAGE = ["topic", "partition", "offset"]


def text_rides(messages: DataFrame) -> DataFrame:
    """Rides from delimited text; a value with more or fewer fields than a ride gives no row."""
    fields = F.size(F.split(F.col("value").cast("string"), DELIMITER, -1))
    return messages.where(fields == len(DELIMITED_RIDE_FIELDS)).select("partition", "offset", *decode_delimited("value"))


#: How the values of each topic are decoded.
FORMATS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trips_text": text_rides,
    "trips_json": decode_ride_json,
    "trips_short": lambda messages: decode_short_json(messages).withColumnRenamed("vendorId", "vendor_id"),
    "trips_avro": decode_avro_rides,
}


def landed_rides(messages: DataFrame) -> DataFrame:
    """The rides in ``messages`` that have a vendor id and a total amount, with the same columns whatever their format.

    Formats without pickup times give null ones. Each message must be there once.
    """
    def whole(c: str, rides: DataFrame):
        return lenient(F.col(c), T.IntegerType()) if dict(rides.dtypes)[c] == "string" else F.col(c).cast("int")

    found = None
    for topic, decode in FORMATS.items():
        rides = decode(messages.where(F.col("topic") == topic))
        pickup = F.col("tpep_pickup_datetime") if "tpep_pickup_datetime" in rides.columns else F.lit(None).cast("timestamp")
        one = rides.select(
            F.lit(topic).alias("topic"), "partition", "offset", whole("vendor_id", rides).alias("vendor_id"),
            pickup.alias("pickup_datetime"), F.col("passenger_count").cast("int").alias("passenger_count"),
            F.col("trip_distance").cast("double").alias("trip_distance"), whole("payment_type", rides).alias("payment_type"),
            F.col("total_amount").cast("double").alias("total_amount"))
        found = one if found is None else found.unionByName(one)
    return found.where("vendor_id is not null and total_amount is not null")


def land_rides(spark: SparkSession, source: FileTopic | KafkaTopic, rides: AppendLog, quarantine: AppendLog, checkpoint: str,
               max_files_per_trigger: int | None = None):
    """Take in all waiting messages of the ride topics: usable rides go to ``rides``, all other messages to ``quarantine``.

    The query remembers which messages it has seen, so a redelivered one is
    stored once however late it comes; that memory holds three short columns
    for each message. It can be stopped and started again at any time with the
    same tables and checkpoint. The rides are written last, so a batch that was
    cut off is written again, and its quarantined messages are not doubled.
    """
    messages = read_topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    once = messages.where(F.col("topic").isin(list(FORMATS))).select(*MESSAGE, "key", "value").dropDuplicates(MESSAGE)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if rides.committed(batch_id):
            drain(batch)
            return
        batch = batch.persist()
        try:
            landed = landed_rides(batch).persist()
            quarantine.append(batch_id, batch.join(landed.select(*MESSAGE), MESSAGE, "left_anti").select(*MESSAGE, "value"))
            rides.append(batch_id, landed)
            landed.unpersist()
        finally:
            batch.unpersist()

    return run_until_drained(once, "append", checkpoint, sink)


def ride_topics_to_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the rides of four topics in one table, each message once."""
    rides, quarantine = AppendLog(spark, fresh_path(spark, "landed-rides")), AppendLog(spark, fresh_path(spark, "quarantine"))
    land_rides(spark, stored_topic(root), rides, quarantine, new_checkpoint(spark, "landing"))
    return rides.read()
