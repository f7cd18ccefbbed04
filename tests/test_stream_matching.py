"""Streams that land, match and group rides, also across stops, late messages and redeliveries."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, spark_rows
from tripflow.schemas import ENVELOPE
from tripflow.sources.topics import FileTopic, read_topic, stored_topic
from tripflow.streaming import landing, onward
from tripflow.streaming import streams_sql as S
from tripflow.streaming.sinks import AppendLog


def test_landing_stops_and_restarts_without_loss_or_repeats(spark, odd_root, tmp_path):
    messages = read_topic(spark, stored_topic(odd_root)).where(F.col("topic").isin(list(landing.FORMATS)))
    source, checkpoint = FileTopic(str(tmp_path / "in")), str(tmp_path / "ck")
    rides, quarantine = AppendLog(spark, str(tmp_path / "rides")), AppendLog(spark, str(tmp_path / "bad"))
    # the second delivery brings a third of the first one again
    for delivery in ("offset % 2 = 0", "offset % 2 = 1 or offset % 3 = 0"):
        messages.where(delivery).repartition(2).write.mode("append").parquet(source.folder)
        landing.land_rides(spark, source, rides, quarantine, checkpoint, max_files_per_trigger=1)
    assert len(rides.batch_ids()) >= 4
    assert spark_rows(rides.read()) == spark_rows(landing.ride_topics_to_table_job(spark, odd_root))
    bad = quarantine.read()
    empty = messages.where("value is null").select(*landing.MESSAGE)
    assert bad.count() > 0 and bad.where("value is null").count() == empty.distinct().count()
    both = rides.read().select(*landing.MESSAGE).union(bad.select(*landing.MESSAGE))
    assert both.count() == both.distinct().count() == messages.select(*landing.MESSAGE).distinct().count()


def test_onward_rides_match_sql(spark, odd_root):
    pairs = onward.stream_onward_rides_job(spark, odd_root)
    assert pairs.count() > 0
    assert_matches_sql(pairs, odd_root, S.STREAM_ONWARD_RIDES_SQL)


@pytest.mark.parametrize("yellow_first", [True, False])
def test_onward_rides_in_either_order_and_unmatched_ones(spark, tmp_path, yellow_first):
    """Messages made up for the test."""
    t = lambda hours: (dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    def message(topic, offset, value):
        return (None, json.dumps(value).encode(), topic, 0, offset, dt.datetime(2024, 1, 1), 0)
    green = lambda offset, zone, at: message("green_json", offset, {"DOLocationID": zone, "lpep_dropoff_datetime": at})
    yellow = lambda offset, zone, at: message("trips_json", offset, {"pu_location_id": zone, "tpep_pickup_datetime": [at]})
    greens = [green(1, 7, t(0)), green(1, 7, t(0)), green(2, 8, t(1)), green(3, 7, "no time"), green(4, None, t(0))]
    yellows = [yellow(1, 7, t(0)), yellow(2, 7, t(4)), yellow(3, 7, t(5)), yellow(4, 8, t(0.5)), yellow(2, 7, t(4))]
    later = [green(9, 1, t(24 * 9)), yellow(9, 2, t(24 * 9))]
    batches = [yellows, greens] if yellow_first else [greens, yellows]
    source, pairs, alone = FileTopic(str(tmp_path / "in")), AppendLog(spark, str(tmp_path / "p")), AppendLog(spark, str(tmp_path / "a"))
    for rows in [*batches, later, [green(10, 1, t(24 * 9))]]:
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(source.folder)
        onward.match_onward_rides(spark, source, pairs, alone, str(tmp_path / "ck"))
    assert {(r.green_offset, r.yellow_offset) for r in pairs.read().collect()} == {(1, 1), (1, 2)} and pairs.read().count() == 2
    assert sorted(r.green_offset for r in alone.read().collect()) == [2, 3, 4]
