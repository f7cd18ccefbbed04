"""Streaming jobs: the final result equals the batch result; views are right after
every micro-batch; a replayed micro-batch changes nothing."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tripflow.plans import routes as R
from tripflow.plans import routes_sql as RS
from tripflow.sources.tables import read_table
from tripflow.sources.topics import FileTopic, read_topic, stored_topic
from tripflow.streaming import jobs as J
from tripflow.streaming import live as L
from tripflow.streaming.runner import table_stream
from tripflow.streaming.sinks import BATCH, AppendLog, VersionedTable, append_sink, newest_rows


def _batch(spark, root, topic):
    return read_topic(spark, stored_topic(root), topic)


def test_vendor_counts_equal_batch(spark, root):
    want = spark_rows(J.vendor_counts(J.decoded_rides(_batch(spark, root, "trips_text"))))
    assert spark_rows(J.stream_vendor_counts_job(spark, root)) == want


def test_sliding_counts_equal_batch(spark, root):
    want = spark_rows(J.sliding_vendor_counts(J.decoded_rides(_batch(spark, root, "trips_text"))))
    assert spark_rows(J.stream_sliding_vendor_counts_job(spark, root)) == want
    assert spark_rows(J.ride_stream_vendor_counts_job(spark, root)) == want


def test_branch_equal_batch(spark, root):
    want = spark_rows(J.branch_by_amount(_batch(spark, root, "trips_short"), "rides_high", "rides_low"))
    assert spark_rows(J.stream_branch_by_amount_job(spark, root)) == want


def test_distinct_vendors_equal_batch(spark, root):
    want = spark_rows(J.decoded_rides(_batch(spark, root, "trips_text")).select("vendor_id").distinct())
    assert spark_rows(J.stream_distinct_vendors_job(spark, root)) == want


def test_topic_read_earliest_equal_batch(spark, root):
    assert spark_rows(J.topic_read_earliest_job(spark, root)) == spark_rows(_batch(spark, root, "trips_text"))


def test_peek_sees_every_batch(spark, small_root):
    peeks = J.stream_batch_peek_job(spark, small_root).collect()
    assert sum(r.rows for r in peeks) == J.decoded_rides(_batch(spark, small_root, "trips_text")).count()


LIVE = [(L.live_route_stats_job, RS.ROUTE_STATS_SQL),
        (L.live_latest_dropoff_job, RS.LATEST_DROPOFF_ZONES_SQL),
        (L.live_busiest_zones_job, RS.BUSIEST_RECENT_ZONES_SQL)]


@pytest.mark.parametrize("job,sql", LIVE, ids=[j.__name__ for j, _ in LIVE])
def test_live_view_final_equals_batch(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_live_slowest_equals_batch(spark, root):
    got = [tuple(r)[1:] for r in L.live_slowest_route_job(spark, root).collect()]
    want = [tuple(r) for r in R.slowest_route_job(spark, root).collect()]
    assert got == want


@pytest.fixture()
def split_root(spark, small_root, tmp_path):
    """A copy of the small tables with yellow trips split into four files (made up for the test)."""
    root = tmp_path / "tables"
    folder = root / "yellow_trips.parquet"
    folder.mkdir(parents=True)
    shutil.copy(os.path.join(small_root, "zone_lookup.parquet"), root / "zone_lookup.parquet")
    yellow = read_table(spark, small_root, "yellow_trips").withColumn("__i", F.monotonically_increasing_id())
    n = yellow.count()
    for i in range(4):
        part = yellow.where((F.col("__i") % 4) == i).drop("__i")
        tmp = tmp_path / f"part{i}"
        part.coalesce(1).write.parquet(str(tmp))
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.copy(tmp / src, folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (time.time() + i, time.time() + i))
    assert n > 0
    return str(root)


def _prefix(spark, root, i):
    files = [os.path.join(root, "yellow_trips.parquet", f"part-{j}.parquet") for j in range(i + 1)]
    return spark.read.parquet(*files)


def test_live_views_after_every_batch(spark, split_root, tmp_path):
    zones = read_table(spark, split_root, "zone_lookup")
    routes = AppendLog(spark, str(tmp_path / "routes"))
    L.run_live_route_stats(table_stream(spark, split_root, "yellow_trips", 1), zones, routes, str(tmp_path / "c1"))
    latest_state = VersionedTable(spark, str(tmp_path / "ls"))
    latest = VersionedTable(spark, str(tmp_path / "lv"))
    L.run_live_latest_dropoff(table_stream(spark, split_root, "yellow_trips", 1), zones, latest_state, latest,
                              str(tmp_path / "c2"))
    busy_state = VersionedTable(spark, str(tmp_path / "bs"))
    busy = VersionedTable(spark, str(tmp_path / "bv"))
    L.run_live_busiest_zones(table_stream(spark, split_root, "yellow_trips", 1), zones, busy_state, busy,
                             str(tmp_path / "c3"))
    slow = VersionedTable(spark, str(tmp_path / "sv"))
    L.run_live_slowest_route(table_stream(spark, split_root, "yellow_trips", 1), zones, slow, str(tmp_path / "c4"))
    assert routes.batch_ids() == latest.batch_ids() == busy.batch_ids() == [0, 1, 2, 3]
    for i in range(4):
        trips = _prefix(spark, split_root, i)
        assert_same_rows(spark_rows(L.route_view(routes.read().where(F.col(BATCH) <= i))), spark_rows(R.route_stats(trips, zones)))
        assert spark_rows(latest.read(i)) == spark_rows(R.latest_dropoff_zones(trips, zones))
        assert spark_rows(busy.read(i)) == spark_rows(R.busiest_recent_zones(trips, zones))
        top = [tuple(r)[1:] for r in slow.read(i).collect()]
        assert top == [tuple(r) for r in R.slowest_route(R.route_time_stats(trips, zones)).collect()]


def test_replayed_batch_changes_nothing(spark, small_root, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    read_topic(spark, stored_topic(small_root), "trips_text").write.parquet(topic.folder)
    table = VersionedTable(spark, str(tmp_path / "counts"))
    checkpoint = str(tmp_path / "checkpoint")
    J.run_vendor_counts(spark, topic, table, checkpoint)
    before = spark_rows(table.read())
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    J.run_vendor_counts(spark, topic, table, checkpoint)
    assert spark_rows(table.read()) == before
    assert table.batch_ids() == [0]


def test_stream_to_file_topic_once_per_batch(spark, small_root, tmp_path):
    source = FileTopic(str(tmp_path / "in"))
    read_topic(spark, stored_topic(small_root), "trips_text").write.parquet(source.folder)
    counts = J.vendor_counts(J.ride_stream(spark, source)).select(
        F.col("vendor_id").cast("string").alias("key"), F.col("rides").cast("string").alias("value"))
    out = FileTopic(str(tmp_path / "out"))
    checkpoint = str(tmp_path / "ck")
    J.write_stream_to_topic(counts, "counts", out, "complete", checkpoint).awaitTermination()
    first = read_topic(spark, out, "counts").count()
    commits = os.path.join(checkpoint, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    J.write_stream_to_topic(counts, "counts", out, "complete", checkpoint).awaitTermination()
    assert read_topic(spark, out, "counts").count() == first > 0


def test_preview_prints_whole_tables(spark, small_root, capsys):
    shown = J.stream_console_preview_job(spark, small_root, "1 second").collect()
    printed = capsys.readouterr().out
    assert shown and all(str(r["count"]) in printed for r in shown)


def test_keyed_counter_counts_on_after_restart(spark, small_root, tmp_path):
    messages = read_topic(spark, stored_topic(small_root), "trips_short")
    source, checkpoint = FileTopic(str(tmp_path / "in")), str(tmp_path / "ck")
    for part in range(2):
        messages.where(F.col("offset") % 2 == part).write.mode("append").parquet(source.folder)
        table = AppendLog(spark, str(tmp_path / "counts"))
        J.run_keyed_vendor_counter(spark, source, table, checkpoint)
    want = J.stream_keyed_vendor_counter_job(spark, small_root)
    assert spark_rows(newest_rows(table.read(), ["vendorId"])) == spark_rows(want)


def test_newest_rows_of_changed_keys(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"))
    keep = append_sink(log)
    for b in range(5):
        keep(spark.createDataFrame([(b % 2, b), (None, b)], "k int, v int"), b)
    keep(spark.createDataFrame([(7, 7)], "k int, v int"), 4)  # a replay
    assert {(r.k, r.v) for r in newest_rows(log.read(), ["k"]).collect()} == {(0, 4), (1, 3), (None, 4)}


def test_expiry_keeps_rows_of_open_windows(spark, tmp_path):
    """Rows made up for the test: a second batch brings rows just behind the watermark."""
    import datetime as _dt
    folder = tmp_path / "in"
    folder.mkdir()
    t0 = _dt.datetime(2024, 1, 1, 12, 0, 0)
    first = [(t0, "1"), (t0 + _dt.timedelta(minutes=60), "1"), (t0 + _dt.timedelta(minutes=120, seconds=30), "1")]
    # The largest time is 14:00:30, so windows ending by 13:00:30 may be dropped.
    late = [(t0 + _dt.timedelta(minutes=59), "1"),               # window [12:59, 13:00): may be dropped
            (t0 + _dt.timedelta(minutes=60, seconds=10), "1"),   # behind 13:00:30, but [13:00, 13:01) is open
            (t0 + _dt.timedelta(minutes=30), "2")]               # window long expired: may be dropped
    for i, rows in enumerate((first, late)):
        spark.createDataFrame(rows, "timestamp timestamp, vendorId string").coalesce(1).write.parquet(
            str(tmp_path / f"b{i}"))
        src = [f for f in os.listdir(tmp_path / f"b{i}") if f.endswith(".parquet")][0]
        shutil.copy(tmp_path / f"b{i}" / src, folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (time.time() + i, time.time() + i))
    stream = (spark.readStream.schema("timestamp timestamp, vendorId string").option("maxFilesPerTrigger", 1)
              .parquet(str(folder)))
    from tripflow.streaming.runner import run_until_drained
    table = AppendLog(spark, str(tmp_path / "out"))
    counts = J.windowed_counts(stream, "timestamp", "vendorId", "1 minute", watermark="1 hour")
    run_until_drained(counts, "update", str(tmp_path / "ck"), append_sink(table))
    got = {(r.window_start, r.vendorId): r.rides for r in newest_rows(table.read(), [*J.WINDOW_KEYS, "vendorId"]).collect()}
    assert got[(_dt.datetime(2024, 1, 1, 13, 0), "1")] == 2
    assert got[(_dt.datetime(2024, 1, 1, 14, 0), "1")] == 1
    assert got[(_dt.datetime(2024, 1, 1, 12, 0), "1")] == 1


def test_versioned_table_keeps_newest(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"), keep=2)
    for b in range(4):
        table.write(b, spark.createDataFrame([(b,)], "x int"))
    assert table.batch_ids() == [2, 3]
    assert table.read().first().x == 3


def _remove_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_live_route_stats_survive_restart(spark, split_root, tmp_path):
    """Two files arrive, the query stops, two more arrive, it restarts from its checkpoint."""
    zones = read_table(spark, split_root, "zone_lookup")
    folder = os.path.join(split_root, "yellow_trips.parquet")
    held = tmp_path / "held"
    held.mkdir()
    for i in (2, 3):
        shutil.move(os.path.join(folder, f"part-{i}.parquet"), held / f"part-{i}.parquet")
    table = AppendLog(spark, str(tmp_path / "routes"))
    checkpoint = str(tmp_path / "ck")
    L.run_live_route_stats(table_stream(spark, split_root, "yellow_trips", 1), zones, table, checkpoint)
    for i in (2, 3):
        shutil.move(held / f"part-{i}.parquet", os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (time.time() + 10 + i, time.time() + 10 + i))
    again = AppendLog(spark, str(tmp_path / "routes"))
    L.run_live_route_stats(table_stream(spark, split_root, "yellow_trips", 1), zones, again, checkpoint)
    assert again.batch_ids() == [0, 1, 2, 3]
    assert_same_rows(spark_rows(L.route_view(again.read())), spark_rows(R.route_stats(_prefix(spark, split_root, 3), zones)))


def test_live_latest_ignores_replayed_batch(spark, split_root, tmp_path):
    zones = read_table(spark, split_root, "zone_lookup")
    state = VersionedTable(spark, str(tmp_path / "s"))
    view = VersionedTable(spark, str(tmp_path / "v"))
    checkpoint = str(tmp_path / "ck")
    L.run_live_latest_dropoff(table_stream(spark, split_root, "yellow_trips", 1), zones, state, view, checkpoint)
    before = spark_rows(view.read())
    _remove_last_commit(checkpoint)
    L.run_live_latest_dropoff(table_stream(spark, split_root, "yellow_trips", 1), zones, state, view, checkpoint)
    assert spark_rows(view.read()) == before and view.batch_ids() == [0, 1, 2, 3]


def test_pipeline_and_router_write_topics(spark, small_root, tmp_path):
    out = FileTopic(str(tmp_path / "out"))
    table = AppendLog(spark, str(tmp_path / "counts"))
    J.ride_stream_vendor_counts(spark, stored_topic(small_root), out, "vendor_counts", table, str(tmp_path / "ck"))
    published = read_topic(spark, out, "vendor_counts").collect()
    assert len(published) == table.read().count() > 0
    first = bytes(published[0].value).decode().split(", ")
    assert len(first) == 3 and first[0].isdigit()
    routed = J.stream_branch_by_amount_job(spark, small_root)
    topics = {r.out_topic for r in routed.select("out_topic").distinct().collect()}
    assert topics == {"rides_high", "rides_low"}
