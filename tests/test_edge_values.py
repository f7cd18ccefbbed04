"""Values at the edges: junk and mistyped JSON, long and undefined distances, tables on shared storage."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.codecs import typed_json
from tripflow.operators.joins import rows_at_latest
from tripflow.plans.routes import finish_route_stats, route_partials
from tripflow.sources.files import write_partitioned
from tripflow.streaming.live import live_busiest_zones_job


def test_json_is_read_by_type(spark):
    # invented messages, some of them broken on purpose
    texts = ['{"v":"\\"1\\"","x":5.5}', '{"v":1,"x":"5.5"}', '{"v":"a","x":NaN}', '{"v":"a","x":5}] junk', '[{"v":"a"}]',
             '{"v":"a"},{"v":"b"}', '{"v":"a"', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    typed = typed_json("value", [("v", T.StringType()), ("x", T.DoubleType())])
    rows = {r.i: r.o for r in df.select("i", typed.alias("o")).collect()}
    assert (rows[0].v, rows[0].x) == ('"1"', 5.5)
    assert (rows[1].v, rows[1].x) == ("1", None)
    assert rows[2].x != rows[2].x
    assert [rows[i] for i in range(3, 8)] == [None] * 5


def test_mean_distance_is_rounded_once(spark):
    at = dt.datetime(2024, 1, 1)
    trips = spark.createDataFrame([(at, at, 1, 1, d) for d in (0.005, 0.004, float("nan"))],
                                  "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, PULocationID int, "
                                  "DOLocationID int, trip_distance double")
    zones = spark.createDataFrame([(1, "A", "B", "C")], "LocationID int, Borough string, Zone string, service_zone string")
    row = finish_route_stats(route_partials(trips, zones)).first()
    assert (row.num_trips, row.avg_trip_distance) == (3, 0.0)


def test_live_view_reads_folder_tables_by_uri(spark, small_root, tmp_path):
    for name in ("yellow_trips", "zone_lookup"):
        spark.read.parquet(os.path.join(small_root, f"{name}.parquet")).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    plain = live_busiest_zones_job(spark, str(tmp_path)).collect()
    assert plain and live_busiest_zones_job(spark, f"file://{tmp_path}").collect() == plain


def test_latest_time_reaches_the_scan(spark, small_root):
    df = spark.read.parquet(os.path.join(small_root, "yellow_trips.parquet"))
    plan = rows_at_latest(df, "tpep_dropoff_datetime")._jdf.queryExecution().executedPlan().toString()
    assert any("subquery" in scan.split("Format:")[0].lower() for scan in plan.split("DataFilters:")[1:]), plan


def test_large_folders_are_written_by_many_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        df = spark.range(0, 200_000, 1, 16).select(F.lit(1).alias("d"), F.xxhash64("id").alias("x"))
        write_partitioned(df, str(tmp_path / "t"), ["d"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(tmp_path / "t" / "d=1") if f.endswith(".parquet")]) > 8
