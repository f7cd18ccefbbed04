"""Scans, writers, generated rows and small operators, on rows the tests make."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F
from tripflow.operators.aggregates import count_distinct
from tripflow.sources.files import write_parquet, write_partitioned
from tripflow.sources.generated import generated_source, people_records
from tripflow.sources.tables import parquet_scan_glob, sql_over_views

FHV_HEADER = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.fixture()
def fhv_tree(tmp_path):
    # Made-up trip lines, including a short line, an unparsable id and an ISO timestamp.
    root = tmp_path / "csv"
    _write(str(root / "fhv/2024/01/fhv_tripdata_2024-01.csv"), [
        FHV_HEADER,
        "B00001,2024-01-01 00:10:00,2024-01-01 00:20:00,10,20,,B00002",
        "B00003,2024-01-02 01:00:00,2024-01-02 01:30:00,NaN,21,1",
        "B00004,2024-01-03T02:00:00.000,2024-01-03 02:10:00,11,22,Y,",
        "",
    ])
    _write(str(root / "fhv/2024/03/fhv_tripdata_2024-03.csv"), [
        FHV_HEADER, "B00005,2024-03-05 05:00:00,2024-03-05 05:05:00,12,23,,"])
    return str(root)


def test_parquet_glob_and_writers(spark, small_root, tmp_path):
    green = spark.read.parquet(os.path.join(small_root, "green_trips.parquet"))
    for year in (2023, 2024):
        write_parquet(green.where(F.year("lpep_pickup_datetime") == year), str(tmp_path / f"g/{year}/01"), n_files=2)
    assert len(glob.glob(str(tmp_path / "g/2023/01/*.parquet"))) == 2
    both = parquet_scan_glob(spark, str(tmp_path / "g/*/*"))
    assert both.count() == green.where(F.year("lpep_pickup_datetime").isin(2023, 2024)).count()
    with pytest.raises(Exception):
        write_parquet(green, str(tmp_path / "g/2023/01"), mode="error")
    dated = green.withColumn("d", F.to_date("lpep_pickup_datetime"))
    write_partitioned(dated, str(tmp_path / "p"), ["d"])
    folders = {os.path.basename(p) for p in glob.glob(str(tmp_path / "p/d=*"))}
    assert folders == {f"d={r.d}" for r in dated.select("d").distinct().collect()}
    assert spark.read.parquet(str(tmp_path / "p")).count() == green.count()


def test_generated_rows(spark):
    roots = generated_source(spark, 1, 5, {"root": F.sqrt("id")}).orderBy("id").collect()
    assert [r.id for r in roots] == [1, 2, 3, 4, 5]
    assert math.isclose(roots[3].root, 2.0)
    people = people_records(spark, 3, 8, 30, "City_B", with_occupation=True).orderBy("ID").collect()
    assert people[0].Name == "Person_3" and people[0].Age == 33 and people[-1].Occupation == "Job_8"


def test_sql_over_views(spark, small_root):
    green = spark.read.parquet(os.path.join(small_root, "green_trips.parquet"))
    out = sql_over_views(spark, """
        WITH t AS (SELECT VendorID, total_amount FROM trips)
        SELECT VendorID, COUNT(*) AS n FROM t GROUP BY 1 ORDER BY 1""", trips=green)
    assert sum(r.n for r in out.collect()) == green.count()


def test_a_busy_day_and_zone_is_spread_over_tasks(spark):
    from tripflow.sources.catalog import table_partitioned
    busy = spark.range(20_000).selectExpr("161 as zone", "timestamp'2024-01-05' + make_interval(0,0,0,0,0,0,id) as at")
    size = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(size, "1k")  # so few rows would otherwise be put together again
    try:
        table_partitioned(spark, "busy_day", busy, "at", cluster_by=["zone"])
    finally:
        spark.conf.unset(size)
    rows = spark.table("tripflow.busy_day").groupBy(F.input_file_name()).count().collect()
    assert len(rows) == 4 and max(r["count"] for r in rows) < 10_000


def test_a_failed_replacement_leaves_the_table(spark, monkeypatch):
    from tripflow.sources import catalog
    catalog.store_table(spark, spark.range(3), "kept_table")
    run = type(spark).sql
    def failing(self, query, *args, **kwargs):
        if query.endswith("RENAME TO tripflow.kept_table") and "_old" not in query:
            raise RuntimeError("made up for the test")
        return run(self, query, *args, **kwargs)
    monkeypatch.setattr(type(spark), "sql", failing)
    with pytest.raises(RuntimeError, match="made up"):
        catalog.rename_columns(spark, "kept_table", {"id": "n"})
    monkeypatch.undo()
    assert spark.table("tripflow.kept_table").columns == ["id"] and spark.table("tripflow.kept_table").count() == 3
