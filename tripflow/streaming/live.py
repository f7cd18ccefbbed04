"""Views kept current as trips stream in.

* Route statistics: each micro-batch records the routes it changed (update
  mode); the view is the newest row per route.
* The slowest-route view is replaced per micro-batch with the top k.
* The latest-dropoff and busiest-recent-zones views are dynamic filters
  against the running maximum: a newer maximum withdraws rows. Because the
  input only grows, the maximum never falls, so each keeps only the rows
  that can still qualify (rows at the maximum; rows within the trailing
  interval, pre-aggregated per second and zone). Each micro-batch merges
  itself with the state of the previous batch and writes both a new state
  and a new view, named by batch id, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import join_dimension
from tripflow.operators.topk import top_k
from tripflow.plans.routes import DROPOFF, PICKUP, finish_route_stats, route_partials
from tripflow.session import fresh_path
from tripflow.sources.tables import read_table
from tripflow.streaming.runner import new_checkpoint, run_until_drained, table_stream
from tripflow.streaming.sinks import AppendLog, VersionedTable, append_sink, drain, newest_rows

ROUTE_KEYS = ["pickup_zone", "dropoff_zone"]

# Versions a long-running job keeps of each result table (the newest, and the one before it).
KEEP_VERSIONS = 2


def run_live_route_stats(trips: DataFrame, zones: DataFrame, table: AppendLog, checkpoint: str):
    """Per-route partial statistics; each micro-batch records the routes it changed."""
    return run_until_drained(route_partials(trips, zones), "update", checkpoint, append_sink(table))


def route_view(changes: DataFrame) -> DataFrame:
    """The route statistics that the stored changes amount to."""
    return finish_route_stats(newest_rows(changes, ROUTE_KEYS))


def live_route_stats_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream yellow trips and keep per-route time and distance statistics current."""
    table = AppendLog(spark, fresh_path(spark, "live-routes"))
    run_live_route_stats(table_stream(spark, root, "yellow_trips", max_files_per_trigger),
                         read_table(spark, root, "zone_lookup"), table, new_checkpoint(spark, "live-routes"))
    return route_view(table.read())


def slowest_order() -> list:
    return [F.col("avg_trip_seconds").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()]


def run_live_slowest_route(trips: DataFrame, zones: DataFrame, view: VersionedTable, checkpoint: str, k: int = 1):
    """Top ``k`` routes by average trip time, the view replaced after every micro-batch."""
    stats = finish_route_stats(route_partials(trips, zones))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if view.committed(batch_id):
            drain(batch)
            return
        best = top_k(batch, slowest_order(), k).select("rank", "pickup_zone", "dropoff_zone", "avg_trip_seconds",
                                                      "num_trips")
        view.write(batch_id, best)

    return run_until_drained(stats, "complete", checkpoint, sink)


def live_slowest_route_job(spark: SparkSession, root: str, k: int = 1,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream yellow trips and keep the top routes by average trip time current."""
    view = VersionedTable(spark, fresh_path(spark, "live-slowest"), keep=KEEP_VERSIONS)
    run_live_slowest_route(table_stream(spark, root, "yellow_trips", max_files_per_trigger),
                           read_table(spark, root, "zone_lookup"), view, new_checkpoint(spark, "live-slowest"), k)
    return view.read()


def latest_dropoff_step(batch: DataFrame, prev: DataFrame | None) -> DataFrame:
    """Rows at the maximum dropoff over the previous state plus this batch."""
    rows = batch.select(DROPOFF, "DOLocationID")
    if prev is not None:
        rows = rows.unionByName(prev)
    latest = rows.agg(F.max(DROPOFF).alias("__latest"))
    return rows.join(F.broadcast(latest), F.col(DROPOFF) == F.col("__latest"), "left_semi")


def run_live_latest_dropoff(trips: DataFrame, zones: DataFrame, state: VersionedTable, view: VersionedTable,
                            checkpoint: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        if view.committed(batch_id):
            drain(batch)
            return
        state.write(batch_id, latest_dropoff_step(batch, state.read_before(batch_id)))
        kept = state.read(batch_id)
        named = join_dimension(kept, zones, "DOLocationID", "LocationID", columns={"Zone": "taxi_zone"})
        view.write(batch_id, named.select("taxi_zone", F.col(DROPOFF).alias("latest_dropoff_time")))

    return run_until_drained(trips, "append", checkpoint, sink)


def live_latest_dropoff_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream yellow trips and keep the zones at the latest dropoff time current."""
    state = VersionedTable(spark, fresh_path(spark, "live-latest-state"), keep=KEEP_VERSIONS)
    view = VersionedTable(spark, fresh_path(spark, "live-latest"), keep=KEEP_VERSIONS)
    run_live_latest_dropoff(table_stream(spark, root, "yellow_trips", max_files_per_trigger),
                            read_table(spark, root, "zone_lookup"), state, view, new_checkpoint(spark, "live-latest"))
    return view.read()


def trailing_step(batch: DataFrame, prev: DataFrame | None, interval: str) -> DataFrame:
    """Pickup counts per (second, zone) within ``interval`` of the running maximum pickup."""
    rows = batch.groupBy(PICKUP, "PULocationID").agg(F.count(F.lit(1)).alias("n"))
    if prev is not None:
        rows = rows.unionByName(prev).groupBy(PICKUP, "PULocationID").agg(F.sum("n").alias("n"))
    latest = rows.agg(F.max(PICKUP).alias("__latest"))
    bound = F.col("__latest") - F.expr(f"INTERVAL {interval}")
    return rows.join(F.broadcast(latest), F.col(PICKUP) >= bound, "left_semi")


def busiest_view(kept: DataFrame, zones: DataFrame, k: int) -> DataFrame:
    named = join_dimension(kept, zones, "PULocationID", "LocationID", columns={"Zone": "pickup_zone"})
    counts = named.groupBy("pickup_zone").agg(F.sum("n").alias("number_of_trips"))
    return top_k(counts, [F.col("number_of_trips").desc(), F.col("pickup_zone").asc()], k).select(
        "rank", "pickup_zone", "number_of_trips")


def run_live_busiest_zones(trips: DataFrame, zones: DataFrame, state: VersionedTable, view: VersionedTable,
                           checkpoint: str, interval: str = "17 hours", k: int = 3):
    def sink(batch: DataFrame, batch_id: int) -> None:
        if view.committed(batch_id):
            drain(batch)
            return
        state.write(batch_id, trailing_step(batch, state.read_before(batch_id), interval))
        view.write(batch_id, busiest_view(state.read(batch_id), zones, k))

    return run_until_drained(trips.select(PICKUP, "PULocationID"), "append", checkpoint, sink)


def live_busiest_zones_job(spark: SparkSession, root: str, interval: str = "17 hours", k: int = 3,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream yellow trips and keep the busiest recent pickup zones current."""
    state = VersionedTable(spark, fresh_path(spark, "live-busiest-state"), keep=KEEP_VERSIONS)
    view = VersionedTable(spark, fresh_path(spark, "live-busiest"), keep=KEEP_VERSIONS)
    run_live_busiest_zones(table_stream(spark, root, "yellow_trips", max_files_per_trigger),
                           read_table(spark, root, "zone_lookup"), state, view,
                           new_checkpoint(spark, "live-busiest"), interval, k)
    return view.read()


