"""Matching by time without comparing pairs: the next event of a kind, and how many intervals overlap.

Events are dealt out by key and a stretch of time, so a key that holds a large
part of all rows is spread over many tasks. What one stretch needs from the
others is one small row for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_next(left: DataFrame, right: DataFrame, left_on: tuple[str, str], right_on: tuple[str, str],
              columns: Sequence[str], stretch: str = "hour") -> DataFrame:
    """Each row of ``left`` with ``next``, the first row of ``right`` of the same key at or after its time.

    ``left_on`` and ``right_on`` name key and time. ``next`` is a struct of the
    time and ``columns``, which break ties (the smallest wins), and null if
    nothing follows. Rows of ``left`` without key or time keep a null ``next``.
    ``stretch`` is the unit of time that one task handles for a key.
    """
    (left_key, left_time), (right_key, right_time) = left_on, right_on
    follower = F.struct(F.col(right_time).alias(right_time), *columns)
    events = right.where(F.col(right_time).isNotNull()).groupBy(F.col(right_key).alias("_key"), F.col(right_time).alias("_time")).agg(
        F.min(follower).alias("_next"))
    rows = left.select(F.col(left_key).alias("_key"), F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row"))
    both = rows.unionByName(events, allowMissingColumns=True).withColumn("_stretch", F.date_trunc(stretch, "_time"))
    # from the last moment back to the first; of equal moments the one to be found comes first
    back = Window.partitionBy("_key", "_stretch").orderBy(F.desc("_time"), F.col("_next").isNull())
    within = F.last("_next", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = both.groupBy("_key", "_stretch").agg(F.min("_next").alias("_first"))
    later = Window.partitionBy("_key").orderBy(F.desc("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    first = first.select(F.col("_key").alias("_k"), F.col("_stretch").alias("_s"), F.last("_first", ignorenulls=True).over(later).alias("_later"))
    found = both.withColumn("_within", within).where("_row is not null")
    joined = found.join(first, (F.col("_key") == F.col("_k")) & (F.col("_stretch") == F.col("_s")), "left")
    usable = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    return joined.select("_row.*", F.when(usable, F.coalesce("_within", "_later")).alias("next"))


def peak_overlap(intervals: DataFrame, key: str, start: Column, end: Column) -> DataFrame:
    """(key, day, peak, peak_time): the most intervals under way at once on each day, and the first moment of it.

    An interval is under way from ``start`` up to, but not including, ``end``;
    those that don't end after their start never are. Days on which none
    begins are left out, but longer intervals count on all their days.
    """
    real = intervals.where(start < end)
    changes = real.select(key, F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")))))
    # at most one row for each moment, however many intervals begin or end then
    changes = changes.groupBy(key, "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    changes = changes.withColumn("day", F.to_date("at"))
    days = changes.groupBy(key, "day").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    midnight = days.select(key, "day", F.col("day").cast("timestamp").alias("at"),
                           F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change"), "begun").where("begun > 0").drop("begun")
    moments = changes.select(key, "day", "at", "change").unionByName(midnight).groupBy(key, "day", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(key, "day").orderBy("at"))
    top = moments.select(key, "day", "at", running.alias("n")).groupBy(key, "day").agg(
        F.max(F.struct("n", (-F.unix_micros("at")).alias("early"))).alias("top"))
    return top.join(midnight.select(key, "day"), [key, "day"], "left_semi").select(
        key, "day", F.col("top.n").alias("peak"), F.timestamp_micros(-F.col("top.early")).alias("peak_time"))


def trailing_totals(rows: DataFrame, events: DataFrame, keys: Sequence[str], row_time: str, event_time: str, span: str,
                    totals: dict[str, Column], stretch: str = "day") -> DataFrame:
    """Each row of ``rows`` with sums over the events of its keys from ``span`` before its time up to, not including, that time.

    ``totals`` names each sum and gives its aggregate, one that can be added up
    (a count or sum); without events it is 0. ``span`` is an interval such as
    '28 days'. Rows without key or time get 0.

    A sum over a span is what came before its end less what came before its
    start, so events are never paired with rows. ``stretch`` is the unit of time
    that one task handles for a key. Events are looked at one by one only in the
    stretches where they begin and cease to count; those between get their sums.
    """
    length, step, at = F.expr(f"interval {span}"), F.expr(f"interval 1 {stretch}"), F.col(event_time)
    sums = [f"_sum_{n}" for n in totals]
    added = [c.alias(s) for c, s in zip(totals.values(), sums)]
    known = events.where(" AND ".join(f"`{k}` IS NOT NULL" for k in [*keys, event_time])).withColumn("_first", F.date_trunc(stretch, at))
    # up to here, but not in it, all events of a stretch count throughout
    until = F.date_trunc(stretch, F.col("_first") + length)
    edges = F.array_union(F.array("_first"), F.sequence(until, F.date_trunc(stretch, at + length), step))
    # rows and events are dealt out alike, so they meet without moving again; an event counts from
    # the next microsecond on, which leaves it out at its own moment and keeps it at the end of its span
    moments = known.withColumn("_stretch", F.explode(edges)).repartition(*keys, "_stretch").groupBy(
        *keys, "_stretch", (at + F.expr("interval 1 microsecond")).alias("_at")).agg(*added)
    asked = rows.withColumn("_stretch", F.date_trunc(stretch, row_time))

    whole = known.where(until > F.col("_first") + step).groupBy(*keys, "_first").agg(*added).select(*keys, F.inline(F.array(
        F.struct((F.col("_first") + step).alias("_stretch"), *sums), F.struct(until.alias("_stretch"), *[(-F.col(s)).alias(s) for s in sums]))))
    stretches = asked.select(*keys, "_stretch", F.lit(True).alias("_asked")).distinct().unionByName(whole, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("_stretch")
    between = stretches.select(*keys, "_stretch", "_asked", *[F.sum(s).over(so_far).alias(s) for s in sums]).where("_asked").drop("_asked")
    between = between.where(" OR ".join(f"`{s}` <> 0" for s in sums)).withColumn("_at", F.col("_stretch")).repartition(*keys, "_stretch")

    both = asked.repartition(*keys, "_stretch").select("*", F.col(row_time).alias("_at"), F.lit(True).alias("_asked"))
    for part in (moments, between):
        both = both.unionByName(part, allowMissingColumns=True)
    over = f"OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)}, _stretch ORDER BY _at RANGE BETWEEN UNBOUNDED PRECEDING AND"
    found = both.select("*", *[F.expr(f"coalesce(sum(`{s}`) {over} CURRENT ROW), 0) - coalesce(sum(`{s}`) {over} interval {span} PRECEDING), 0)").alias(n)
                               for n, s in zip(totals, sums)])
    return found.where("_asked").select(*rows.columns, *totals)
