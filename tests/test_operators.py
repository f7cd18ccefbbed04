"""Generic operators on small rows made up for the tests, including odd ones (nulls, ties, boundaries)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions.scalar import payment_description, safe_cast, surrogate_key
from tripflow.operators.filters import filter_on_day, filter_positive, filter_time_range, filter_year_month
from tripflow.operators.joins import join_full_outer, rows_at_latest, rows_in_trailing_interval
from tripflow.operators.setops import union_common_columns
from tripflow.operators.topk import top_k

T0 = dt.datetime(2024, 1, 18, 12, 0, 0)


def _times(spark, rows):
    return spark.createDataFrame(rows, "id int, ts timestamp")


def test_trailing_interval_is_inclusive(spark):
    df = _times(spark, [(1, T0), (2, T0 - dt.timedelta(hours=17)), (3, T0 - dt.timedelta(hours=17, seconds=1)),
                        (4, None)])
    got = sorted(r.id for r in rows_in_trailing_interval(df, "ts", "17 hours").collect())
    assert got == [1, 2]


def test_latest_keeps_ties_and_repeats(spark):
    df = _times(spark, [(1, T0), (1, T0), (2, T0), (3, T0 - dt.timedelta(seconds=1)), (4, None)])
    assert sorted(r.id for r in rows_at_latest(df, "ts").collect()) == [1, 1, 2]


def test_day_and_month_filters_are_half_open(spark):
    df = _times(spark, [(1, dt.datetime(2024, 1, 18)), (2, dt.datetime(2024, 1, 18, 23, 59, 59)),
                        (3, dt.datetime(2024, 1, 19)), (4, dt.datetime(2024, 1, 31, 23, 59, 59)),
                        (5, dt.datetime(2024, 2, 1)), (6, None)])
    assert sorted(r.id for r in filter_on_day(df, ["ts"], "2024-01-18").collect()) == [1, 2]
    assert sorted(r.id for r in filter_year_month(df, "ts", 2024, 1).collect()) == [1, 2, 3, 4]
    assert sorted(r.id for r in filter_time_range(df, "ts", "2024-01-19", "2024-01-31").collect()) == [3, 4]


def test_positive_filter_drops_nulls(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 1.0), (None, 1.0), (2, 0.0), (3, None), (-1, 5.0)], "p int, d double")
    assert [r.p for r in filter_positive(df, ["p", "d"]).collect()] == [1]


def test_common_columns_keep_first_order(spark):
    a = spark.createDataFrame([(1, "x", 2.0)], "k int, only_a string, v double")
    b = spark.createDataFrame([(3.0, 4, True)], "v double, k int, only_b boolean")
    out = union_common_columns({"a": a, "b": b}, "tag")
    assert out.columns == ["k", "v", "tag"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.0, "a"), (4, 3.0, "b")]


def test_full_outer_merges_keys(spark):
    left = spark.createDataFrame([(1, 10), (2, 20)], "k int, n int")
    right = spark.createDataFrame([(2, 200), (3, 300)], "k int, n int")
    got = sorted(tuple(r) for r in join_full_outer(left, right, ["k"], ("l_", "r_")).collect())
    assert got == [(1, 10, None), (2, 20, 200), (3, None, 300)]


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", None)], "name string, n long")
    got = [tuple(r) for r in top_k(df, [F.col("n").desc(), F.col("name").asc()], 3).collect()]
    assert got == [("c", 9, 1), ("a", 5, 2), ("b", 5, 3)]


def test_scalar_functions_on_odd_values(spark):
    df = spark.createDataFrame([(" 7 ",), ("+3",), ("1.0",), ("Y",), ("",), (None,), ("99999999999999999999",)],
                               "t string")
    assert [r[0] for r in df.select(safe_cast("t", "bigint")).collect()] == [7, 3, None, None, None, None, None]
    assert [r[0] for r in df.select(safe_cast("t", "bigint", -1)).collect()][2:4] == [-1, -1]
    codes = spark.createDataFrame([(c,) for c in [1, 2, 3, 4, 5, 6, 0, 7, None]], "c int")
    assert [r[0] for r in codes.select(payment_description("c")).collect()] == [
        "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", "EMPTY", "EMPTY", "EMPTY"]
    keys = spark.createDataFrame([("1", None), ("1", None), ("1", "x")], "a string, b string")
    ids = [r[0] for r in keys.select(surrogate_key([F.col("a"), F.col("b")])).collect()]
    assert ids[0] == ids[1] != ids[2]
