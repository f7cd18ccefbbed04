"""Loading and storage jobs against reference SQL, plus layout and plan checks."""

from __future__ import annotations

import glob
import os

import pytest
from tripflow.sources import catalog


def test_insert_binds_by_position(spark):
    left = spark.createDataFrame([(1, 2)], "a int, b int")
    catalog.table_create_as(spark, "positional", left)
    catalog.table_insert(spark, "positional", spark.createDataFrame([(30, 40)], "b int, a int"))
    got = sorted((r.a, r.b) for r in spark.table("tripflow.positional").collect())
    assert got == [(1, 2), (30, 40)]


def test_rename_absent_column_leaves_table(spark):
    catalog.store_table(spark, spark.createDataFrame([(1, 2)], "x int, y int"), "renames")
    with pytest.raises(ValueError):
        catalog.rename_columns(spark, "renames", {"x": "a", "missing": "b"})
    assert spark.table("tripflow.renames").columns == ["x", "y"]


def test_publish_table_in_other_format(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    out = catalog.publish_table(spark, df, "published_orc", fmt="orc", options={"compression": "zlib"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]
    again = catalog.publish_table(spark, df.where("id = 1"), "published_orc", fmt="orc")
    assert again.count() == 1
    assert spark.sql("DESCRIBE TABLE EXTENDED tripflow.published_orc").where("col_name = 'Provider'").first()[1] == "orc"
