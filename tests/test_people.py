"""Person load modes against reference SQL and against batch-by-batch merging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, spark_rows
from tripflow.plans import people as P
from tripflow.plans import people_sql as S
from tripflow.sources import catalog
from tripflow.sources.tables import read_table

CASES = [
    (P.load_replace_people_job, S.LOAD_REPLACE_PEOPLE_SQL),
    (P.load_append_evolve_people_job, S.LOAD_APPEND_EVOLVE_PEOPLE_SQL),
    (P.load_merge_people_job, S.LOAD_MERGE_PEOPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_replace_twice_same_and_listed(spark, small_root):
    a = spark_rows(P.load_replace_people_job(spark, small_root))
    b = spark_rows(P.load_replace_people_job(spark, small_root))
    assert a == b
    assert "people_replaced" in catalog.show_tables(spark)


def test_compacted_merge_equals_batchwise(spark, root):
    people = read_table(spark, root, "people_batches")
    once = spark_rows(P.load_merge_people(spark, people, "merge_once").select("id", "name", "age", "city", "occupation"))
    step = spark_rows(P.load_merge_people_batchwise(spark, people, "merge_steps").select(
        "id", "name", "age", "city", "occupation"))
    assert once == step


def test_merge_rejects_repeated_keys_without_order(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "b")], "ID long, Name string")
    with pytest.raises(ValueError):
        catalog.load_merge(spark, batch, "merge_reject", "ID")


def test_append_adds_new_column_null_on_old_rows(spark):
    spark.sql("DROP TABLE IF EXISTS tripflow.evolve")
    catalog.load_replace(spark, spark.createDataFrame([(1, "a")], "ID long, Name string"), "evolve")
    out = catalog.load_append_evolve(spark, spark.createDataFrame([("x", 2, "b")], "Job string, ID long, Name string"),
                                     "evolve")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", None), (2, "b", "x")]


def test_failed_merge_leaves_the_table_readable(spark, small_root):
    people = read_table(spark, small_root, "people_batches")
    before = P.load_merge_people(spark, people, "merge_kept").count()
    broken = people.withColumn("Age", F.when(F.col("Age") >= 0, F.raise_error(F.lit("made up for the test")).cast("long")))
    with pytest.raises(Exception, match="made up for the test"):
        P.load_merge_people(spark, broken, "merge_kept")
    assert spark.table("tripflow.merge_kept").count() == before > 0
