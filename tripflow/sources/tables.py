"""Reading the stored Parquet tables a job works on.

Tables are folders or files of Parquet under one root. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of each job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import configure


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table under ``root`` by name."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file at or under ``path`` is added, removed or rewritten.

    Spark lists the files; their content isn't read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("x")).first()
    return f"{state.n}:{state.x}"


def parquet_scan_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read Parquet through wildcards (``.../yellow/*/*``) on any Hadoop URI."""
    configure(spark)
    return spark.read.parquet(pattern)


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``sql`` over them.

    CTEs, ordinal GROUP BY and every other Spark SQL feature are available;
    the views cost nothing until the query runs.
    """
    configure(spark)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
