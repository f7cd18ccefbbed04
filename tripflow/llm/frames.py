"""Helpers shared by the corpus operators: words of a text, stored intermediates and a distributed row order."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import configure, fresh_path
from tripflow.sources import fs
from tripflow.sources.tables import read_table

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return; the blank is the sixth.
BREAKS = "\t\n\x0b\x0c\r"

#: Bits that ``monotonically_increasing_id`` gives to a row's place in its partition.
_ROW_BITS = 33

#: Folders that :func:`stored` has made in this process, by their unique names.
_made: dict[str, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """The session with the library's settings for texts.

    Arrow batches are bounded by bytes, since texts are long and word pairs
    short; small ones keep the Python workers small. What a query has shuffled
    is deleted as soon as it ends, not when the driver next collects garbage,
    so a job of many steps needs no more disk than its largest one. Joins whose
    smaller side has little in each partition build a hash table of it instead
    of sorting both sides.
    """
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))
    spark.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table of the folder, with the session prepared for corpus jobs."""
    return read_table(prepare(spark), tables, name)


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space (null: none)."""
    blanks = F.coalesce(text, F.lit(""))
    for c in BREAKS:
        blanks = F.replace(blanks, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(blanks, " "), "")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Later steps then start from files that outlive any executor instead of
    recomputing ``df``. :func:`discard` deletes them.
    """
    path = fresh_path(df.sparkSession, name)
    _made[path.rsplit("/", 1)[-1]] = path
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files behind ``df`` that :func:`stored` has written in this process; no others.

    For intermediates that nothing reads any more, so that a job of many steps
    doesn't keep them all on disk.
    """
    for name in {file.rsplit("/", 2)[-2] for file in df.inputFiles()} & _made.keys():
        fs.remove_folder(df.sparkSession, _made.pop(name))


def small_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A frame from a short driver-side list, without Python on the executors."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def place_in_partition() -> tuple[Column, Column]:
    """(partition number, row number from 0 in it) of the rows as they stand."""
    row = F.monotonically_increasing_id()
    return F.shiftright(row, _ROW_BITS).cast("int"), row.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))


def partition_starts(df: DataFrame, part: str, size: Column) -> DataFrame:
    """(part, part_start): the sum of ``size`` over all earlier partitions.

    One row for each partition of a stored, range-partitioned frame, so the
    result is small whatever the number of rows.
    """
    sums = df.groupBy(part).agg(F.sum(size).alias("part_size"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(part, F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
