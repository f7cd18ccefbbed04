"""Idempotent result tables for streaming queries (``foreachBatch`` sinks).

Every kind names what it writes by micro-batch id, counts a write only once
Spark has finished it (its ``_SUCCESS`` marker exists), and skips a batch id
that is already committed, so a restarted query that replays its last batch
changes nothing. A skipped batch is still drained, so stateful operators
commit their state.

* ``VersionedTable`` + ``replace_sink``: each batch is the whole result
  (complete mode); one version folder per batch, readers see the newest.
* ``AppendLog`` + ``append_sink``: the rows of each batch are added to those of
  earlier ones. Where they are changed rows (update mode), ``newest_rows`` gives
  the current table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The column that tells which micro-batch a row of an appended table came with.
BATCH = "_batch"

_VERSION = re.compile(r"^v-(\d{20})-[0-9a-f]+$")


class VersionedTable:
    """A table rewritten per micro-batch under ``folder`` (shared storage)."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | None = None,
                 keep: int | None = None):
        """``keep``: if set, only the newest ``keep`` versions this object wrote are kept (long-running streams)."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.keep = keep
        self._written: list[str] = []
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.folder)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(root)

    def _versions(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for status in self._fs.listStatus(self._Path(self.folder)):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if m and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                out[int(m.group(1))] = f"{self.folder}/{name}"
        return out

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._versions()

    def batch_ids(self) -> list[int]:
        return sorted(self._versions())

    def path_of(self, batch_id: int | None = None) -> str | None:
        versions = self._versions()
        if not versions:
            return None
        return versions[max(versions) if batch_id is None else batch_id]

    def read(self, batch_id: int | None = None) -> DataFrame | None:
        """The newest complete version (or that of ``batch_id``); None before the first."""
        path = self.path_of(batch_id)
        if path is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def read_before(self, batch_id: int) -> DataFrame | None:
        """The newest complete version written by an earlier batch than ``batch_id``."""
        earlier = [b for b in self._versions() if b < batch_id]
        return self.read(max(earlier)) if earlier else None

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the version of ``batch_id`` (unless already committed)."""
        if self.committed(batch_id):
            return
        path = f"{self.folder}/v-{batch_id:020d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self._written.append(path)
        if self.keep:
            for old in self._written[:-self.keep]:
                self._fs.delete(self._Path(old), True)
            self._written = self._written[-self.keep:]


def drain(batch: DataFrame) -> None:
    """Run a micro-batch without keeping its rows.

    A replayed batch that is already committed is not written again, but it
    still has to run so that stateful operators commit their state.
    """
    batch.write.format("noop").mode("overwrite").save()


def replace_sink(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: each batch becomes the whole table."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            drain(batch)
            return
        table.write(batch_id, batch)
    return run


class AppendLog:
    """Rows appended per micro-batch, one folder per batch id (``a-<batch>``).

    A batch id already committed is not written again, so a replay adds
    nothing; readers see the union of all committed batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.folder)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(root)

    def _batches(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for status in self._fs.listStatus(self._Path(self.folder)):
            m = re.match(r"^a-(\d{20})-[0-9a-f]+$", status.getPath().getName())
            if m and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                out[int(m.group(1))] = f"{self.folder}/{status.getPath().getName()}"
        return out

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._batches()

    def batch_ids(self) -> list[int]:
        return sorted(self._batches())

    def append(self, batch_id: int, rows: DataFrame) -> None:
        if not self.committed(batch_id):
            rows.write.parquet(f"{self.folder}/a-{batch_id:020d}-{uuid.uuid4().hex[:12]}")

    def read(self) -> DataFrame | None:
        paths = [p for _, p in sorted(self._batches().items())]
        return self.spark.read.parquet(*paths) if paths else None


def append_sink(log: AppendLog) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: add each batch's rows, with its id, to ``log``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            drain(batch)
            return
        log.append(batch_id, batch.withColumn(BATCH, F.lit(batch_id).cast("long")))
    return run


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current row of each key, from the changed rows that :func:`append_sink` has stored."""
    rest = [c for c in rows.columns if c not in (BATCH, *keys)]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), BATCH).alias("_row")).select(*keys, "_row.*")
