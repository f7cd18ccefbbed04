"""Session settings and shared working folders.

Every job pins the session time zone to UTC, because trip timestamps are UTC
instants and every date, hour and month bucket is defined in UTC.

Jobs that must materialise data (tables, topic folders, stream checkpoints)
write under the shared folder named by ``spark.checkpoint.dir``. On a cluster
that setting points at storage every executor can reach; when it is unset
(local runs and tests) a private folder is created once per session.
"""

from __future__ import annotations

import io
import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and ship the package to executors (idempotent)."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tripflow`` importable by Python workers on every executor.

    Jobs that run Python on executors (Arrow batch scoring, Avro codecs)
    refer to functions of this package, so the package is zipped once per
    application into the shared folder and added with ``addPyFile``, as
    ``spark-submit --py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    from tripflow.sources import fs

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tripflow", os.path.relpath(full, package_dir)))
    path = work_path(spark, "code", f"tripflow-{sc.applicationId}-{uuid.uuid4().hex[:8]}.zip")
    fs.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for materialised data.

    Read from ``spark.checkpoint.dir``; only when it is unset is a local
    folder created and registered, which is what tests and local runs do; on a
    cluster that is an error.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tripflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder (not created)."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tripflow", *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def database(spark: SparkSession, name: str = "tripflow") -> str:
    """Create (if needed) a catalog database stored under the shared folder."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"invalid database name: {name!r}")
    location = work_path(spark, "warehouse", f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def local_session(app: str = "tripflow", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line runs and tests (UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
