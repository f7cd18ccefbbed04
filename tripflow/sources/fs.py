"""Small file operations on any Hadoop file system (local, HDFS, object stores).

Used for metadata next to data: listing folders, small text files and
atomic renames. Data itself is always read and written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically (temporary name, then rename)."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file atomically (temporary name, then rename)."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(data))
    out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, which may be compressed; no more of it is read than a buffer."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(p)
    stream = fs.open(p)
    try:
        text = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that a pattern with wildcards finds, in order; none if its folder doesn't exist."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [] if s.isFile())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself, with all its files."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move_files(spark: SparkSession, src: str, dest: str, prefix: str, suffix: str = ".parquet") -> int:
    """Rename the ``suffix`` files directly inside ``src`` into ``dest`` as ``<prefix>-<name>``."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dest)
    fs.mkdirs(d)
    moved = 0
    for status in fs.listStatus(s):
        name = status.getPath().getName()
        if name.endswith(suffix):
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(d, f"{prefix}-{name}")
            if not fs.rename(status.getPath(), target):
                raise OSError(f"could not move {name} into {dest}")
            moved += 1
    return moved
