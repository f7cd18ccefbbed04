"""Writing Parquet files: plain, in a fixed number of files, or one folder per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.sources.catalog import spread_by


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", n_files: int | None = None) -> None:
    """Write ``df`` as Parquet ('overwrite', 'append', 'error' or 'ignore').

    ``n_files`` fixes the file count (1 for a single file) by round-robin
    repartitioning, which keeps the files even.
    """
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, root: str, partition_cols: Sequence[str], mode: str = "overwrite") -> None:
    """Write one folder per value of ``partition_cols`` (``col=value``), a large one by several tasks."""
    spread_by(df, partition_cols).write.mode(mode).partitionBy(*partition_cols).parquet(root)
