"""Catalog tables: create, replace, insert, partition, rename and load modes.

Every stored table is an external Parquet table whose data lives in a
versioned folder under the database location. A rewrite writes a complete
new version first and only then repoints the catalog entry, so a failed job
leaves the previous version in place and readers never see half a table.
Old versions are left for a retention job; nothing here deletes data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripflow.session import configure, database, work_path

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _check_name(name: str) -> str:
    if not _NAME.fullmatch(name):
        raise ValueError(f"invalid table name: {name!r}")
    return name


def qualified(spark: SparkSession, name: str, db: str = "tripflow") -> str:
    return f"{database(spark, db)}.{_check_name(name)}"


def table_exists(spark: SparkSession, full_name: str) -> bool:
    return spark.catalog.tableExists(full_name)


def new_version_path(spark: SparkSession, name: str, db: str = "tripflow") -> str:
    """A fresh folder for the next version of ``db.name``."""
    return work_path(spark, "warehouse", f"{db}.db", _check_name(name), f"v-{uuid.uuid4().hex[:16]}")


def spread_by(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of each output folder together, in as many tasks as their size asks for.

    Spark splits a large folder and joins small ones, by
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return df.hint("rebalance", *partition_by)


def _point_table(spark: SparkSession, full: str, path: str, partitioned: bool, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> None:
    """Point ``full`` at the folder ``path``: repoint in place when format and schema are unchanged."""
    opts = dict(options or {})
    if table_exists(spark, full) and not partitioned:
        info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
        same_schema = spark.table(full).schema == spark.read.format(fmt).options(**opts).load(path).schema
        if info.get("Type") == "EXTERNAL" and info.get("Provider", "").lower() == fmt and same_schema:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {full}")
            return
    _replace_entry(spark, full, path, fmt, opts, partitioned)


def _replace_entry(spark: SparkSession, full: str, path: str, fmt: str, options: dict[str, str],
                   partitioned: bool = False) -> None:
    """Give ``full`` a new catalog entry.

    The old one steps aside under another name, comes back if the new one can't
    take its place, and goes once it has.
    """
    new = f"{full}_{uuid.uuid4().hex[:8]}"
    spark.catalog.createTable(new, path=path, source=fmt, **options)
    if partitioned:
        spark.sql(f"ALTER TABLE {new} RECOVER PARTITIONS")
    old = f"{new}_old" if table_exists(spark, full) else None
    if old:
        spark.sql(f"ALTER TABLE {full} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {full}")
    except Exception:
        if old:
            spark.sql(f"ALTER TABLE {old} RENAME TO {full}")
        raise
    if old:
        spark.sql(f"DROP TABLE {old}")


def store_table(spark: SparkSession, df: DataFrame, name: str, db: str = "tripflow",
                partition_by: Sequence[str] = (), sort_within: Sequence[str] = (),
                n_files: int | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None, spread: Sequence[str] = ()) -> DataFrame:
    """Create or replace ``db.name`` with the rows of ``df``; return it read back.

    ``partition_by`` gives one folder per value; ``sort_within`` orders rows
    inside each partition (clustering, so row-group statistics skip data), and
    ``spread`` names further columns by which rows that agree in those are dealt out;
    ``n_files`` fixes the number of files of an unpartitioned table.
    """
    configure(spark)
    full = qualified(spark, name, db)
    path = new_version_path(spark, name, db)
    out = df
    if partition_by and sort_within:
        # Range partitioning on (partition, cluster) columns splits a large date across many tasks
        # while keeping each date's files ordered by the cluster columns.
        out = out.repartitionByRange(*[F.col(c) for c in [*partition_by, *sort_within, *spread]])
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    elif partition_by:
        out = spread_by(out, partition_by)
    elif n_files:
        out = out.repartition(n_files)
    if sort_within and not partition_by:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists").format(fmt).options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _point_table(spark, full, path, bool(partition_by), fmt, options)
    return spark.table(full)


def publish_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None, db: str = "tripflow") -> DataFrame:
    """Publish a computed report as catalog table ``db.name`` in format ``fmt`` with writer ``options``."""
    return store_table(spark, df, name, db, fmt=fmt, options=options)


def external_table(spark: SparkSession, name: str, fmt: str, path: str,
                   db: str = "tripflow", options: dict[str, str] | None = None) -> DataFrame:
    """Register existing files (a file or a folder) as a table without copying them.

    A second registration under the same name replaces the first; dropping
    the table leaves the files where they are.
    """
    configure(spark)
    full = qualified(spark, name, db)
    _replace_entry(spark, full, path, fmt, dict(options or {}))
    return spark.table(full)


def table_create_as(spark: SparkSession, name: str, query: DataFrame, db: str = "tripflow",
                    replace: bool = True) -> DataFrame:
    """Create (or, with ``replace``, replace) a table from a query."""
    full = qualified(spark, name, db)
    if table_exists(spark, full) and not replace:
        raise AnalysisException(f"table {full} already exists")
    return store_table(spark, query, name, db)


def table_insert(spark: SparkSession, name: str, query: DataFrame, db: str = "tripflow") -> DataFrame:
    """Append a query's rows by column position (as SQL INSERT INTO does)."""
    full = qualified(spark, name, db)
    target = spark.table(full)
    if len(query.columns) != len(target.columns):
        raise ValueError(f"insert has {len(query.columns)} columns, table has {len(target.columns)}")
    query.write.insertInto(full, overwrite=False)
    spark.sql(f"REFRESH TABLE {full}")
    return spark.table(full)


def table_partitioned(spark: SparkSession, name: str, df: DataFrame, ts_col: str,
                      date_col: str = "pickup_date", cluster_by: Sequence[str] = (),
                      db: str = "tripflow") -> DataFrame:
    """Store ``df`` partitioned by the UTC date of ``ts_col``, clustered by ``cluster_by``.

    The date is a stored column, so a filter on it prunes folders; Spark
    will not derive that filter from a predicate on ``ts_col`` alone.
    """
    dated = df.withColumn(date_col, F.to_date(F.col(ts_col)))
    return store_table(spark, dated, name, db, partition_by=[date_col], sort_within=cluster_by, spread=[ts_col])


def replace_partition(spark: SparkSession, df: DataFrame, name: str, column: str, value: str,
                      db: str = "tripflow") -> DataFrame:
    """Make the rows of ``df`` the whole partition ``column = value`` of ``db.name``.

    The rows are written to a folder of their own, and then the partition is
    pointed there. Readers see the old rows or the new ones, and no file of
    another partition is touched.
    """
    full = qualified(spark, name, db)
    path = new_version_path(spark, name, db)
    df.select(*[c for c in spark.table(full).columns if c != column]).write.parquet(path)
    partition = f"PARTITION ({column} = '{value}')"
    spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS {partition} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {full} {partition} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {full}")
    return spark.table(full)


def replace_partitions(spark: SparkSession, df: DataFrame, name: str, column: str, values: Sequence[str],
                       db: str = "tripflow") -> DataFrame:
    """Make the rows of ``df`` all that ``db.name`` holds where ``column`` is one of ``values``; create the table if needed.

    Doing it again changes nothing. Partitions of other values stay as they are.
    """
    full = qualified(spark, name, db)
    if not table_exists(spark, full):
        columns = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)
        spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{new_version_path(spark, name, db)}'")
    rows = spread_by(df.select(*spark.table(full).columns), [column])
    # inserts heed the session's setting only; without it, all other partitions would go
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows.write.insertInto(full, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    filled = {r[0] for r in df.select(column).distinct().collect()}
    for value in sorted(set(values) - filled):
        text = value.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {full} DROP IF EXISTS PARTITION ({column} = '{text}')")
    spark.sql(f"REFRESH TABLE {full}")
    return spark.table(full)


def partition_stats(spark: SparkSession, name: str, partition_col: str, fmt: str = "yyyyMMdd",
                    db: str = "tripflow") -> DataFrame:
    """Rows per partition: table_name, partition_id, total_rows, largest first.

    Counting groups only on the partition column, so Spark reads no data
    columns. A null partition is reported as '__NULL__'.
    """
    full = qualified(spark, name, db)
    part = F.col(partition_col)
    pid = F.coalesce(F.date_format(part, fmt), F.lit("__NULL__"))
    return (spark.table(full).groupBy(pid.alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("total_rows"))
            .select(F.lit(name).alias("table_name"), "partition_id", "total_rows")
            .orderBy(F.desc("total_rows"), "partition_id"))


def set_property(spark: SparkSession, name: str, key: str, value: str, db: str = "tripflow") -> DataFrame:
    """Note ``value`` with the table ``db.name``, until it is next stored; returns the table."""
    full = qualified(spark, name, db)
    spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('{key}' = '{value}')")
    return spark.table(full)


def get_property(spark: SparkSession, name: str, key: str, db: str = "tripflow") -> str | None:
    """What :func:`set_property` noted; None without such a note or table."""
    full = qualified(spark, name, db)
    if not table_exists(spark, full):
        return None
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}.get(key)


def rename_columns(spark: SparkSession, name: str, mapping: dict[str, str], db: str = "tripflow") -> DataFrame:
    """Rename stored columns of ``db.name`` in one rewrite, all or nothing.

    Every old name must exist; otherwise nothing is written and the table is
    unchanged. The new version is written before the table is repointed.
    """
    full = qualified(spark, name, db)
    current = spark.table(full)
    missing = [c for c in mapping if c not in current.columns]
    if missing:
        raise ValueError(f"cannot rename absent columns {missing} of {full}")
    renamed = current.withColumnsRenamed(mapping)
    if len(set(renamed.columns)) != len(renamed.columns):
        raise ValueError(f"renaming {mapping} makes duplicate column names")
    return store_table(spark, renamed, name, db)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Normalise column names to lower case, rejecting collisions."""
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"lower-casing {df.columns} makes duplicate names")
    return df.toDF(*names)


def load_replace(spark: SparkSession, df: DataFrame, name: str, db: str = "tripflow") -> DataFrame:
    """Replace ``db.name`` with a batch whose column names are lower-cased."""
    return store_table(spark, lower_case_columns(df), name, db)


def load_append_evolve(spark: SparkSession, df: DataFrame, name: str, db: str = "tripflow") -> DataFrame:
    """Append a batch, binding columns by name and adding columns the table lacks.

    Earlier rows read null in an added column. Rows are appended as a new
    set of files in the current version, so earlier rows are never rewritten.
    """
    full = qualified(spark, name, db)
    batch = lower_case_columns(df)
    if not table_exists(spark, full):
        return store_table(spark, batch, name, db)
    table = spark.table(full)
    added = [f for f in batch.schema.fields if f.name not in table.columns]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({cols})")
        table = spark.table(full)
    aligned = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).cast(table.schema[c].dataType).alias(c)
                             for c in table.columns])
    aligned.write.insertInto(full, overwrite=False)
    spark.sql(f"REFRESH TABLE {full}")
    return spark.table(full)


def load_merge(spark: SparkSession, df: DataFrame, name: str, primary_key: str,
               order_by: Sequence[str] | None = None, db: str = "tripflow", start_empty: bool = False) -> DataFrame:
    """Upsert a batch on ``primary_key``: incoming rows replace whole stored rows.

    Stored rows whose key arrives are dropped (anti-join) and the batch is
    added; columns the batch lacks become null. An id repeated within the
    batch needs ``order_by`` (the greatest row wins, nulls lowest); without
    it the load fails rather than pick one. The merged table is written as a
    new version and then repointed, so readers see the old or the new table.
    ``start_empty`` leaves out what is stored, as if the table were empty.
    """
    from tripflow.operators.dedupe import dedupe_by_key

    full = qualified(spark, name, db)
    batch = lower_case_columns(df)
    key = primary_key.lower()
    if order_by is None:
        dupes = batch.groupBy(key).count().where("count > 1").limit(1).count()
        if dupes:
            raise ValueError(f"batch repeats {key} values and no ordering was given")
    else:
        desc = [F.col(c.lower()).desc_nulls_last() for c in order_by if c.lower() in batch.columns]
        batch = dedupe_by_key(batch, [key], sort_exprs=desc)
    if start_empty or not table_exists(spark, full):
        return store_table(spark, batch, name, db)
    stored = spark.table(full)
    kept = stored.join(batch.select(key), key, "left_anti")
    merged = kept.unionByName(batch, allowMissingColumns=True)
    merged = merged.select(*stored.columns, *[c for c in merged.columns if c not in stored.columns])
    return store_table(spark, merged, name, db)


def show_tables(spark: SparkSession, db: str = "tripflow") -> list[str]:
    """Names of the tables in ``db``."""
    return [t.name for t in spark.catalog.listTables(database(spark, db))]


def path_of(spark: SparkSession, full_name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").where("col_name = 'Location'").collect()
    loc = rows[0].data_type
    return loc[len("file:"):] if loc.startswith("file:") else loc


