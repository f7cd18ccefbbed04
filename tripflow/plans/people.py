"""Loading person records in batches: replace, append with schema growth, merge.

A batch is the rows sharing one ``batch_id`` (not stored). A column null on
every row of a batch is absent from that batch. Which batch first brings a
column is found in one aggregate over all batches, not by scanning batch
after batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.sources import catalog
from tripflow.sources.tables import read_table

PEOPLE_TABLE = "people"
MERGE_ORDER = ("age", "city", "occupation", "name")


def batch_columns(people: DataFrame, batch_col: str = "batch_id") -> dict[int, list[str]]:
    """For each batch id, the columns that are non-null on at least one row."""
    data_cols = [c for c in people.columns if c != batch_col]
    counts = people.groupBy(batch_col).agg(*[F.count(F.col(c)).alias(c) for c in data_cols]).collect()
    return {r[batch_col]: [c for c in data_cols if r[c] > 0] for r in sorted(counts, key=lambda r: r[batch_col])}


def batch(people: DataFrame, batch_id: int, columns: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    return people.where(F.col(batch_col) == batch_id).select(*columns)


def columns_by_arrival(people: DataFrame, batch_col: str = "batch_id") -> tuple[int, dict[str, int]]:
    """The first batch id, and the batch in which each column first has a value, in that order.

    One aggregate with one row, whatever the number of batches. Columns that
    are null throughout are left out.
    """
    data_cols = [c for c in people.columns if c != batch_col]
    seen = people.agg(F.min(batch_col).alias("first"), F.struct(
        *[F.min(F.when(F.col(c).isNotNull(), F.col(batch_col))).alias(c) for c in data_cols]).alias("seen")).first()
    arrived = {c: seen.seen[c] for c in data_cols if seen.seen[c] is not None}
    return seen.first, dict(sorted(arrived.items(), key=lambda x: x[1]))


def load_replace_people(spark: SparkSession, people: DataFrame, table: str = PEOPLE_TABLE) -> DataFrame:
    """Replace ``table`` with the first batch, column names lower-cased."""
    first, arrived = columns_by_arrival(people)
    return catalog.load_replace(spark, batch(people, first, [c for c, b in arrived.items() if b == first]), table)


def load_append_evolve_people(spark: SparkSession, people: DataFrame, table: str = PEOPLE_TABLE) -> DataFrame:
    """Replace with the first batch, then append all later ones in one pass.

    Columns are added in the order in which batches bring them, as if the
    batches had been appended one by one.
    """
    first, arrived = columns_by_arrival(people)
    load_replace_people(spark, people, table)
    return catalog.load_append_evolve(spark, people.where(F.col("batch_id") > first).select(*arrived), table)


PERSON_COLUMNS = {"id": "bigint", "name": "string", "age": "bigint", "city": "string", "occupation": "string"}


def person_columns(df: DataFrame) -> DataFrame:
    """The columns of a person record; those that no batch has brought yet are null."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in PERSON_COLUMNS.items()])


def latest_versions(people: DataFrame, key: str, order_by: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """For each key, the row that a sequence of per-batch merges would leave.

    That is the row of the key's last batch, the greatest in ``order_by``
    (nulls lowest) within that batch; columns absent from that batch are
    null, just as a null value is. One aggregate, combined on the map side.
    """
    data_cols = [c for c in people.columns if c not in (batch_col, key)]
    rest = [c for c in data_cols if c not in order_by]
    best = people.groupBy(key).agg(F.max(F.struct(batch_col, *order_by, *rest)).alias("__row"))
    return best.select(key, *[F.col(f"__row.{c}").alias(c) for c in data_cols])


def load_merge_people(spark: SparkSession, people: DataFrame, table: str = PEOPLE_TABLE,
                      order_by: Sequence[str] = MERGE_ORDER, start_empty: bool = True) -> DataFrame:
    """Merge all batches in batch order on ``id`` into ``table``, starting empty.

    The pending batches are first collapsed to one row per id (what the
    per-batch merges would leave), then merged into the stored table in a
    single rewrite, instead of one full rewrite per batch.
    """
    lowered = catalog.lower_case_columns(people)
    order = [c.lower() for c in order_by]
    incoming = latest_versions(lowered, "id", order)
    return catalog.load_merge(spark, incoming, table, "id", start_empty=start_empty)


def load_merge_people_batchwise(spark: SparkSession, people: DataFrame, table: str = PEOPLE_TABLE,
                                order_by: Sequence[str] = MERGE_ORDER) -> DataFrame:
    """Batch-by-batch form: one merge per batch, in order (a rewrite per batch)."""
    cols = batch_columns(people)
    out = None
    for b in sorted(cols):
        out = catalog.load_merge(spark, batch(people, b, cols[b]), table, "ID", order_by=order_by, start_empty=out is None)
    return out


def person_history(people: DataFrame, order_by: Sequence[str] = MERGE_ORDER, batch_col: str = "batch_id") -> DataFrame:
    """Every version of each person record, with the batches from which and up to which it was valid.

    ``valid_from`` is the batch that brought the values and ``valid_to`` the one
    that brought the next different ones (null: still valid). Within a batch the
    same row wins as in :func:`latest_versions`. A batch that repeats the values
    starts no new version; nulls count as equal.
    """
    lowered = catalog.lower_case_columns(people)
    order = [c.lower() for c in order_by]
    rest = [c for c in lowered.columns if c not in ("id", batch_col, *order)]
    stored = lowered.groupBy("id", batch_col).agg(F.max(F.struct(*order, *rest)).alias("row"))
    in_order = Window.partitionBy("id").orderBy(batch_col)
    changed = stored.withColumn("before", F.lag("row").over(in_order)).where(~F.col("row").eqNullSafe(F.col("before")))
    return changed.select("id", *[F.col(f"row.{c}").alias(c) for c in lowered.columns if c not in ("id", batch_col)],
                          F.col(batch_col).alias("valid_from"), F.lead(batch_col).over(in_order).alias("valid_to"))


def people_as_of(history: DataFrame, batch_id: int) -> DataFrame:
    """The person table as it was after a batch, from its history."""
    valid = (F.col("valid_from") <= batch_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id))
    return history.where(valid).drop("valid_from", "valid_to")


def person_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store all versions of all person records with the batches they were valid for."""
    history = person_history(read_table(spark, root, "people_batches"))
    return catalog.store_table(spark, history, "person_history").select(
        "id", "name", "age", "city", "occupation", "valid_from", "valid_to")


def load_replace_people_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the people table with the first batch, names lower-cased."""
    return load_replace_people(spark, read_table(spark, root, "people_batches"), "people_replaced")


def load_append_evolve_people_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace with the first person batch, then append the rest, growing the schema."""
    out = load_append_evolve_people(spark, read_table(spark, root, "people_batches"), "people_appended")
    return person_columns(out)


def load_merge_people_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all person batches in order on id into an empty table."""
    out = load_merge_people(spark, read_table(spark, root, "people_batches"), "people_merged")
    return out.select("id", "name", "age", "city", "occupation")
