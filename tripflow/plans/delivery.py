"""Loading delivered monthly CSV files line by line, with a report of what arrived, what was loaded and what is missing.

Usable lines go to one typed table for each service, the others to a
quarantine table that tells file, line number and reason. Both tables have a
partition for each file, which a repeated delivery replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.scalar import TIMESTAMP_TEXT
from tripflow.session import configure, fresh_path
from tripflow.sources.catalog import replace_partitions
from tripflow.sources.csv import named_value, service_year_month
from tripflow.sources.tables import read_table

LOADED = "loaded"
#: Why a line is set aside, in the order in which the conditions are checked.
REASONS = ("wrong_fields", "wrong_pickup", "wrong_month")
QUARANTINE = "delivery_quarantine"

CSV_DELIVERY_LOAD_SQL = """
WITH real AS (SELECT * FROM trip_csv_lines WHERE trim(line) <> ''),
headers AS (
  SELECT file_name, MIN(line_no) AS header_no, string_split(lower(arg_min(line, line_no)), ',') AS names FROM real GROUP BY file_name),
files AS (
  SELECT DISTINCT file_name, split_part(file_name, '/', 1) AS service,
    make_date(CAST(split_part(file_name, '/', 2) AS INT), CAST(split_part(file_name, '/', 3) AS INT), 1) AS month FROM trip_csv_lines),
split AS (
  SELECT file_name, names, string_split(line, ',') AS fields FROM real JOIN headers USING (file_name) WHERE line_no > header_no),
data AS (
  SELECT service, month, len(fields) = len(names) AS whole,
    try_strptime(fields[list_position(list_transform(names, lambda x: x LIKE '%pickup_datetime'), true)], '%Y-%m-%d %H:%M:%S') AS pickup
  FROM split JOIN files USING (file_name)),
counts AS (
  SELECT service, month, COUNT(*) AS lines, COUNT(*) FILTER (WHERE whole AND date_trunc('month', pickup) = month) AS loaded,
    COUNT(*) FILTER (WHERE NOT whole) AS wrong_fields, COUNT(*) FILTER (WHERE whole AND pickup IS NULL) AS wrong_pickup,
    COUNT(*) FILTER (WHERE whole AND date_trunc('month', pickup) <> month) AS wrong_month
  FROM data GROUP BY service, month),
grid AS (
  SELECT service, CAST(unnest(generate_series((SELECT MIN(month) FROM files), (SELECT MAX(month) FROM files), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT DISTINCT service FROM files)),
arrived AS (SELECT service, month, COUNT(*) AS files FROM files GROUP BY service, month)
SELECT service, month, COALESCE(files, 0) AS files, COALESCE(lines, 0) AS lines, COALESCE(loaded, 0) AS loaded,
  COALESCE(wrong_fields, 0) AS wrong_fields, COALESCE(wrong_pickup, 0) AS wrong_pickup, COALESCE(wrong_month, 0) AS wrong_month
FROM grid LEFT JOIN arrived USING (service, month) LEFT JOIN counts USING (service, month)"""


def file_months(names: DataFrame) -> DataFrame:
    """``names`` with service and month of each delivered file (``file_name``), told by its folders."""
    parts = service_year_month(F.col("file_name"))
    return names.select("*", parts["service"].alias("service"), F.make_date(parts["year"], parts["month"], F.lit(1)).alias("month"))


def is_real() -> F.Column:
    """Whether a line isn't blank."""
    return F.col("line").rlike(r"\S")


def delivered_files(lines: DataFrame) -> DataFrame:
    """The files of ``lines``: service, month, and what their headers, the first lines that aren't blank, say.

    ``places`` tells where a line has the columns of its service's table, from
    1 on, and 0 for those it lacks. Stored, so Spark knows the true size of
    this table of one short row for each file and can send it to the lines.
    """
    header = F.min(F.when(is_real(), F.struct("line_no", "line"))).alias("header")
    files = file_months(lines.groupBy("file_name").agg(header)).withColumn("names", F.split(F.lower("header.line"), ","))
    place = lambda name: F.array_position("names", name).cast("int")
    columns = [F.when(F.col("service") == service, F.array(*[F.lit(f.name.lower()) for f in schema]))
               for service, schema in schemas.SERVICE_SCHEMAS.items()]
    pickup = F.get(F.filter("names", lambda n: n.endswith("pickup_datetime")), F.lit(0))
    files = files.select("file_name", "service", "month", F.col("header.line_no").alias("header_no"), F.size("names").alias("n_names"),
                         place(pickup).alias("pickup_place"), F.transform(F.coalesce(*columns), place).alias("places"))
    path = fresh_path(lines.sparkSession, "delivered-files")
    files.write.parquet(path)
    return lines.sparkSession.read.schema(files.schema).parquet(path)


def checked_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines with ``fields``, their texts in the order of their service's table, and ``outcome``: LOADED or the first reason against it.

    Blank lines and headers don't count. ``files`` are the :func:`delivered_files`.
    """
    data = lines.where(is_real()).join(files, "file_name").where("line_no > header_no").withColumn("fields", F.split("line", ",", -1))
    pickup = F.try_to_timestamp(field(F.col("pickup_place")), F.lit(TIMESTAMP_TEXT))
    outcome = (F.when(F.size("fields") != F.col("n_names"), REASONS[0]).when(pickup.isNull(), REASONS[1])
               .when(F.trunc(pickup, "month") != F.col("month"), REASONS[2]).otherwise(LOADED))
    return data.select("service", "month", "file_name", "line_no", "line", F.transform("places", field).alias("fields"), outcome.alias("outcome"))


def field(place: F.Column) -> F.Column:
    """The text at a place of a line, from 1 on; null if it is empty or the line lacks the place."""
    return F.nullif(F.get("fields", place - 1), F.lit(""))


def load_delivery(spark: SparkSession, lines: DataFrame, db: str = "tripflow") -> DataFrame:
    """Load delivered lines (file_name, line_no, line) and report on each service and month.

    Files are named ``<service>/<yyyy>/<mm>/<file>``. Loads ``delivered_<service>``
    and the quarantine table. The report has a row for each month from the
    first to the last of all files, also where a service has none.
    """
    configure(spark)
    files = delivered_files(lines)
    names: dict[str, list[str]] = {}
    for row in files.select("service", "file_name").collect():
        names.setdefault(row.service, []).append(row.file_name)
    if unknown := set(names) - set(schemas.SERVICE_SCHEMAS):
        raise ValueError(f"files of unknown services: {sorted(unknown)}")
    checked = checked_lines(lines, files)
    path = fresh_path(spark, "delivery")
    checked.write.partitionBy("service", "outcome").parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)
    for service, delivered in names.items():
        usable = checked.where((F.col("service") == service) & (F.col("outcome") == LOADED))
        typed = usable.select(*[named_value(F.get("fields", F.lit(k)), f.dataType, TIMESTAMP_TEXT).alias(f.name)
                                for k, f in enumerate(schemas.SERVICE_SCHEMAS[service])], "file_name")
        replace_partitions(spark, typed, f"delivered_{service}", "file_name", delivered, db)
    aside = checked.where(F.col("outcome") != LOADED).select("line_no", "line", F.col("outcome").alias("reason"), "file_name")
    replace_partitions(spark, aside, QUARANTINE, "file_name", sum(names.values(), []), db)

    first, last = files.agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    arrived = files.groupBy("service", "month").agg(F.count("*").alias("files"))
    counts = checked.groupBy("service", "month").agg(
        F.count("*").alias("lines"), *[F.count_if(F.col("outcome") == o).alias(o) for o in (LOADED, *REASONS)])
    report = files.select("service").distinct().select("service", months.alias("month")).join(
        arrived, ["service", "month"], "left").join(counts, ["service", "month"], "left")
    return report.na.fill(0)


def csv_delivery_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered monthly files and report what arrived, was loaded and is missing."""
    return load_delivery(spark, read_table(spark, root, "trip_csv_lines"))
