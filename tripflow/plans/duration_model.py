"""Trip duration model: train on earlier months of yellow trips, score a later month.

Label: trip seconds (dropoff minus pickup). Usable rows have a label
between 60 and 10,800 s, a distance between 0 and 100 miles and both zones.
Features are the distance, pickup hour and weekday, vendor, and target
encodings learned from the training months only: the median trip seconds
of the route and of each end zone, the median speed of the route (per-group
quantile sketches, so hot routes cost no more than cold ones), and the
seconds that speed implies for the trip's distance.
A gradient-boosted tree regressor with absolute-error loss is fitted as a
Spark ML pipeline, saved, and loaded back to score the test month.

The baseline it must beat predicts each test trip the training median of
its route, or the overall training median for unseen routes.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.scalar import seconds_between
from tripflow.operators.filters import filter_time_range
from tripflow.session import fresh_path, shared_root
from tripflow.sources.tables import read_table

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
OUTPUT = ["VendorID", PICKUP, "PULocationID", "DOLocationID", "trip_distance", "actual_seconds", "predicted_seconds"]
FEATURES = ["trip_distance", "hour", "weekday", "vendor", "route_median", "pu_median", "do_median",
            "route_speed", "route_trips", "expected_seconds"]
ACCURACY = 1000
#: Training keeps several copies of a task's rows and reads them for every tree, so tasks get about so many at most.
TASK_ROWS = 500_000


def usable_trips(yellow: DataFrame) -> DataFrame:
    """Trips fit for training or testing, with their label in seconds."""
    labelled = yellow.withColumn("actual_seconds", seconds_between(PICKUP, DROPOFF))
    return labelled.where(F.col("actual_seconds").between(60, 10_800) & F.col("trip_distance").between(0, 100)
                          & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())


def _median(c) -> F.Column:
    return F.percentile_approx(c, 0.5, ACCURACY)


def encodings(train: DataFrame) -> dict[str, DataFrame]:
    """Target encodings from the training rows: one small frame per grouping."""
    speed = F.col("trip_distance") / F.col("actual_seconds")
    return {
        "route": train.groupBy("PULocationID", "DOLocationID").agg(
            _median("actual_seconds").cast("double").alias("route_median"),
            _median(speed).alias("route_speed"), F.count(F.lit(1)).cast("double").alias("route_trips")),
        "pu": train.groupBy("PULocationID").agg(_median("actual_seconds").cast("double").alias("pu_median")),
        "do": train.groupBy("DOLocationID").agg(_median("actual_seconds").cast("double").alias("do_median")),
        "all": train.agg(_median("actual_seconds").cast("double").alias("overall_median"),
                         _median(speed).alias("overall_speed")),
    }


def _stored(encoding: DataFrame, name: str) -> DataFrame:
    """The encoding from files: Spark then knows its true size, whatever that of the trips, and can broadcast it."""
    path = fresh_path(encoding.sparkSession, name)
    encoding.write.parquet(path)
    return encoding.sparkSession.read.schema(encoding.schema).parquet(path)


def with_features(trips: DataFrame, enc: dict[str, DataFrame]) -> DataFrame:
    """Add the model features; unseen routes and zones fall back to the overall medians."""
    joined = (trips.join(enc["route"], ["PULocationID", "DOLocationID"], "left")
              .join(enc["pu"], "PULocationID", "left")
              .join(enc["do"], "DOLocationID", "left")
              .crossJoin(F.broadcast(enc["all"])))
    out = joined.select(
        *trips.columns,
        F.hour(PICKUP).cast("double").alias("hour"),
        F.dayofweek(PICKUP).cast("double").alias("weekday"),
        F.coalesce(F.col("VendorID"), F.lit(0)).cast("double").alias("vendor"),
        F.coalesce("route_median", "overall_median").alias("route_median"),
        F.coalesce("pu_median", "overall_median").alias("pu_median"),
        F.coalesce("do_median", "overall_median").alias("do_median"),
        F.coalesce("route_speed", "overall_speed").alias("route_speed"),
        F.coalesce("route_trips", F.lit(0.0)).alias("route_trips"),
        F.col("overall_median"),
    )
    speed = F.col("route_speed")
    return out.withColumn("expected_seconds", F.when(speed > 0, F.col("trip_distance") / speed)
                          .otherwise(F.col("route_median")))


def training_rows(train_features: DataFrame, n_rows: int) -> DataFrame:
    """The features and the label alone, with more than TASK_ROWS rows dealt evenly over tasks of about that size."""
    rows = train_features.select(*FEATURES, F.col("actual_seconds").cast("double").alias("label"))
    return rows.repartition(math.ceil(n_rows / TASK_ROWS)) if n_rows > TASK_ROWS else rows


def fit(rows: DataFrame, seed: int = 7) -> PipelineModel:
    """The pipeline fitted to :func:`training_rows`."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="predicted_seconds",
                       lossType="absolute", maxIter=20, maxDepth=5, stepSize=0.3, seed=seed)
    labelled = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[assembler, gbt]).fit(labelled)
    finally:
        labelled.unpersist()


def train_and_predict(spark: SparkSession, yellow: DataFrame, train_start: str = "2023-10-01",
                      train_end: str = "2024-02-29", test_start: str = "2024-03-01", test_end: str = "2024-03-31",
                      model_path: str | None = None) -> DataFrame:
    """Fit on [train_start, train_end], save the model, load it and score [test_start, test_end]."""
    shared_root(spark)
    usable = usable_trips(yellow)
    train = filter_time_range(usable, PICKUP, train_start, train_end)
    test = filter_time_range(usable, PICKUP, test_start, test_end)
    enc = {k: _stored(v, f"encoding-{k}") for k, v in encodings(train).items()}
    n_rows = int(enc["route"].agg(F.sum("route_trips")).first()[0] or 0)
    model = fit(training_rows(with_features(train, enc), n_rows))
    path = model_path or fresh_path(spark, "duration-model")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(with_features(test, enc))
    return scored.select(*OUTPUT[:-1], F.col("predicted_seconds").cast("double").alias("predicted_seconds"))


def baseline(yellow: DataFrame, test_scored: DataFrame, train_start: str = "2023-10-01",
             train_end: str = "2024-02-29") -> DataFrame:
    """Per-route training median (overall median for unseen routes) beside each scored test trip."""
    train = filter_time_range(usable_trips(yellow), PICKUP, train_start, train_end)
    enc = encodings(train)
    return (test_scored.join(enc["route"].select("PULocationID", "DOLocationID", "route_median"),
                             ["PULocationID", "DOLocationID"], "left")
            .crossJoin(F.broadcast(enc["all"]))
            .withColumn("baseline_seconds", F.coalesce("route_median", "overall_median")))


def mean_absolute_errors(with_baseline: DataFrame) -> dict[str, float]:
    row = with_baseline.agg(
        F.avg(F.abs(F.col("predicted_seconds") - F.col("actual_seconds"))).alias("model"),
        F.avg(F.abs(F.col("baseline_seconds") - F.col("actual_seconds"))).alias("baseline")).first()
    return {"model": row.model, "baseline": row.baseline}


def trip_duration_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train the duration model on earlier months and predict the test month."""
    return train_and_predict(spark, read_table(spark, root, "yellow_trips"))
