"""Scoring rows with a Python model, partition by partition.

``mapInPandas`` hands each task Arrow batches of the projected feature
columns; the model sees a pandas frame per batch and returns one prediction
per row. Only the listed columns cross into Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Model = Callable[[pd.DataFrame], pd.Series]


def distance_times_five(features: pd.DataFrame) -> pd.Series:
    """Stand-in duration model: trip distance times five (null stays null)."""
    return features["trip_distance"] * 5


def batch_predict(df: DataFrame, keep_cols: Sequence[str], model: Model,
                  out_col: str = "predicted_duration") -> DataFrame:
    """Add ``out_col`` (double) from ``model`` applied to each Arrow batch of ``keep_cols``."""
    projected = df.select(*keep_cols)
    schema = T.StructType(projected.schema.fields + [T.StructField(out_col, T.DoubleType(), True)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[out_col] = pd.Series(model(batch), index=batch.index, dtype="float64")
            yield batch

    return projected.mapInPandas(score, schema)
