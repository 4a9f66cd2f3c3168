"""Predict trip duration from distance, zones and pickup time."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.times import day_of, wall_clock
from cabstand.functions.trips import duration_seconds
from cabstand.schemas import ROUTE_COLUMNS
from cabstand.session import materialize_with_metrics
from cabstand.sources.snapshots import read_snapshot

_MAX_MILES = 100
_MAX_SECONDS = 3 * 60 * 60
_FALLBACK_SECONDS_PER_MILE = 300

_CATEGORICAL_COLUMNS = [*ROUTE_COLUMNS, "traffic_hour"]
_DISTANCE_BIN_WIDTH = 0.1

# Regularization roughly halves the coefficient of a zone or hour with this much training weight.
_SHRINKAGE = 5.0


def prepare_duration_data(trips: DataFrame) -> DataFrame:
    """Add ``actual_seconds`` and keep trips with a plausible distance and duration."""
    miles = F.col("trip_distance")
    return trips.withColumn("actual_seconds", duration_seconds()).filter(
        (miles > 0)
        & (miles <= _MAX_MILES)
        & F.col("actual_seconds").between(1, _MAX_SECONDS)
    )


def _with_features(trips: DataFrame) -> DataFrame:
    weekend_offset = F.when(F.weekday(day_of("pickup_datetime")) >= 5, 24).otherwise(0)
    log_distance = F.log1p("trip_distance")
    return trips.withColumns(
        {
            "traffic_hour": F.hour("pickup_datetime") + weekend_offset,
            "length": log_distance,
            "length_squared": log_distance * log_distance,
        }
    )


def fit_duration_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression of log duration on the output of :func:`prepare_duration_data`.

    Trips are first averaged by route, hour and distance bin, and each group is weighted by its
    log count. This bounds the training set size and keeps duplicates from dominating the fit.
    Returns ``None`` if the input is empty.
    """
    grouped_df, metrics = materialize_with_metrics(
        _with_features(train_df)
        .groupBy(
            *_CATEGORICAL_COLUMNS,
            F.floor(F.col("length") / _DISTANCE_BIN_WIDTH).alias("band"),
        )
        .agg(
            F.avg("length").alias("length"),
            F.avg("length_squared").alias("length_squared"),
            F.avg(F.log("actual_seconds")).alias("label"),
            F.log1p(F.count("*")).alias("weight"),
        ),
        weight=F.sum("weight"),
    )
    if not metrics["weight"]:
        return None
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_COLUMNS]
        for suffix in ("number", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=index_cols,
            outputCols=one_hot_cols,
            dropLast=False,
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=["length", "length_squared", *one_hot_cols], outputCol="features"
        ),
        LinearRegression(
            weightCol="weight",
            regParam=_SHRINKAGE / metrics["weight"],
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(grouped_df)


def predict_durations(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, falling back to a typical city pace if ``model`` is ``None``."""
    if model is None:
        scored_df = trips
        seconds = F.col("trip_distance") * _FALLBACK_SECONDS_PER_MILE
    else:
        scored_df = model.transform(_with_features(trips))
        seconds = F.exp("prediction")
    clamped_seconds = F.least(F.greatest(seconds, F.lit(1.0)), F.lit(_MAX_SECONDS))
    return scored_df.select(*trips.columns, clamped_seconds.alias("predicted_seconds"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2023, 3, 1)
) -> DataFrame:
    """Train on trips picked up before ``score_from`` and predict durations for the rest."""
    trips = prepare_duration_data(read_snapshot(spark, data_dir, "trips")).select(
        "pickup_datetime", *ROUTE_COLUMNS, "trip_distance", "actual_seconds"
    )
    is_train = F.col("pickup_datetime") < wall_clock(score_from)
    return predict_durations(
        fit_duration_model(trips.filter(is_train)), trips.filter(~is_train)
    )
