"""Estimate each year's effective tariff by ordinary least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.trips import exact_duration_seconds
from cabstand.sources.snapshots import read_snapshot

# Inclusive upper bounds for a valid metered trip. Each value must also be positive.
_UPPER_BOUNDS = {"miles": 100, "minutes": 180, "fare": 500}

# Relative tolerances below which a variance or determinant is treated as floating-point error.
_VARIANCE_EPSILON = 1e-20
_COLLINEARITY_EPSILON = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate for each year by least squares.

    Means and covariances for all years are computed in one pass, then the two normal equations
    are solved in closed form. Rates are null if miles and minutes are collinear or either is
    constant.
    """
    metered_trips = trips.select(
        F.year("pickup_datetime").alias("pickup_year"),
        F.col("trip_distance").alias("miles"),
        (exact_duration_seconds() / 60).alias("minutes"),
        F.col("fare_amount").alias("fare"),
    )
    for name, upper_bound in _UPPER_BOUNDS.items():
        metered_trips = metered_trips.filter(
            (F.col(name) > 0) & (F.col(name) <= upper_bound)
        )

    miles_var = F.var_pop("miles")
    minutes_var = F.var_pop("minutes")
    miles_minutes_cov = F.covar_pop("miles", "minutes")
    miles_fare_cov = F.covar_pop("miles", "fare")
    minutes_fare_cov = F.covar_pop("minutes", "fare")
    determinant = miles_var * minutes_var - miles_minutes_cov * miles_minutes_cov
    is_full_rank = (
        (miles_var > F.avg("miles") ** 2 * _VARIANCE_EPSILON)
        & (minutes_var > F.avg("minutes") ** 2 * _VARIANCE_EPSILON)
        & (determinant > miles_var * minutes_var * _COLLINEARITY_EPSILON)
    )
    per_mile = F.when(
        is_full_rank,
        (miles_fare_cov * minutes_var - minutes_fare_cov * miles_minutes_cov)
        / determinant,
    )
    per_minute = F.when(
        is_full_rank,
        (minutes_fare_cov * miles_var - miles_fare_cov * miles_minutes_cov)
        / determinant,
    )
    base_fare = (
        F.avg("fare") - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
    )
    residual_var = (
        F.var_pop("fare") - per_mile * miles_fare_cov - per_minute * minutes_fare_cov
    )
    return (
        metered_trips.groupBy("pickup_year")
        .agg(
            F.count("*").alias("num_trips"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.when(residual_var < 0, 0.0).otherwise(F.sqrt(residual_var)).alias("rmse"),
        )
        .filter(F.col("num_trips") >= min_trips)
    )


def fare_model_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's base fare, per-mile rate and per-minute rate from the stored trips."""
    return fit_tariffs(read_snapshot(spark, data_dir, "trips"))
