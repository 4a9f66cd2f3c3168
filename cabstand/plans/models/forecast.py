"""Forecast daily pickups per zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.functions.times import wall_clock
from cabstand.functions.trips import pickup_day
from cabstand.session import materialize, materialize_with_metrics
from cabstand.sources.snapshots import read_snapshot

# Exponential decay half-lives in days, for the baseline volume and the forecast respectively.
_BASELINE_HALF_LIFE = 14
_HALF_LIFE = 90

# A day's weight drops to a quarter when its log volume is this far from the weekday baseline.
_TOLERANCE = 0.5

# Smoothing prior: a zone's weekly seasonality gets half weight at about this many trips on a weekday.
_PRIOR_TRIPS = 400


def _compute_day_weights(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each day with its ``city_trips`` and a ``weight`` that discounts old and outlier days.

    The baseline volume is a median weighted by log trip count and recency, making it robust to
    empty days before a feed started and to a one-off spike in rows.
    """
    day = F.date_add(F.lit(first_day), F.col("id").cast("int"))
    calendar = history.sparkSession.range((last_day - first_day).days + 1).select(
        day.alias("day"), F.weekday(day).alias("weekday")
    )
    log_volume = F.log1p("city_trips")
    age_days = F.datediff(F.lit(last_day), "day")
    frequency = F.ceil(1000 * log_volume * F.pow(0.5, age_days / _BASELINE_HALF_LIFE))
    baseline = null_to_zero(
        F.percentile(log_volume, 0.5, frequency).over(Window.partitionBy("weekday"))
    )
    robust_weight = F.pow(1 + F.pow((log_volume - baseline) / _TOLERANCE, 2), -2)
    return (
        calendar.join(
            history.groupBy("day").agg(F.sum("trips").alias("city_trips")),
            "day",
            "left",
        )
        .fillna(0, "city_trips")
        .withColumn("weight", robust_weight * F.pow(0.5, age_days / _HALF_LIFE))
    )


def forecast_by_weekday(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute ``forecast_trips`` per zone and ``weekday`` from daily ``trips`` in a date range.

    Each zone is assumed to keep its share of the citywide volume for that weekday. The forecast
    shifts toward the zone's own weekly seasonality as its trip count grows.
    """
    weight = F.col("weight")
    weighted_trips = weight * F.col("trips")
    city_trips = F.sum(weight * F.col("city_trips"))
    day_weights, metrics = materialize_with_metrics(
        _compute_day_weights(history, first_day, last_day), trips=city_trips
    )
    city_totals = day_weights.groupBy("weekday").agg(
        F.sum(weight).alias("days"), city_trips.alias("city_trips")
    )
    trips_by_weekday = [
        F.sum(F.when(F.col("weekday") == d, weighted_trips)) for d in range(7)
    ]
    zone_totals = (
        history.join(day_weights, "day")
        .groupBy("pulocationid")
        .agg(
            F.sum(weighted_trips).alias("zone_trips"),
            F.array(*trips_by_weekday).alias("week"),
        )
        .select(
            "pulocationid", "zone_trips", F.posexplode("week").alias("weekday", "seen")
        )
    )
    expected_trips = F.try_divide("zone_trips", F.lit(metrics["trips"])) * F.col(
        "city_trips"
    )
    seasonal_factor = (null_to_zero("seen") + _PRIOR_TRIPS) / (
        expected_trips + _PRIOR_TRIPS
    )
    forecast = (expected_trips * seasonal_factor / F.col("days")).alias(
        "forecast_trips"
    )
    return zone_totals.join(city_totals, "weekday").select(
        "pulocationid", "weekday", forecast
    )


def forecast_demand(
    trips: DataFrame, first_day: date, last_day: date, days: int
) -> DataFrame:
    """Fit on ``first_day`` to ``last_day``; return forecasts and actuals for the next ``days``."""
    start_day = last_day + timedelta(days=1)
    end_day = last_day + timedelta(days=days)
    pickup_time = F.col("pickup_datetime")
    daily_counts = materialize(
        trips.filter(F.isnotnull("pulocationid"))
        .filter(
            (pickup_time >= wall_clock(first_day))
            & (pickup_time < wall_clock(end_day + timedelta(days=1)))
        )
        .groupBy("pulocationid", pickup_day())
        .agg(F.count("*").alias("trips"))
    )
    history = daily_counts.filter(F.col("day") <= last_day)
    return (
        history.select("pulocationid")
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(start_day), F.lit(end_day))))
        .withColumn("weekday", F.weekday("day"))
        .join(
            forecast_by_weekday(history, first_day, last_day),
            ["pulocationid", "weekday"],
            "left",
        )
        .join(daily_counts, ["pulocationid", "day"], "left")
        .select(
            "pulocationid",
            "day",
            null_to_zero("trips").alias("actual_trips"),
            null_to_zero("forecast_trips").alias("forecast_trips"),
        )
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 10, 1),
    last_day: date = date(2023, 2, 28),
) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the four weeks after ``last_day``."""
    return forecast_demand(
        read_snapshot(spark, data_dir, "trips"), first_day, last_day, days=28
    )
