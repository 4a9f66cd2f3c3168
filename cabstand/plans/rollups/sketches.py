"""Approximate percentiles from compact daily KLL sketches, mergeable over any date range.

Sketches are randomized, so estimates may vary between runs by about 0.3% in rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.times import month_of
from cabstand.functions.trips import distance, fare, distance_exceeds, pickup_day
from cabstand.operators.percentiles import (
    merge_sketches,
    build_sketch,
    sketch_percentiles,
)
from cabstand.plans.rollups.stored import DailyRollup
from cabstand.schemas import TRIP_COLUMNS
from cabstand.sources.snapshots import read_snapshot

REPORTED_PERCENTILES = (50, 90, 99)


class DistanceSketches(DailyRollup):
    """One distance sketch per pickup day, with exact counts and min/max values."""

    name = "trip_distance_daily"
    keys = ("day",)
    schema = (
        "day date, num_trips bigint, num_distances bigint, "
        "min_distance double, max_distance double, sketch binary"
    )

    @staticmethod
    def summarize(trips: DataFrame) -> DataFrame:
        return trips.groupBy(pickup_day()).agg(
            F.count("*").alias("num_trips"),
            F.count(distance()).alias("num_distances"),
            F.min(distance()).alias("min_distance"),
            F.max(distance()).alias("max_distance"),
            build_sketch(distance()).alias("sketch"),
        )

    @staticmethod
    def merge(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("num_trips").alias("num_trips"),
            F.sum("num_distances").alias("num_distances"),
            F.min("min_distance").alias("min_distance"),
            F.max("max_distance").alias("max_distance"),
            merge_sketches("sketch").alias("sketch"),
            F.count("day").cast("int").alias("num_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )


def _drop_empty_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.filter(F.col("num_distances") > 0)


def daily_percentiles(sketches: DataFrame) -> DataFrame:
    """Return each day's counts, min/max distances and estimated percentiles."""
    return sketches.select(
        "*", *sketch_percentiles("sketch", REPORTED_PERCENTILES)
    ).drop("sketch")


def estimate_threshold(sketches: DataFrame, percent: int = 90) -> float | None:
    """Estimate a percentile across all days, or return ``None`` if there are no distances."""
    merged = DistanceSketches.merge(sketches)
    return merged.select(*sketch_percentiles("sketch", [percent])).first()[0]


def filter_above_threshold(trips: DataFrame, threshold: float | None) -> DataFrame:
    """Keep trips whose distance is strictly above ``threshold``, adding it as a column."""
    threshold_col = F.lit(threshold).cast("double")
    return trips.filter(distance_exceeds(threshold_col)).withColumn(
        "threshold", threshold_col
    )


def estimate_percentiles_by_horizon(sketches: DataFrame) -> DataFrame:
    """Estimate percentiles per week (from Monday), month, year and all time (from the first day)."""
    period_starts = {unit: F.trunc("day", unit) for unit in ("week", "month", "year")}
    period_starts["all"] = F.lit(None).cast("date")
    periods = [
        F.struct(F.lit(h).alias("horizon"), s.alias("start"))
        for h, s in period_starts.items()
    ]
    exploded = _drop_empty_sketches(sketches).select("*", F.inline(F.array(*periods)))
    return DistanceSketches.merge(exploded, "horizon", "start").select(
        "horizon",
        F.coalesce("start", "first_day").alias("period_start"),
        "num_distances",
        *sketch_percentiles("sketch", REPORTED_PERCENTILES),
    )


def rolling_percentile(
    sketches: DataFrame, window_days: int = 30, percent: int = 90
) -> DataFrame:
    """Estimate a percentile over the trailing ``window_days`` ending on each day with distances."""
    window_ends = F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
    exploded = _drop_empty_sketches(sketches).withColumn("window_end", window_ends)
    return (
        DistanceSketches.merge(exploded, "window_end")
        .filter(F.col("last_day") == F.col("window_end"))
        .select(
            F.col("window_end").alias("day"),
            "num_days",
            "num_distances",
            *sketch_percentiles("sketch", [percent]),
        )
    )


def estimate_monthly_cdf(
    sketches: DataFrame, limits_miles: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Estimate the share of distances at or below each limit, per month."""
    limits = F.lit(list(limits_miles))
    shares = F.kll_sketch_get_rank_double("sketch", limits.cast("array<double>"))
    return (
        DistanceSketches.merge(
            _drop_empty_sketches(sketches), month_of("day").alias("pickup_month")
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(limits, shares)).alias("limit_miles", "share"),
        )
        .select("pickup_month", "limit_miles", "num_distances", "share")
    )


def estimate_fare_percentiles_by_zone(trips: DataFrame) -> DataFrame:
    """Estimate fare percentiles per pickup zone. Only sketches are shuffled, not trip rows."""
    return (
        trips.filter(fare().isNotNull())
        .groupBy("pulocationid")
        .agg(F.count("*").alias("num_fares"), build_sketch(fare()).alias("sketch"))
        .select(
            "pulocationid",
            "num_fares",
            *sketch_percentiles("sketch", REPORTED_PERCENTILES),
        )
    )


def _build_snapshot_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    return DistanceSketches.in_scratch(read_snapshot(spark, data_dir, "trips")).read()


def trip_distance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a distance sketch per pickup day and read each day's percentiles from it."""
    return daily_percentiles(_build_snapshot_sketches(spark, data_dir))


def trips_over_p90_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips above the 90th distance percentile of the merged daily sketches."""
    trips = read_snapshot(spark, data_dir, "trips").select(*TRIP_COLUMNS)
    return filter_above_threshold(
        trips, estimate_threshold(_build_snapshot_sketches(spark, data_dir))
    )


def distance_percentiles_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, monthly, yearly and all-time distance percentiles from daily sketches."""
    return estimate_percentiles_by_horizon(_build_snapshot_sketches(spark, data_dir))


def rolling_distance_p90(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Estimate the 90th distance percentile over a trailing window from daily sketches."""
    return rolling_percentile(_build_snapshot_sketches(spark, data_dir), window_days)


def distance_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly share of trips within 1, 2, 5, 10 and 20 miles from daily sketches."""
    return estimate_monthly_cdf(_build_snapshot_sketches(spark, data_dir))


def zone_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper fare percentiles per pickup zone, which are robust to outliers."""
    return estimate_fare_percentiles_by_zone(read_snapshot(spark, data_dir, "trips"))
