"""Data quality audits of the stored trips, covering issues that load validation does not catch."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.evaluation import with_pushdown_barrier
from cabstand.functions.times import day_of
from cabstand.functions.trips import (
    distance,
    exact_duration_seconds,
    fare,
    fingerprint,
    pickup_month,
)
from cabstand.schemas import ROUTE_COLUMNS, TRIP_COLUMNS
from cabstand.sources.snapshots import read_snapshot

# Equivalent to a speed of 100 mph.
_MIN_SECONDS_PER_MILE = 36

# HyperLogLog sketches with 2**16 registers have a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16


def count_implausible_by_month(trips: DataFrame) -> DataFrame:
    """Count implausible trips per month and check, and average the fare with and without them."""
    seconds = exact_duration_seconds()
    flags = {
        "bad_duration": F.col("dropoff_datetime") <= F.col("pickup_datetime"),
        "bad_distance": distance() <= 0,
        "negative_fare": fare() < 0,
        "no_passengers": F.col("passenger_count") <= 0,
        "too_fast": (seconds > 0) & (seconds < distance() * _MIN_SECONDS_PER_MILE),
    }
    is_flagged = reduce(operator.or_, map(F.col, flags)).eqNullSafe(True)
    return (
        trips.withColumns(flags)
        .groupBy(pickup_month())
        .agg(
            F.count("*").alias("num_trips"),
            *[F.count_if(name).alias(name) for name in flags],
            F.count_if(is_flagged).alias("num_flagged"),
            F.avg(fare()).alias("avg_fare_all"),
            F.avg(F.when(~is_flagged, fare())).alias("avg_fare_plausible"),
        )
    )


def _estimate_distinct(col_name: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col_name, _HLL_LG_CONFIG_K))


def estimate_distinct_by_month(trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips and routes per month, without shuffling trip rows."""
    # Hash before aggregating: inside the aggregate, the hashes would be interpreted without codegen.
    return (
        trips.withColumn("trip", with_pushdown_barrier(fingerprint(*TRIP_COLUMNS)))
        .withColumn("route", with_pushdown_barrier(fingerprint(*ROUTE_COLUMNS)))
        .groupBy(pickup_month())
        .agg(
            F.count("*").alias("num_rows"),
            _estimate_distinct("trip").alias("distinct_trips"),
            _estimate_distinct("route").alias("distinct_routes"),
        )
    )


def arrival_lags(trips: DataFrame) -> DataFrame:
    """Summarize pickup-to-insert lag in days per insert date. A lag over one day counts as late."""
    insert_date = day_of("inserted_at")
    lag_days = F.col("lag")
    num_rows = F.col("count")
    # Each window partition has one row per pickup day, regardless of trip volume.
    date_window = Window.partitionBy("insert_date")
    reaches_p90 = (
        F.sum(num_rows).over(date_window.orderBy(lag_days)) * 10
        >= F.sum(num_rows).over(date_window) * 9
    )
    return (
        trips.groupBy(
            insert_date.alias("insert_date"),
            F.datediff(insert_date, day_of("pickup_datetime")).alias("lag"),
        )
        .count()
        .withColumn("reaches_p90", reaches_p90)
        .groupBy("insert_date")
        .agg(
            F.sum(num_rows).alias("num_rows"),
            F.sum(F.when(lag_days > 1, num_rows).otherwise(0)).alias("late_rows"),
            F.count("*").alias("days_touched"),
            F.min(F.when(F.col("reaches_p90"), lag_days)).alias("p90_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def audit_zone_keys(
    zone_lookup: DataFrame, shapes: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return zones flagged 'no_shape', 'several_shapes' or 'not_in_lookup', with trip counts."""
    num_shapes = F.col("num_shapes")
    problems = F.array(
        F.when(num_shapes.isNull(), "no_shape"),
        F.when(F.isnull("is_listed"), "not_in_lookup"),
        F.when(num_shapes > 1, "several_shapes"),
    )
    zone_trip_counts = (
        trips.groupBy(*ROUTE_COLUMNS)
        .count()
        .withColumn("locationid", F.explode(F.array_distinct(F.array(*ROUTE_COLUMNS))))
        .groupBy("locationid")
        .agg(F.sum("count").alias("num_trips"))
    )
    return (
        shapes.filter(F.isnotnull("locationid"))
        .groupBy("locationid")
        .agg(F.count("*").alias("num_shapes"))
        .join(zone_lookup.withColumn("is_listed", F.lit(True)), "locationid", "full")
        .select(
            "locationid",
            F.explode(F.array_compact(problems)).alias("problem"),
            num_shapes,
        )
        .join(zone_trip_counts, "locationid", "left")
        .fillna(0, ["num_shapes", "num_trips"])
    )


def implausible_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored trips with implausible values and report their effect on the average fare."""
    return count_implausible_by_month(read_snapshot(spark, data_dir, "trips"))


def distinct_trips_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per month as a cheap check for duplicate loads.

    A month that was loaded twice has far more rows than distinct trips.
    """
    return estimate_distinct_by_month(read_snapshot(spark, data_dir, "trips"))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of each day's inserts and how many rollup days they invalidate."""
    return arrival_lags(read_snapshot(spark, data_dir, "trips"))


def zone_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key mismatches between the zone lookup and shape layer, with affected trip counts."""
    table_names = ("zone_lookup", "zone_shapes", "trips")
    return audit_zone_keys(
        *[read_snapshot(spark, data_dir, name) for name in table_names]
    )
