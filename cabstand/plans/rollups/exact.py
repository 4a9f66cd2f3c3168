"""Exact distance percentiles, which are deterministic and serve as a baseline for the sketches.

Uses the nearest-rank method: the smallest observed distance with at least the given share of
values at or below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.functions.times import month_of
from cabstand.functions.trips import (
    distance,
    fare,
    distance_exceeds,
    pickup_day,
    pickup_month,
)
from cabstand.operators.lookup import Lookup
from cabstand.operators.percentiles import exact_percentiles, value_counts
from cabstand.plans.rollups.sketches import REPORTED_PERCENTILES, filter_above_threshold
from cabstand.plans.rollups.stored import DailyRollup
from cabstand.plans.zones.directory import with_pickup_zone
from cabstand.schemas import TRIP_COLUMNS
from cabstand.sources.snapshots import read_normalized, read_snapshot
from cabstand.sources.tables import PickupTable


class DistanceCounts(DailyRollup):
    """Frequency table of trip distances per pickup day."""

    name = "trip_distance_counts_daily"
    keys = ("day", "value")
    schema = "day date, value double, occurrences bigint"
    # With unrounded distances, this table can have as many rows as the trip table.
    table_type = PickupTable

    @staticmethod
    def summarize(trips: DataFrame) -> DataFrame:
        return value_counts(trips, [pickup_day()], distance())

    @staticmethod
    def merge(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("occurrences").alias("occurrences"))


def compute_monthly_percentiles(daily_counts: DataFrame) -> DataFrame:
    """Compute exact monthly percentiles from :class:`DistanceCounts` rows."""
    counts = DistanceCounts.merge(
        daily_counts, month_of("day").alias("pickup_month"), "value"
    )
    return exact_percentiles(counts, ["pickup_month"], REPORTED_PERCENTILES).select(
        "pickup_month",
        F.col("num_values").alias("num_distances"),
        "num_distinct",
        *[f"p{percent}" for percent in REPORTED_PERCENTILES],
        "num_over_p90",
    )


def compute_exact_threshold(trips: DataFrame, percent: int = 90) -> float | None:
    """Return the exact percentile of all distances, or ``None`` if there are no distances."""
    counts = value_counts(trips, [], distance())
    return exact_percentiles(counts, [], [percent]).first()[f"p{percent}"]


def filter_above_group_percentile(
    trips: DataFrame, group_col: str, percent: int = 90
) -> DataFrame:
    """Keep trips strictly above their group's distance percentile, adding it as ``threshold``."""
    percentiles = exact_percentiles(
        value_counts(trips, [group_col], distance()), [group_col], [percent]
    )
    thresholds = Lookup(
        percentiles.select(group_col, F.col(f"p{percent}").alias("threshold"))
    )
    return thresholds.attach(trips, {group_col: F.col(group_col)}).filter(
        distance_exceeds(F.col("threshold"))
    )


def compute_long_trip_shares(
    trips: DataFrame, zone_lookup: DataFrame, percent: int = 90
) -> DataFrame:
    """Compute count, share and total fare of trips above the citywide percentile by pickup zone."""
    is_long = distance_exceeds(F.lit(compute_exact_threshold(trips, percent)))
    zone_totals = (
        trips.filter(distance().isNotNull())
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("num_trips"),
            F.count_if(is_long).alias("long_trips"),
            null_to_zero(F.sum(F.when(is_long, fare()))).alias("long_fare"),
        )
    )
    return with_pickup_zone(zone_totals, zone_lookup).select(
        "pulocationid",
        "borough",
        "zone_name",
        "num_trips",
        "long_trips",
        (F.col("long_trips") / F.col("num_trips")).alias("long_share"),
        "long_fare",
    )


def distance_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly distance percentiles from a stored daily frequency table."""
    counts = DistanceCounts.in_scratch(read_snapshot(spark, data_dir, "trips"))
    return compute_monthly_percentiles(counts.read())


def trips_over_p90_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips above the exact 90th distance percentile."""
    trips = read_snapshot(spark, data_dir, "trips").select(*TRIP_COLUMNS)
    return filter_above_threshold(trips, compute_exact_threshold(trips))


def trips_over_p90_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips from any era above the 90th distance percentile of their monthly file."""
    trips = read_normalized(spark, data_dir).select(
        "source_file",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
    )
    return filter_above_group_percentile(trips, "source_file")


def trips_over_p90_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trips above the exact 90th distance percentile of their pickup month."""
    trips = read_snapshot(spark, data_dir, "trips").select(
        pickup_month(), *TRIP_COLUMNS
    )
    return filter_above_group_percentile(trips, "pickup_month")


def long_trip_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the longest 10% of trips and their fare revenue by pickup zone."""
    trips = read_snapshot(spark, data_dir, "trips")
    return compute_long_trip_shares(
        trips, read_snapshot(spark, data_dir, "zone_lookup")
    )
