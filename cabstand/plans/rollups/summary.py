"""Passenger and fare statistics per pickup zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.times import day_of, wall_clock
from cabstand.functions.trips import fare, pickup_day
from cabstand.plans.rollups.stored import DailyRollup
from cabstand.session import create_scratch_folder
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.trip_table import TripTable
from cabstand.sources.warehouse import Warehouse

_STATISTICS = (
    "try_divide(total_passengers, num_passenger_counts) AS avg_passenger_count",
    "min_passenger_count",
    "max_passenger_count",
    "try_divide(total_fare, num_fares) AS avg_fare_amount",
    "min_fare_amount",
    "max_fare_amount",
    "num_trips",
)
PUBLIC_COLUMNS = ("pulocationid", "day", *_STATISTICS)


def _partial_aggregates() -> list[Column]:
    return [
        F.sum("passenger_count").alias("total_passengers"),
        F.count("passenger_count").alias("num_passenger_counts"),
        F.min("passenger_count").alias("min_passenger_count"),
        F.max("passenger_count").alias("max_passenger_count"),
        F.sum(fare()).alias("total_fare"),
        F.count(fare()).alias("num_fares"),
        F.min(fare()).alias("min_fare_amount"),
        F.max(fare()).alias("max_fare_amount"),
        F.count("*").alias("num_trips"),
    ]


def final_statistics() -> list[Column]:
    """Derive the final statistics from partial aggregates. Null and NaN values are ignored."""
    return [F.expr(statistic) for statistic in _STATISTICS]


class DailySummary(DailyRollup):
    """Passenger and fare statistics per pickup day and zone; null zones form a separate group."""

    name = "pickup_location_daily_summary"
    keys = ("day", "pulocationid")
    schema = (
        "day date, pulocationid bigint, "
        "total_passengers bigint, num_passenger_counts bigint, "
        "min_passenger_count int, max_passenger_count int, "
        "total_fare double, num_fares bigint, min_fare_amount double, max_fare_amount double, "
        "num_trips bigint, first_inserted_at timestamp_ntz, last_inserted_at timestamp_ntz"
    )

    @staticmethod
    def summarize(trips: DataFrame) -> DataFrame:
        return trips.groupBy(pickup_day(), "pulocationid").agg(
            *_partial_aggregates(),
            F.min("inserted_at").alias("first_inserted_at"),
            F.max("inserted_at").alias("last_inserted_at"),
        )

    @staticmethod
    def merge(df: DataFrame, *keys: Column | str) -> DataFrame:
        sum_cols = (
            "total_passengers",
            "num_passenger_counts",
            "total_fare",
            "num_fares",
            "num_trips",
        )
        min_cols = ("min_passenger_count", "min_fare_amount", "first_inserted_at")
        max_cols = ("max_passenger_count", "max_fare_amount", "last_inserted_at")
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            *[F.min(name).alias(name) for name in min_cols],
            *[F.max(name).alias(name) for name in max_cols],
            F.count("day").alias("active_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )


def compute_daily_statistics(
    summary: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return :class:`DailySummary` rows with averages in place of sums and counts."""
    return summary.select("pulocationid", "day", *final_statistics(), *extra_cols)


def compute_all_time_statistics(summary: DataFrame) -> DataFrame:
    """Merge a :class:`DailySummary` across all days per zone, weighting every trip equally."""
    merged = DailySummary.merge(summary, "pulocationid")
    return merged.select(
        "pulocationid", *final_statistics(), "active_days", "first_day", "last_day"
    )


def compute_hourly_statistics(trips: DataFrame) -> DataFrame:
    """Compute statistics and share of zone trips per zone, weekday (1 is Monday) and hour."""
    weekday = (F.weekday(day_of("pickup_datetime")) + 1).alias("pickup_weekday")
    hour = F.hour("pickup_datetime").alias("pickup_hour")
    share = F.col("num_trips") / F.sum("num_trips").over(
        Window.partitionBy("pulocationid")
    )
    hourly_aggregates = trips.groupBy("pulocationid", weekday, hour).agg(
        *_partial_aggregates()
    )
    return hourly_aggregates.select(
        "pulocationid",
        "pickup_weekday",
        "pickup_hour",
        *final_statistics(),
        share.alias("zone_share"),
    )


def pickup_location_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily passenger and fare statistics per pickup zone and read them back."""
    summary = DailySummary.in_scratch(read_snapshot(spark, data_dir, "trips"))
    return compute_daily_statistics(summary.read())


def pickup_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time passenger and fare statistics per pickup zone from the daily rollup."""
    summary = DailySummary.in_scratch(read_snapshot(spark, data_dir, "trips"))
    return compute_all_time_statistics(summary.read())


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger and fare statistics per pickup zone for each hour of the week."""
    return compute_hourly_statistics(read_snapshot(spark, data_dir, "trips"))


def late_data_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = datetime(2023, 3, 15)
) -> DataFrame:
    """Build the summary as of ``last_refresh``, apply late data and label each group's change."""
    trips = read_snapshot(spark, data_dir, "trips")
    cutoff = wall_clock(last_refresh)
    summary = DailySummary(Warehouse(spark, create_scratch_folder(spark, "late-data")))
    trip_table = TripTable(summary.warehouse, followers=[summary.name])
    is_before_cutoff = F.col("inserted_at") < cutoff
    for batch in (trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)):
        with trip_table.warehouse.change() as txn:
            trip_table.append(txn, batch)
        summary.refresh(trip_table)
    change_kind = (
        F.when(F.col("last_inserted_at") < cutoff, "unchanged")
        .when(F.col("first_inserted_at") < cutoff, "updated")
        .otherwise("inserted")
    )
    return compute_daily_statistics(summary.read(), change_kind.alias("change_kind"))
