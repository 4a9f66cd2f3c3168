"""Demand and fare reports over time, by zone, by borough and across schema eras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.functions.times import month_of
from cabstand.functions.trips import distance, fare, pickup_day, pickup_month
from cabstand.operators.stacking import union_by_name
from cabstand.plans.ingest.staging import DEFAULT_BOUNDS, PickupBounds
from cabstand.plans.zones.directory import (
    TRIP_ENDS,
    ZoneIds,
    with_pickup_zone,
    filter_by_service_zone,
)
from cabstand.plans.zones.layer import read_shapes, build_service_zone_index
from cabstand.plans.zones.matching import with_containing_shapes
from cabstand.schemas import ROUTE_COLUMNS
from cabstand.session import materialize_with_metrics
from cabstand.sources.eras import COORDINATE_ERAS, ERA_ZONED
from cabstand.sources.snapshots import read_normalized, read_snapshot


def compute_borough_totals(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Roll up trips by month and pickup borough; ``level`` is 'borough', 'month' or 'total'."""
    zone_totals = trips.groupBy(pickup_month(), "pulocationid").agg(
        F.count("*").alias("num_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        F.sum(fare()).alias("total_fare"),
        F.count(fare()).alias("num_fares"),
    )

    def aggregate_level(df: DataFrame, level: str, *keys: str) -> DataFrame:
        measures = ("num_trips", "total_passengers", "total_fare", "num_fares")
        sums = [F.sum(name).alias(name) for name in measures]
        return df.groupBy(*keys).agg(F.lit(level).alias("level"), *sums)

    boroughs = aggregate_level(
        with_pickup_zone(zone_totals, zone_lookup), "borough", "pickup_month", "borough"
    )
    levels = [
        boroughs,
        aggregate_level(boroughs, "month", "pickup_month"),
        aggregate_level(boroughs, "total"),
    ]
    return union_by_name(levels).select(
        "level",
        "pickup_month",
        "borough",
        null_to_zero("num_trips").alias("num_trips"),
        "total_passengers",
        "total_fare",
        F.try_divide("total_fare", "num_fares").alias("avg_fare_amount"),
    )


def busiest_zones(
    trips: DataFrame, zone_lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` pickup zones by trip count, breaking ties by lowest zone ID."""
    month_window = Window.partitionBy("pickup_month")
    num_trips = F.col("num_trips")
    ranked = (
        trips.filter(F.isnotnull("pulocationid"))
        .groupBy(pickup_month(), "pulocationid")
        .agg(F.count("*").alias("num_trips"))
        .withColumn("share", num_trips / F.sum(num_trips).over(month_window))
        .withColumn(
            "place",
            F.row_number().over(month_window.orderBy(num_trips.desc(), "pulocationid")),
        )
        .filter(F.col("place") <= top_n)
    )
    return with_pickup_zone(ranked, zone_lookup).select(
        "pickup_month", "place", "pulocationid", "zone_name", num_trips, "share"
    )


def daily_series(trips: DataFrame) -> DataFrame:
    """Return daily pickup counts per zone, with a 7-day average and week-over-week change.

    Missing days are zero-filled in months that have trips. Months that were never loaded are
    treated as unknown: they have no rows and are excluded from ``avg_trips_7d`` and ``week_change``.
    """
    counts, metrics = materialize_with_metrics(
        trips.groupBy("pulocationid", pickup_day()).agg(
            F.count("*").alias("num_trips")
        ),
        months=F.collect_set(month_of("day")),
    )
    zone_days = (
        counts.select("pulocationid")
        .dropna()
        .distinct()
        .withColumn("month", F.explode(F.lit(metrics["months"]).cast("array<date>")))
        .select(
            "pulocationid",
            F.explode(F.sequence("month", F.last_day("month"))).alias("day"),
        )
    )
    zone_window = Window.partitionBy("pulocationid").orderBy(F.unix_date("day"))
    num_trips = F.col("num_trips")
    return (
        zone_days.join(counts, ["pulocationid", "day"], "left")
        .fillna(0, "num_trips")
        .withColumn(
            "avg_trips_7d", F.avg(num_trips).over(zone_window.rangeBetween(-6, 0))
        )
        .withColumn(
            "week_change",
            num_trips - F.sum(num_trips).over(zone_window.rangeBetween(-7, -7)),
        )
    )


def compute_core_zone_trend(
    coordinate_trips: DataFrame,
    zoned_trips: DataFrame,
    shapes: DataFrame,
    zone_lookup: DataFrame,
    bounds: PickupBounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Aggregate trips that start and end in the core service zone by year, counting each once.

    The trip table is not comparable across years: before 2011 it contains only core zone trips,
    some duplicated by overlapping shapes, and from 2011 on it covers the whole city.
    """
    in_bounds = bounds.contain(F.col("pickup_datetime"))
    spatial_index = build_service_zone_index(shapes, zone_lookup)
    matched_by_shape = coordinate_trips.filter(in_bounds)
    for end in TRIP_ENDS:
        matched_by_shape = with_containing_shapes(
            matched_by_shape, spatial_index, end
        ).filter(F.size(f"{end}_shapes") > 0)
    matched_by_id = (
        ZoneIds(filter_by_service_zone(zone_lookup))
        .flag_unlisted(zoned_trips.filter(in_bounds).dropna(subset=ROUTE_COLUMNS))
        .filter(~F.col("has_unlisted_zone"))
    )
    return (
        union_by_name([matched_by_shape, matched_by_id])
        .groupBy(F.year("pickup_datetime").alias("pickup_year"))
        .agg(
            F.count("*").alias("num_trips"),
            F.avg(fare()).alias("avg_fare_amount"),
            F.avg(distance()).alias("avg_trip_distance"),
        )
    )


def borough_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips, passengers and fares by month and pickup borough, with monthly and grand totals."""
    trips = read_snapshot(spark, data_dir, "trips")
    return compute_borough_totals(trips, read_snapshot(spark, data_dir, "zone_lookup"))


def busiest_zones_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones of each month, with their names and trip shares."""
    trips = read_snapshot(spark, data_dir, "trips")
    return busiest_zones(trips, read_snapshot(spark, data_dir, "zone_lookup"))


def zone_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series of pickups per zone for charts and alerts."""
    return daily_series(read_snapshot(spark, data_dir, "trips"))


def yearly_trend_across_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trip, fare and distance metrics that are comparable across all three eras."""
    return compute_core_zone_trend(
        read_normalized(spark, data_dir, COORDINATE_ERAS),
        read_normalized(spark, data_dir, [ERA_ZONED]),
        read_shapes(spark, data_dir),
        read_snapshot(spark, data_dir, "zone_lookup"),
    )
