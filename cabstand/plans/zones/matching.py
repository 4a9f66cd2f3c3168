"""Spatial joins that assign zones to the coordinate-based trips of 2009 and 2010."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.projection import EPSG_2263
from cabstand.functions.trips import fare
from cabstand.operators.spatial import ShapeIndex
from cabstand.plans.zones.directory import TRIP_ENDS
from cabstand.plans.zones.layer import (
    build_lon_lat_index,
    read_shapes,
    extract_shape_edges,
)
from cabstand.sources.eras import COORDINATE_ERAS
from cabstand.sources.snapshots import read_normalized

MAX_SNAP_DISTANCE_FT = 500.0

# Treat zones that share the nearest vertex as equidistant despite floating-point error.
_SNAP_TIE_TOLERANCE_FT = 0.001


def with_containing_shapes(
    trips: DataFrame, index: ShapeIndex, *endpoints: str
) -> DataFrame:
    """Add ``pickup_shapes``, ``dropoff_shapes`` or both: the shapes containing each endpoint."""
    for endpoint in endpoints:
        trips = index.with_shapes(
            trips, f"{endpoint}_longitude", f"{endpoint}_latitude", f"{endpoint}_shapes"
        )
    return trips


def match_zones(trips: DataFrame, index: ShapeIndex) -> DataFrame:
    """Return one row per trip and matching pickup/drop-off shape pair, with their zone ids.

    This is an inner join: unmatched trips are dropped, and overlapping shapes duplicate trips.
    """
    for endpoint, zone_col in TRIP_ENDS.items():
        trips = (
            with_containing_shapes(trips, index, endpoint)
            .withColumn(zone_col, F.explode(f"{endpoint}_shapes.locationid"))
            .drop(f"{endpoint}_shapes")
        )
    return trips


def assign_zones(trips: DataFrame, index: ShapeIndex) -> DataFrame:
    """Add each endpoint's smallest matching zone id and match count, keeping one row per trip."""
    zone_ids = {
        zone_col: F.array_min(f"{endpoint}_shapes.locationid")
        for endpoint, zone_col in TRIP_ENDS.items()
    }
    match_counts = {
        f"{endpoint}_matches": F.size(f"{endpoint}_shapes") for endpoint in TRIP_ENDS
    }
    joined = with_containing_shapes(trips, index, *TRIP_ENDS)
    return joined.withColumns(zone_ids | match_counts).drop(
        "pickup_shapes", "dropoff_shapes"
    )


def count_pickups(trips: DataFrame, index: ShapeIndex) -> DataFrame:
    """Compute the pickup count and average fare per era and zone. A null zone means no match."""
    zone_id = F.explode_outer(F.array_distinct("pickup_shapes.locationid"))
    return (
        with_containing_shapes(trips, index, "pickup")
        .withColumn("locationid", zone_id)
        .groupBy("era", "locationid")
        .agg(F.count("*").alias("num_pickups"), F.avg(fare()).alias("avg_fare_amount"))
    )


def count_overlap_points(trips: DataFrame, index: ShapeIndex) -> DataFrame:
    """Count the pickup and drop-off points in the intersection of each pair of shapes."""

    def build_point(endpoint: str) -> Column:
        x = F.col(f"{endpoint}_longitude").alias("x")
        y = F.col(f"{endpoint}_latitude").alias("y")
        return F.struct(F.lit(endpoint == "pickup").alias("is_pickup"), x, y)

    points = trips.select(F.inline(F.array(*map(build_point, TRIP_ENDS))))
    # Pre-aggregate by shape set so that pairs are exploded once per overlap, not once per point.
    overlaps = (
        index.with_shapes(points, "x", "y", "shapes")
        .groupBy(F.when(F.size("shapes") > 1, F.sort_array("shapes")).alias("shapes"))
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    return (
        overlaps.withColumn("a", F.explode_outer("shapes"))
        .withColumn(
            "b",
            F.explode(F.filter("shapes", lambda b: b.objectid > F.col("a.objectid"))),
        )
        .groupBy(
            F.col("a.objectid").alias("objectid_a"),
            F.col("b.objectid").alias("objectid_b"),
            F.col("a.locationid").alias("locationid_a"),
            F.col("b.locationid").alias("locationid_b"),
        )
        .agg(
            F.sum("pickups").alias("num_pickups"),
            F.sum("dropoffs").alias("num_dropoffs"),
        )
    )


def snap_pickups(
    trips: DataFrame, shapes: DataFrame, max_distance_ft: float = MAX_SNAP_DISTANCE_FT
) -> DataFrame:
    """Return the nearest zone and distance for unmatched pickups within ``max_distance_ft``."""
    longitude = F.col("pickup_longitude")
    latitude = F.col("pickup_latitude")
    x, y = EPSG_2263.to_plane(longitude, latitude)
    points = trips.filter(
        longitude.between(-180, 180) & (latitude > -90) & (latitude < 90)
    ).select(
        "source_file",
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        x.alias("x"),
        y.alias("y"),
    )
    snapped = ShapeIndex(extract_shape_edges(shapes)).near_misses(
        points, "x", "y", max_distance_ft, _SNAP_TIE_TOLERANCE_FT
    )
    return snapped.drop("x", "y").withColumnRenamed("distance", "distance_ft")


def _read_zoned_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shapes(spark, data_dir).filter(F.col("locationid").isNotNull())


def assign_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coordinate trip exactly once, with at most one zone per endpoint, city-wide."""
    trips = read_normalized(spark, data_dir, COORDINATE_ERAS)
    return assign_zones(
        trips, build_lon_lat_index(_read_zoned_shapes(spark, data_dir))
    ).select(
        "source_file",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "pulocationid",
        "dolocationid",
        "pickup_matches",
        "dropoff_matches",
    )


def pickup_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 2009 and 2010 pickups across all zones, including those excluded from the load."""
    trips = read_normalized(spark, data_dir, COORDINATE_ERAS)
    return count_pickups(
        trips, build_lon_lat_index(_read_zoned_shapes(spark, data_dir))
    )


def overlapping_zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape overlaps that duplicate trips during the load, with their point counts."""
    trips = read_normalized(spark, data_dir, COORDINATE_ERAS)
    return count_overlap_points(
        trips, build_lon_lat_index(read_shapes(spark, data_dir))
    )


def snap_unmatched_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap unmatched pickups (e.g. in water or a polygon hole) to the nearest zone within 500 ft."""
    trips = read_normalized(spark, data_dir, COORDINATE_ERAS)
    return snap_pickups(trips, _read_zoned_shapes(spark, data_dir))
