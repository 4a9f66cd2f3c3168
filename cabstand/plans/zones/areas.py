"""Connected components of adjacent zones and of grid cells with high pickup density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.operators.graphs import connected_components
from cabstand.plans.zones.layer import read_shapes, extract_shape_edges
from cabstand.schemas import ROUTE_COLUMNS
from cabstand.session import materialize, materialize_with_metrics
from cabstand.sources.eras import COORDINATE_ERAS
from cabstand.sources.snapshots import read_normalized, read_snapshot

# Points outside this bounding box (in degrees) are GPS errors.
_CITY_LONGITUDES = (-75, -73)
_CITY_LATITUDES = (40, 42)

# A cell's node id is x * _CELL_COLUMN_STRIDE + y, so that node ids sort by x, then y.
_CELL_COLUMN_STRIDE = 1_000_000
_FORWARD_NEIGHBOUR_OFFSETS = (
    1,
    _CELL_COLUMN_STRIDE - 1,
    _CELL_COLUMN_STRIDE,
    _CELL_COLUMN_STRIDE + 1,
)


def find_service_areas(shapes: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Group the zones of each service zone into areas connected by shared edges.

    ``area_id`` is the smallest zone id in the area.
    """
    service_zones = zone_lookup.select("locationid", "service_zone").dropna()
    endpoints = F.array("x1", "y1"), F.array("x2", "y2")
    borders = (
        extract_shape_edges(shapes)
        .join(service_zones, "locationid")
        .select(
            *service_zones.columns,
            F.least(*endpoints).alias("a"),
            F.greatest(*endpoints).alias("b"),
        )
        .distinct()
    )
    # Link each zone to the minimum zone id on the same edge to avoid enumerating all pairs.
    min_zone_id = F.min("locationid").over(Window.partitionBy("service_zone", "a", "b"))
    graph_edges = borders.select(
        F.col("locationid").alias("source"), min_zone_id.alias("target")
    )
    nodes = service_zones.join(shapes, "locationid", "left_semi").withColumnRenamed(
        "locationid", "node"
    )
    return connected_components(nodes, graph_edges).toDF(
        "locationid", "service_zone", "area_id"
    )


def with_area_totals(areas: DataFrame, trips: DataFrame) -> DataFrame:
    """Add each area's zone count and the number of trips that start and end in it."""
    areas = materialize(areas)
    trip_counts = (
        trips.groupBy(*ROUTE_COLUMNS)
        .count()
        .join(
            areas.select(F.col("locationid").alias("pulocationid"), "area_id"),
            "pulocationid",
        )
        .join(
            areas.select(F.col("locationid").alias("dolocationid"), "area_id"),
            ["dolocationid", "area_id"],
        )
        .groupBy("area_id")
        .agg(F.sum("count").alias("area_trips"))
    )
    zone_counts = areas.groupBy("area_id").agg(F.count("*").alias("area_zones"))
    return (
        areas.join(zone_counts, "area_id")
        .join(trip_counts, "area_id", "left")
        .select(
            *areas.columns, "area_zones", null_to_zero("area_trips").alias("area_trips")
        )
    )


def _to_cell_index(degrees: Column) -> Column:
    """Convert a coordinate to its grid cell index.

    Rounding to microdegrees first stops floating-point error from moving a boundary value such
    as 40.7 into the adjacent cell.
    """
    microdegrees = F.signum(degrees) * F.floor(F.abs(degrees) * 1e6 + 0.5)
    return F.floor(microdegrees / 1000)


def find_hotspots(
    trips: DataFrame, min_pickups: int = 3, share_denominator: int = 4000
) -> DataFrame:
    """Cluster dense 0.001-degree grid cells that share a side or a corner.

    A dense cell has at least ``min_pickups`` pickups and at least ``1 / share_denominator`` of all
    pickups, so there are at most ``share_denominator`` dense cells. Each cluster is identified by
    its westernmost cell, with ties going to the southernmost.
    """
    longitude = F.col("pickup_longitude")
    latitude = F.col("pickup_latitude")
    cells, metrics = materialize_with_metrics(
        trips.filter(
            longitude.between(*_CITY_LONGITUDES) & latitude.between(*_CITY_LATITUDES)
        )
        .groupBy(
            (
                _to_cell_index(longitude) * _CELL_COLUMN_STRIDE
                + _to_cell_index(latitude)
            ).alias("node")
        )
        .agg(
            F.count("*").alias("pickups"),
            F.sum(longitude).alias("longitude_sum"),
            F.sum(latitude).alias("latitude_sum"),
        ),
        pickups=null_to_zero(F.sum("pickups")),
    )
    pickups, node = F.col("pickups"), F.col("node")
    dense_cells = cells.filter(
        (pickups >= min_pickups) & (pickups * share_denominator >= metrics["pickups"])
    )
    neighbours = F.explode(
        F.array(*[node + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS])
    )
    graph_edges = dense_cells.select(
        node.alias("source"), neighbours.alias("target")
    ).join(dense_cells.select(node.alias("target")), "target")
    return (
        connected_components(dense_cells, graph_edges)
        .groupBy(
            F.floor(F.col("component") / _CELL_COLUMN_STRIDE)
            .cast("int")
            .alias("cell_x"),
            F.pmod("component", _CELL_COLUMN_STRIDE).cast("int").alias("cell_y"),
        )
        .agg(
            F.count("*").alias("num_cells"),
            F.sum(pickups).alias("num_pickups"),
            (F.sum("longitude_sum") / F.sum(pickups)).alias("longitude"),
            (F.sum("latitude_sum") / F.sum(pickups)).alias("latitude"),
        )
    )


def contiguous_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's contiguous service area, with its zone and intra-area trip counts."""
    zone_lookup = read_snapshot(spark, data_dir, "zone_lookup")
    areas = find_service_areas(read_shapes(spark, data_dir), zone_lookup)
    return with_area_totals(areas, read_snapshot(spark, data_dir, "trips"))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup hotspots for 2009 and 2010, regardless of zone boundaries."""
    return find_hotspots(read_normalized(spark, data_dir, COORDINATE_ERAS))
