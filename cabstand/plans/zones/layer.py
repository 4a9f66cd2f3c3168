"""The zone layer: *shapes* (``objectid``, ``locationid``, ``outline``) in EPSG:2263 feet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.evaluation import with_pushdown_barrier
from cabstand.functions.projection import EPSG_2263
from cabstand.operators.spatial import ShapeIndex
from cabstand.plans.zones.directory import CORE_SERVICE_ZONE, filter_by_service_zone
from cabstand.sources.snapshots import read_snapshot
from cabstand.sources.zone_files import shapes_from_wkt

_RING_KEY = ("objectid", "polygon_no", "ring_no")


def read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all zone shapes from ``data_dir`` and parse their WKT."""
    return shapes_from_wkt(read_snapshot(spark, data_dir, "zone_shapes"))


def _explode_with_position(
    df: DataFrame, array_col: str, pos_col: str, item_col: str
) -> DataFrame:
    """Explode ``array_col`` into ``item_col``, with the 1-based position in ``pos_col``."""
    return (
        df.withColumn(array_col, with_pushdown_barrier(F.col(array_col)))
        .select("*", F.posexplode(array_col).alias(pos_col, item_col))
        .withColumn(pos_col, F.col(pos_col) + 1)
        .drop(array_col)
    )


def _explode_rings(shapes: DataFrame) -> DataFrame:
    polygons = _explode_with_position(shapes, "outline", "polygon_no", "polygon")
    return _explode_with_position(polygons, "polygon", "ring_no", "ring")


def extract_shape_edges(shapes: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive vertices, numbered in source order.

    Ring 1 is the exterior ring.
    """
    end_vertices = F.slice("ring", 2, F.size("ring"))
    edges = F.transform(
        end_vertices,
        lambda end, i: F.struct(F.col("ring")[i].alias("start"), end.alias("end")),
    )
    start = F.col("edge.start")
    end = F.col("edge.end")
    return _explode_with_position(
        _explode_rings(shapes).withColumn("edges", edges), "edges", "edge_no", "edge"
    ).select(
        *_RING_KEY,
        "edge_no",
        "locationid",
        start[0].alias("x1"),
        start[1].alias("y1"),
        end[0].alias("x2"),
        end[1].alias("y2"),
    )


def build_lon_lat_index(shapes: DataFrame) -> ShapeIndex:
    """Build a spatial index for longitude/latitude points. Only the vertices are reprojected."""
    reprojected = {}
    for x, y in (("x1", "y1"), ("x2", "y2")):
        reprojected[x], reprojected[y] = EPSG_2263.to_degrees(F.col(x), F.col(y))
    return ShapeIndex(extract_shape_edges(shapes).withColumns(reprojected))


def build_service_zone_index(
    shapes: DataFrame, zone_lookup: DataFrame, service_zone: str = CORE_SERVICE_ZONE
) -> ShapeIndex:
    """Index the shapes of one service zone with :func:`build_lon_lat_index`."""
    zones = filter_by_service_zone(zone_lookup, service_zone)
    return build_lon_lat_index(shapes.join(zones, "locationid", "left_semi"))


def read_core_zone_index(spark: SparkSession, data_dir: str) -> ShapeIndex:
    """Build the core service zone index from ``data_dir``, used to filter coordinate trips."""
    zone_lookup = read_snapshot(spark, data_dir, "zone_lookup")
    return build_service_zone_index(read_shapes(spark, data_dir), zone_lookup)


def extract_service_zone_vertices(
    shapes: DataFrame, zone_lookup: DataFrame, service_zone: str = CORE_SERVICE_ZONE
) -> DataFrame:
    """Return every source vertex of one service zone's shapes in degrees, with zone names."""
    named_shapes = shapes.join(
        filter_by_service_zone(zone_lookup, service_zone), "locationid"
    )
    longitude, latitude = EPSG_2263.to_degrees(F.col("vertex")[0], F.col("vertex")[1])
    return _explode_with_position(
        _explode_rings(named_shapes), "ring", "vertex_no", "vertex"
    ).select(
        *_RING_KEY,
        "vertex_no",
        "locationid",
        "borough",
        "zone_name",
        longitude.alias("longitude"),
        latitude.alias("latitude"),
    )


def measure_shapes(shapes: DataFrame) -> DataFrame:
    """Compute each shape's polygon, hole and edge counts, bounding box, area and perimeter.

    The area excludes holes; the perimeter includes all rings.
    """
    ring = F.col("ring")
    # Use the ring's first vertex as the origin to keep the shoelace formula's products small.
    centred = F.transform(ring, lambda v: F.array(v[0] - ring[0][0], v[1] - ring[0][1]))

    def sum_over_edges(term: Callable[[Column, Column], Column]) -> Column:
        terms = F.zip_with("centred", F.slice("centred", 2, F.size(ring)), term)
        return F.aggregate(F.array_compact(terms), F.lit(0.0), lambda acc, x: acc + x)

    area = F.abs(sum_over_edges(lambda a, b: a[0] * b[1] - b[0] * a[1])) / 2
    perimeter = sum_over_edges(lambda a, b: F.hypot(b[0] - a[0], b[1] - a[1]))
    xs = F.transform(ring, lambda v: v[0])
    ys = F.transform(ring, lambda v: v[1])
    is_hole = F.col("ring_no") > 1
    return (
        _explode_rings(shapes)
        .withColumn("centred", centred)
        .groupBy("objectid", "locationid")
        .agg(
            F.max("polygon_no").alias("num_polygons"),
            F.count_if(is_hole).cast("int").alias("num_holes"),
            F.sum(F.size(ring) - 1).cast("int").alias("num_edges"),
            F.min(F.array_min(xs)).alias("min_x"),
            F.min(F.array_min(ys)).alias("min_y"),
            F.max(F.array_max(xs)).alias("max_x"),
            F.max(F.array_max(ys)).alias("max_y"),
            F.sum(F.when(is_hole, -1).otherwise(1) * area).alias("area_sq_ft"),
            F.sum(perimeter).alias("perimeter_ft"),
        )
    )


def prepare_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core service zone's boundaries in longitude/latitude, one row per vertex."""
    zone_lookup = read_snapshot(spark, data_dir, "zone_lookup")
    return extract_service_zone_vertices(read_shapes(spark, data_dir), zone_lookup)


def zone_shape_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shape's size and structure to catch bad geometry before matching trips."""
    return measure_shapes(read_shapes(spark, data_dir))
