"""Readers for the zone lookup table and zone geometries."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.functions.geometry import parse_geojson_polygons, parse_wkt_polygons

# Read coordinates as a JSON string because Polygon and MultiPolygon have different nesting depths.
_FEATURE_SCHEMA = (
    "properties map<string, string>, geometry struct<type: string, coordinates: string>"
)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup CSV with a header, mapping columns by position.

    Strings are preserved verbatim. Only an unquoted empty field is null; ``""``, ``NA`` and
    ``NULL`` are read as strings.
    """
    return spark.read.csv(
        path,
        schema=schemas.LOCATION,
        header=True,
        multiLine=True,
        escape='"',
        # Spark's default nullValue is the empty string, which would also turn quoted "" into null.
        nullValue=uuid4().hex,
        mode="FAILFAST",
    )


def shapes_from_wkt(zone_shapes: DataFrame) -> DataFrame:
    """Parse WKT shapes and return ``objectid``, ``locationid`` and ``outline``."""
    outline = parse_wkt_polygons(F.col("wkt")).alias("outline")
    return zone_shapes.select("objectid", "locationid", outline)


def _id_property(name: str) -> Column:
    matching_properties = F.map_filter(
        "properties", lambda key, _: F.lower(key) == name
    )
    return F.get(F.map_values(matching_properties), 0).cast("bigint").alias(name)


def read_geojson_shapes(
    spark: SparkSession, path: str, one_per_line: bool = False
) -> DataFrame:
    """Read GeoJSON features as ``objectid``, ``locationid`` and ``outline``.

    Each file contains one Feature or FeatureCollection, or one per line with ``one_per_line``,
    which makes it splittable. IDs may be numbers or strings; their keys are case-insensitive.
    """
    geojson_df = spark.read.json(
        path,
        schema=f"{_FEATURE_SCHEMA}, features array<struct<{_FEATURE_SCHEMA}>>",
        multiLine=not one_per_line,
        mode="FAILFAST",
    )
    features = F.coalesce("features", F.array(F.struct("properties", "geometry")))
    geometry = F.col("geometry")
    return geojson_df.select(F.inline(features)).select(
        _id_property("objectid"),
        _id_property("locationid"),
        parse_geojson_polygons(geometry["type"], geometry["coordinates"]).alias(
            "outline"
        ),
    )


def read_shape_file(spark: SparkSession, path: str) -> DataFrame:
    """Read shapes from GeoJSON or from Parquet with a ``wkt`` column, based on file extension."""
    if path.endswith((".json", ".geojson", ".geojsonl")):
        return read_geojson_shapes(spark, path, one_per_line=path.endswith(".geojsonl"))
    return shapes_from_wkt(spark.read.schema(schemas.ZONE_SHAPE).parquet(path))
