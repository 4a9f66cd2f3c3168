"""Planar geometry on plain arrays and structs.

An *outline* has the nesting of GeoJSON MultiPolygon coordinates: polygons, their rings (the
outside first, then the holes), their vertices, and ``[x, y]``. An *edge* is a struct with the
fields ``x1``, ``y1``, ``x2`` and ``y2``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POLYGON_SCHEMA = "array<array<array<double>>>"


def parse_wkt_polygons(wkt: Column) -> Column:
    """The outline of a POLYGON or MULTIPOLYGON; null for empty and other geometries."""
    body = F.btrim(F.substr(wkt, F.instr(wkt, "(")), F.lit("() \t\r\n"))

    def vertex(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(r"\S+"), 0).cast("array<double>")

    def ring(text: Column) -> Column:
        return F.transform(F.split(text, ","), vertex)

    def polygon(text: Column) -> Column:
        return F.transform(F.split(text, r"\)\s*,\s*\("), ring)

    polygons = F.transform(F.split(body, r"\)\s*\)\s*,\s*\(\s*\("), polygon)
    return F.when(wkt.rlike(r"(?i)\A\s*(MULTI)?POLYGON[\sZM]*\("), polygons)


def parse_geojson_polygons(kind: Column, coordinates: Column) -> Column:
    """The outline of a Polygon or MultiPolygon whose coordinates are JSON text; else null."""
    return F.when(
        kind == "Polygon", F.array(F.from_json(coordinates, _POLYGON_SCHEMA))
    ).when(
        kind == "MultiPolygon", F.from_json(coordinates, f"array<{_POLYGON_SCHEMA}>")
    )


def normalize_edge(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """An edge with its lower end first.

    Neighbours write a shared border in opposite directions. Turning both alike makes them do
    the same arithmetic, so that no point falls between them.
    """

    def edge(*ends: Column) -> Column:
        return F.struct(
            *[end.alias(n) for end, n in zip(ends, ("x1", "y1", "x2", "y2"))]
        )

    return F.when(y1 <= y2, edge(x1, y1, x2, y2)).otherwise(edge(x2, y2, x1, y1))


def contains_point(edges: Column, beyond: Column, x: Column, y: Column) -> Column:
    """Whether a point is on one of the upward ``edges`` or has an odd number to its right.

    ``beyond`` counts further edges that are known to be to its right.
    """

    def crossings(count: Column, edge: Column) -> Column:
        side = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)
        between_ends = x.between(
            F.least(edge.x1, edge.x2), F.greatest(edge.x1, edge.x2)
        )
        return (
            F.when((y < edge.y1) | (y > edge.y2), count)
            .when((side > 0) & (y < edge.y2), count + 1)
            # Null marks a point on the border and survives all later additions.
            .when(between_ends & (side == 0), F.lit(None))
            .otherwise(count)
        )

    return F.coalesce(F.aggregate(edges, beyond, crossings) % 2 == 1, F.lit(True))


def distance_to_edge(edge: Column, x: Column, y: Column) -> Column:
    """The distance from a point to the nearest point of an edge."""
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    along = F.try_divide((x - edge.x1) * dx + (y - edge.y1) * dy, dx * dx + dy * dy)
    nearest = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - edge.x1 - nearest * dx, y - edge.y1 - nearest * dy)
