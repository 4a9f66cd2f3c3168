"""Point-in-polygon and nearest-polygon joins using a grid index.

Containment uses ray casting: a point is in a polygon if a ray to its right crosses an odd number
of edges. Nearby points share most of those crossings, so they are precomputed: polygons are split
into grid cells, and cells into horizontal bands at the y coordinate of each vertex in them. A
point then joins the single row for its band and is tested only against the one or two edges that
cross the band, if any.

Points are never exploded or re-aggregated, so they need no id and no shuffle, and the cost per
point is the same in dense and sparse areas.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.evaluation import with_pushdown_barrier
from cabstand.functions.geometry import distance_to_edge, contains_point, normalize_edge
from cabstand.functions.numbers import nan_to_null
from cabstand.operators.lookup import Lookup
from cabstand.session import get_parallelism, materialize_with_metrics

_POLYGON_KEY = ("objectid", "locationid", "polygon_no")
_CELLS_ACROSS_A_POLYGON = 12
# Pad each edge's extent by this fraction of a cell, so that rounding errors cannot drop a cell.
_CELL_TOLERANCE = 0.001


def _cell_index(coordinate: Column, cell_size: float) -> Column:
    return F.floor(coordinate / cell_size)


def _cell_join_keys(x: str, y: str, cell_size: float) -> dict[str, Column]:
    return {
        "cell_x": _cell_index(nan_to_null(x), cell_size),
        "cell_y": _cell_index(nan_to_null(y), cell_size),
    }


def _explode_cell_range(low: Column, high: Column, cell_size: float) -> Column:
    return F.explode(
        F.sequence(_cell_index(low, cell_size), _cell_index(high, cell_size))
    )


def _edge_min_x(edge: Column) -> Column:
    return F.least(edge.x1, edge.x2)


def _edge_max_x(edge: Column) -> Column:
    return F.greatest(edge.x1, edge.x2)


def _partition_by_grid_row(
    edges: DataFrame, cell_size: float, margin: float = 0.0
) -> DataFrame:
    """Explode edges to nearby grid rows and repartition, so grouping within rows needs no shuffle."""
    edge = F.col("edge")
    grid_rows = _explode_cell_range(edge.y1 - margin, edge.y2 + margin, cell_size)
    return edges.withColumn("cell_y", grid_rows).repartition(
        get_parallelism(edges.sparkSession), "cell_y"
    )


def _edge_x_range_in_row(
    edge: Column, cell_y: Column, cell_size: float
) -> tuple[Column, Column]:
    """Return the min and max x of an edge within one grid row, clamped to its endpoints."""

    def fraction_below(grid_y: Column) -> Column:
        return F.try_divide(grid_y * cell_size - edge.y1, edge.y2 - edge.y1)

    fractions = (
        F.greatest(fraction_below(cell_y - _CELL_TOLERANCE), F.lit(0.0)),
        F.least(fraction_below(cell_y + 1 + _CELL_TOLERANCE), F.lit(1.0)),
    )
    x_bounds = [edge.x1 + fraction * (edge.x2 - edge.x1) for fraction in fractions]
    return (
        F.greatest(F.least(*x_bounds) - _CELL_TOLERANCE * cell_size, _edge_min_x(edge)),
        F.least(F.greatest(*x_bounds) + _CELL_TOLERANCE * cell_size, _edge_max_x(edge)),
    )


def _split_into_cells(edges: DataFrame, cell_size: float) -> DataFrame:
    """Return the ``polygons`` of each cell, each with its ``shape`` and its ``edges`` in that cell.

    ``at_floor`` counts the edges entirely right of the cell that cross a ray along the cell's
    bottom boundary. Since rings are closed, the parity of that count flips only at a y coordinate
    where one of those edges meets an edge in the cell. ``turns`` holds these y coordinates.
    """
    edge = F.col("edge")
    cell_y = F.col("cell_y")
    cell_x = F.col("cell_x")
    right_end_y = F.when(edge.x1 > edge.x2, edge.y1).otherwise(edge.y2)
    min_x, max_x = _edge_x_range_in_row(edge, cell_y, cell_size)
    span_cols = {
        "first": _cell_index(min_x, cell_size),
        "last": _cell_index(max_x, cell_size),
        "crosses_floor": _cell_index(edge.y1, cell_size) < cell_y,
        "turn": F.when(_cell_index(right_end_y, cell_size) == cell_y, right_end_y),
    }
    spans_by_row = (
        _partition_by_grid_row(edges, cell_size)
        .withColumns(span_cols)
        .groupBy(*_POLYGON_KEY, cell_y)
        .agg(
            F.collect_list(F.struct(edge, *span_cols)).alias("spans"),
            F.sequence(F.min("first"), F.max("last")).alias("columns"),
        )
    )
    right_crossings = F.filter(
        "spans", lambda span: span.crosses_floor & (span["first"] > cell_x)
    )
    polygon = F.struct(
        F.struct("objectid", "locationid").alias("shape"),
        F.col("here.edge").alias("edges"),
        F.size(right_crossings).alias("at_floor"),
        F.filter("here", lambda span: span["last"] > cell_x)["turn"].alias("turns"),
    )
    return (
        spans_by_row.withColumn("cell_x", F.explode("columns"))
        .withColumn(
            "here", F.filter("spans", lambda s: cell_x.between(s["first"], s["last"]))
        )
        .groupBy(cell_x, cell_y)
        .agg(F.collect_list(polygon).alias("polygons"))
    )


def _split_into_bands(cells: DataFrame, cell_size: float) -> DataFrame:
    """Split cells into horizontal bands from ``_bottom`` to ``_top`` and precompute containment.

    ``_covering`` lists the shapes that contain the entire band. ``_crossing`` lists the polygons
    with ``edges`` in the band, which still need a per-point test; ``beyond`` is 1 if the ray
    crosses an odd number of the polygon's edges to the right of the cell.
    """
    cell_y = F.col("cell_y")
    bottom = F.col("_bottom")
    top = F.col("_top")
    edges = F.flatten("polygons.edges")
    boundaries = F.filter(
        F.array_union(edges.y1, edges.y2), lambda y: _cell_index(y, cell_size) == cell_y
    )
    bands = F.arrays_zip(
        F.array_prepend("cuts", -math.inf), F.array_append("cuts", math.inf)
    )

    def restrict_to_band(polygon: Column) -> Column:
        parity_flips = F.size(F.filter(polygon.turns, lambda y: y <= bottom))
        return F.struct(
            polygon["shape"].alias("shape"),
            F.filter(polygon.edges, lambda e: (e.y1 < top) & (e.y2 >= bottom)).alias(
                "edges"
            ),
            ((polygon.at_floor + parity_flips) % 2).alias("beyond"),
        )

    covering = F.filter("polygons", lambda p: (F.size(p.edges) == 0) & (p.beyond == 1))
    return (
        cells.withColumn("cuts", F.sort_array(boundaries))
        .select("cell_x", cell_y, "polygons", F.inline(bands).alias("_bottom", "_top"))
        .withColumn(
            "polygons", with_pushdown_barrier(F.transform("polygons", restrict_to_band))
        )
        .withColumn("_covering", F.array_distinct(covering["shape"]))
        .withColumn("_crossing", F.filter("polygons", lambda p: F.size(p.edges) > 0))
        .drop("polygons")
    )


class ShapeIndex:
    """Spatial index that finds the shapes containing a point, including boundaries but not holes.

    ``edges`` has one row per edge with ``objectid`` (the shape), ``locationid`` (its zone),
    ``polygon_no``, ``x1``, ``y1``, ``x2`` and ``y2``. The index is built lazily on first use.
    """

    def __init__(self, edges: DataFrame) -> None:
        coordinates = [F.col(name) for name in ("x1", "y1", "x2", "y2")]
        self._given_edges = edges.select(
            *_POLYGON_KEY, normalize_edge(*coordinates).alias("edge")
        )

    @cached_property
    def _measured(self) -> tuple[DataFrame, dict]:
        """Materialized edges per polygon, and the RMS extent (``typical``) from the same pass."""
        edge = F.col("edge")
        width = F.max(_edge_max_x(edge)) - F.min(_edge_min_x(edge))
        height = F.max(edge.y2) - F.min(edge.y1)
        polygons = self._given_edges.groupBy(*_POLYGON_KEY).agg(
            F.collect_list(edge).alias("edges"),
            F.greatest(width, height).alias("extent"),
        )
        return materialize_with_metrics(
            polygons, typical=F.sqrt(F.avg(F.pow("extent", 2)))
        )

    @property
    def _edges(self) -> DataFrame:
        return self._measured[0].select(*_POLYGON_KEY, F.explode("edges").alias("edge"))

    @property
    def _cell_size(self) -> float:
        """Cell size that keeps the number of cells proportional to the number of polygons."""
        return (self._measured[1]["typical"] or 1.0) / _CELLS_ACROSS_A_POLYGON

    @cached_property
    def _bands(self) -> Lookup:
        cells = _split_into_cells(self._edges, self._cell_size)
        return Lookup(_split_into_bands(cells, self._cell_size))

    def with_shapes(
        self, points: DataFrame, x: str, y: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array of (``objectid``, ``locationid``) for each containing shape."""
        point_x, point_y = F.col(x), F.col(y)
        containing = F.filter(
            "_crossing", lambda p: contains_point(p.edges, p.beyond, point_x, point_y)
        )
        shapes = (
            F.when(F.isnull("_covering"), F.array())
            .when(F.size("_crossing") == 0, F.col("_covering"))
            .otherwise(F.concat("_covering", containing["shape"]))
        )
        # Two polygons of one shape may touch. Deduplicate only if needed: comparing structs is slow.
        distinct_shapes = F.when(
            F.size(output_col) > 1, F.array_distinct(output_col)
        ).otherwise(F.col(output_col))
        in_band = (F.col("_bottom") <= point_y) & (point_y < F.col("_top"))
        return (
            self._bands.attach(
                points, _cell_join_keys(x, y, self._cell_size), where=in_band
            )
            .select(*points.columns, shapes.alias(output_col))
            .withColumn(output_col, with_pushdown_barrier(distinct_shapes))
        )

    def near_misses(
        self, points: DataFrame, x: str, y: str, max_distance: float, tie_margin: float
    ) -> DataFrame:
        """Return the points outside all shapes but within ``max_distance`` of one.

        Adds the ``distance`` to the nearest shape and the smallest ``locationid`` among the zones
        within ``tie_margin`` of that distance.
        """
        edge = F.col("edge")
        cell_size = max(self._cell_size, 2 * max_distance)
        margin = max_distance + tie_margin
        nearby_edges = (
            _partition_by_grid_row(self._edges, cell_size, margin)
            .withColumn(
                "cell_x",
                _explode_cell_range(
                    _edge_min_x(edge) - margin, _edge_max_x(edge) + margin, cell_size
                ),
            )
            .groupBy("cell_x", "cell_y")
            .agg(F.collect_list(F.struct("locationid", "edge")).alias("_nearby"))
        )
        unmatched_points = self.with_shapes(points, x, y, "_shapes").filter(
            F.size("_shapes") == 0
        )

        def measure_distance(candidate: Column) -> Column:
            distance = distance_to_edge(candidate.edge, F.col(x), F.col(y))
            return F.struct(
                distance.alias("distance"), candidate.locationid.alias("locationid")
            )

        ties = F.filter(
            "_nearby",
            lambda candidate: candidate.distance <= F.col("distance") + tie_margin,
        )
        return (
            Lookup(nearby_edges)
            .attach(unmatched_points, _cell_join_keys(x, y, cell_size))
            .withColumn(
                "_nearby",
                with_pushdown_barrier(F.transform("_nearby", measure_distance)),
            )
            .withColumn("distance", F.array_min("_nearby.distance"))
            .filter(F.col("distance") <= max_distance)
            .select(
                *points.columns,
                F.array_min(ties.locationid).alias("locationid"),
                "distance",
            )
        )
