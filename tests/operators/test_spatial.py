"""Tests that the grid index matches a brute-force point-in-polygon implementation."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pytest

from cabstand.operators.lookup import BROADCAST_LIMIT_KEY
from cabstand.operators.spatial import ShapeIndex
from cabstand.plans.zones.layer import extract_shape_edges
from cabstand.session import create_metadata_df
from tests.building import NAN, ring, make_shapes_df
from tests.comparing import assert_same_rows, get_physical_plan


def _make_square_ring(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]


def _generate_star_ring(rng):
    """Generate a star-shaped ring with integer coordinates, so many points lie exactly on its edges."""
    x, y = rng.randint(8, 16), rng.randint(8, 16)
    rays = [(math.tau * step / 14, rng.randint(3, 9)) for step in range(14)]
    return [
        (x + round(r * math.cos(angle)), y + round(r * math.sin(angle)))
        for angle, r in rays
    ]


def _edges(polygon):
    return [edge for vertices in polygon for edge in pairwise([*vertices, vertices[0]])]


def _contains_point(polygon, x, y):
    x, y, inside = Fraction(x), Fraction(y), False
    for (x1, y1), (x2, y2) in _edges(polygon):
        on_line = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        if (
            on_line
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return True
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            inside = not inside
    return inside


def _find_containing_zones(layer, x, y):
    return [
        zone
        for zone, shape in layer.items()
        if any(_contains_point(polygon, x, y) for polygon in shape)
    ]


def _distance_to_shape(shape, x, y):
    def distance_to_edge(start, end):
        start = complex(*start)
        end = complex(*end)
        point = complex(x, y)
        projection = min(max(((point - start) / (end - start)).real, 0), 1)
        return abs(point - start - projection * (end - start))

    return min(distance_to_edge(*edge) for polygon in shape for edge in _edges(polygon))


def _build_shape_index(spark, layer):
    def to_wkt(shape):
        polygons = [
            ", ".join(ring(*vertices) for vertices in polygon) for polygon in shape
        ]
        return f"MULTIPOLYGON (({'), ('.join(polygons)}))"

    rows = [(zone, zone, to_wkt(shape)) for zone, shape in layer.items()]
    return ShapeIndex(extract_shape_edges(make_shapes_df(spark, rows)))


def _locate_points(spark, layer, points):
    points_df = create_metadata_df(spark, points, "x double, y double")
    located_df = _build_shape_index(spark, layer).with_shapes(
        points_df, "x", "y", "shapes"
    )
    return [
        (x, y, sorted(shape.objectid for shape in shapes))
        for x, y, shapes in located_df.collect()
    ]


# Adjacent zones with a shared edge, a hole with two touching islands, and an overlapping diamond.
_ZONE_SHAPES = {
    1: [[_make_square_ring(0, 0, 12), _make_square_ring(2, 2, 8)]],
    2: [
        [_make_square_ring(12, 0, 12)],
        [_make_square_ring(5, 5, 2)],
        [_make_square_ring(7, 7, 1)],
    ],
    3: [[[(12, 8), (18, 14), (12, 20), (6, 14)]]],
}
_GRID_POINTS = [(x / 2, y / 2) for x, y in product(range(-4, 53), repeat=2)]


@pytest.mark.parametrize("broadcast_limit", [2**30, 0], ids=["broadcast", "shuffled"])
def test_containment_includes_boundaries_and_excludes_holes(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_KEY, broadcast_limit)
    expected = [
        (x, y, _find_containing_zones(_ZONE_SHAPES, x, y)) for x, y in _GRID_POINTS
    ]

    assert_same_rows(_locate_points(spark, _ZONE_SHAPES, _GRID_POINTS), expected)


@pytest.mark.parametrize("seed", range(3))
def test_random_overlapping_polygons_match_brute_force(spark, seed):
    rng = random.Random(seed)
    layer = {zone: [[_generate_star_ring(rng)]] for zone in range(4)}
    points = _GRID_POINTS + [
        (rng.uniform(0, 24), rng.uniform(0, 24)) for _ in range(1000)
    ]
    expected = [(x, y, _find_containing_zones(layer, x, y)) for x, y in points]

    assert_same_rows(_locate_points(spark, layer, points), expected)


def test_invalid_points_are_preserved_and_match_no_shapes(spark):
    points = [
        (None, 1.0),
        (1.0, None),
        (NAN, 1.0),
        (1.0, NAN),
        (math.inf, 1.0),
        (1.0, -1e300),
    ] * 2

    assert [shapes for _, _, shapes in _locate_points(spark, _ZONE_SHAPES, points)] == [
        []
    ] * len(points)


def test_empty_layer_returns_no_matches(spark):
    assert _locate_points(spark, {}, [(1.0, 1.0)]) == [(1.0, 1.0, [])]


def test_points_are_not_shuffled(spark):
    points_df = spark.range(100).selectExpr("id / 5 AS x", "id / 7 AS y")

    plan = get_physical_plan(
        _build_shape_index(spark, _ZONE_SHAPES).with_shapes(
            points_df, "x", "y", "shapes"
        )
    )

    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_near_misses_match_nearest_zone_with_lowest_id_on_ties(spark):
    max_distance, expected = 1.5, []
    for x, y in _GRID_POINTS:
        distances = {
            zone: _distance_to_shape(shape, x, y)
            for zone, shape in _ZONE_SHAPES.items()
        }
        min_distance = min(distances.values())
        if min_distance <= max_distance + 1e-9 and not _find_containing_zones(
            _ZONE_SHAPES, x, y
        ):
            tied_zones = [
                zone
                for zone, distance in distances.items()
                if distance <= min_distance + 0.001
            ]
            expected.append((x, y, min(tied_zones), min_distance))
    points_df = create_metadata_df(spark, _GRID_POINTS, "x double, y double")

    assert_same_rows(
        _build_shape_index(spark, _ZONE_SHAPES).near_misses(
            points_df, "x", "y", max_distance, 0.001
        ),
        expected,
    )
