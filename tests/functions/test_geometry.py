"""Tests for WKT polygon parsing and the Lambert conic projection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabstand.functions.geometry import parse_wkt_polygons
from cabstand.functions.projection import EPSG_2263, LambertConic
from cabstand.session import create_metadata_df

_TRIANGLE = [[0.0, 0.0], [4.0, 0.0], [0.0, -300.0], [0.0, 0.0]]
_RING = "(0 0, 4 0, 0 -3e2, 0 0)"


@pytest.mark.parametrize(
    ("text", "outline"),
    [
        (f"POLYGON ({_RING})", [[_TRIANGLE]]),
        ("polygon(( 0 0,4  0 ,\n0 -300.0,0 0 ))", [[_TRIANGLE]]),
        (
            f"MULTIPOLYGON (({_RING} , {_RING}),({_RING}))",
            [[_TRIANGLE] * 2, [_TRIANGLE]],
        ),
        ("POLYGON EMPTY", None),
        ("POINT (1 2)", None),
    ],
)
def test_parses_wkt_polygons(spark, text, outline):
    wkt_df = create_metadata_df(spark, [(text,)], "wkt string")

    assert wkt_df.select(parse_wkt_polygons(F.col("wkt"))).first()[0] == outline


def test_projection_origin_matches_epsg_definition(spark):
    origin = EPSG_2263.to_degrees(F.lit(984_250.0), F.lit(0.0))

    assert spark.range(1).select(*origin).first() == pytest.approx(
        (-74, 40 + 1 / 6), abs=1e-12
    )


def test_projection_preserves_scale_at_standard_parallel(spark):
    projection = LambertConic((45.0, 33.0), 23.0, -96.0, 0.0, 0.0, metres_per_unit=1.0)
    x, y = projection.to_plane(F.lit(-96.0), F.lit(45.0))
    east, _ = projection.to_plane(F.lit(-95.999), F.lit(45.0))
    _, north = projection.to_plane(F.lit(-96.0), F.lit(45.001))

    distances = spark.range(1).select(east - x, north - y).first()

    # At 45 degrees north, a degree of longitude is 78.847 km and a degree of latitude 111.132 km.
    assert distances == pytest.approx((78.847, 111.132), abs=1e-3)


def test_projection_round_trip_preserves_coordinates(spark):
    x = 900_000.0 + F.col("id") % 40 * 5_000
    y = 100_000.0 + F.floor(F.col("id") / 40) * 5_000
    actual_x, actual_y = EPSG_2263.to_plane(*EPSG_2263.to_degrees(x, y))

    assert (
        spark.range(1600).select(F.max(F.hypot(actual_x - x, actual_y - y))).first()[0]
        < 1e-6
    )
