"""The Lambert conformal conic projection as column expressions.

The formulas are those for two standard parallels in Snyder, "Map Projections: A Working Manual"
(1987), chapter 15, written in terms of the isometric latitude.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

# The GRS80 ellipsoid.
_SEMI_MAJOR_AXIS_M = 6378137.0
_FLATTENING = 1 / 298.257222101
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))

# Coefficients of sin(2x), sin(4x), ... in the series from conformal to geodetic latitude, in
# powers of the third flattening (Karney, "On auxiliary latitudes", 2023). The omitted terms
# are below double precision, so no iteration is needed.
_N = _FLATTENING / (2 - _FLATTENING)
_LATITUDE_SERIES = (
    2 * _N - 2 / 3 * _N**2 - 2 * _N**3 + 116 / 45 * _N**4 + 26 / 45 * _N**5,
    7 / 3 * _N**2 - 8 / 5 * _N**3 - 227 / 45 * _N**4 + 2704 / 315 * _N**5,
    56 / 15 * _N**3 - 136 / 35 * _N**4 - 1262 / 105 * _N**5,
    4279 / 630 * _N**4 - 332 / 35 * _N**5,
    4174 / 315 * _N**5,
)


def _isometric_latitude(latitude_deg: float) -> float:
    sin_lat = math.sin(math.radians(latitude_deg))
    return math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)


def _parallel_radius_m(latitude_deg: float) -> float:
    phi = math.radians(latitude_deg)
    denominator = math.sqrt(1 - (_ECCENTRICITY * math.sin(phi)) ** 2)
    return _SEMI_MAJOR_AXIS_M * math.cos(phi) / denominator


@dataclass(frozen=True)
class LambertConic:
    """A northern-hemisphere conic projection. Angles are in degrees; no datum shift is applied."""

    standard_parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting_m: float
    false_northing_m: float
    metres_per_unit: float

    @cached_property
    def _cone(self) -> float:
        lat1, lat2 = self.standard_parallels
        log_radius_ratio = math.log(_parallel_radius_m(lat1) / _parallel_radius_m(lat2))
        return log_radius_ratio / (
            _isometric_latitude(lat2) - _isometric_latitude(lat1)
        )

    def _apex_distance_m(self, latitude: float) -> float:
        parallel = self.standard_parallels[0]
        isometric_delta = _isometric_latitude(parallel) - _isometric_latitude(latitude)
        return (
            _parallel_radius_m(parallel)
            / self._cone
            * math.exp(self._cone * isometric_delta)
        )

    def to_plane(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        """Project a longitude and latitude in degrees to (x, y) coordinates."""
        phi = F.radians(latitude)
        isometric = (
            F.asinh(F.tan(phi)) - F.atanh(F.sin(phi) * _ECCENTRICITY) * _ECCENTRICITY
        )
        radius = F.exp(isometric * -self._cone) * self._apex_distance_m(0)
        theta = F.radians(longitude - self.origin_longitude) * self._cone
        apex_y = self._apex_distance_m(self.origin_latitude) + self.false_northing_m
        x = radius * F.sin(theta) + self.false_easting_m
        y = apex_y - radius * F.cos(theta)
        return x / self.metres_per_unit, y / self.metres_per_unit

    def to_degrees(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Convert projected coordinates to (longitude, latitude) in degrees."""
        apex_y = self._apex_distance_m(self.origin_latitude) + self.false_northing_m
        east_m = x * self.metres_per_unit - self.false_easting_m
        south_m = apex_y - y * self.metres_per_unit
        isometric = (
            F.log(F.hypot(east_m, south_m) / self._apex_distance_m(0)) / -self._cone
        )
        conformal = F.atan(F.sinh(isometric))
        latitude = conformal + sum(
            F.sin(conformal * (2 * order)) * coefficient
            for order, coefficient in enumerate(_LATITUDE_SERIES, start=1)
        )
        longitude = (
            F.degrees(F.atan2(east_m, south_m) / self._cone) + self.origin_longitude
        )
        return longitude, F.degrees(latitude)


# The coordinate reference system of the published zone geometries, in US survey feet.
EPSG_2263 = LambertConic(
    standard_parallels=(41 + 2 / 60, 40 + 40 / 60),
    origin_latitude=40 + 10 / 60,
    origin_longitude=-74.0,
    false_easting_m=300000.0,
    false_northing_m=0.0,
    metres_per_unit=1200 / 3937,
)
