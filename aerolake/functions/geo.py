"""Distances and bounding boxes on a spherical Earth. Coordinates are degrees of any numeric type."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    when,
)

from aerolake.functions.columns import ColumnOrName, as_column

# The Earth's mean radius.
EARTH_RADIUS_KM = 6371.0

# Maximum latitude and longitude difference between an aircraft and a matching weather station.
SEARCH_DEGREES = 2.0


def _cast_to_double(*values: ColumnOrName) -> list[Column]:
    return [as_column(value).cast("double") for value in values]


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two positions, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = _cast_to_double(lat1, lon1, lat2, lon2)
    lat_term, lon_term = (
        sin(radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    half_chord = sqrt(lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term)
    # For antipodal points, rounding error can push the half chord above 1, where asin is undefined.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def within_box(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    degrees: float = SEARCH_DEGREES,
) -> Column:
    """Return true if both coordinates differ by at most ``degrees``.

    The bounding box does not wrap at the antimeridian.
    """
    lat1, lon1, lat2, lon2 = _cast_to_double(lat1, lon1, lat2, lon2)
    return (F.abs(lat2 - lat1) <= degrees) & (F.abs(lon2 - lon1) <= degrees)


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert a position to x, y, z on the unit sphere, avoiding pole and meridian edge cases."""
    lat_rad, lon_rad = (radians(value) for value in _cast_to_double(lat, lon))
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a vector to latitude and longitude. A sum of unit vectors gives their centroid."""
    # Snap y to zero on the antimeridian, where floating-point noise would flip 180 and -180.
    snapped_y = when(F.abs(y) < 1e-12 * F.abs(x), 0.0).otherwise(y)
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(snapped_y, x))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
