"""Geospatial functions for latitude and longitude in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000


def is_known_point() -> Column:
    """Check that latitude and longitude are in range and not the publisher's (0, 0) sentinel for unknown."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def haversine_distance(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.sin(F.radians(other_lat - lat) / 2) ** 2
    lon_term = (
        F.sin(F.radians(other_lon - lon) / 2) ** 2
        * F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
    )
    haversine = lat_term + lon_term
    # Clamp to 1, since floating-point error can push the value just above it for antipodal points.
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(F.sqrt(F.when(haversine > 1, 1).otherwise(haversine)))
    )


def to_cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, avoiding grid discontinuities at the poles and date line."""
    xy_radius = EARTH_RADIUS_METRES * F.cos(F.radians(lat))
    return (
        xy_radius * F.cos(F.radians(lon)),
        xy_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_METRES * F.sin(F.radians(lat)),
    )


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line distance in Cartesian coordinates."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
