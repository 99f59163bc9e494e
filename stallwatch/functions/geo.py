"""Geospatial column expressions based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, coalesce, cos, lit, radians, rint, sin

EARTH_RADIUS_METRES = 6_371_000.0


def is_usable_location(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not the (0, 0) placeholder for unknown. Never returns null."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def earth_position(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates in metres, avoiding edge cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lng_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_METRES * cos(lat_rad) * cos(lng_rad),
        "y": EARTH_RADIUS_METRES * cos(lat_rad) * sin(lng_rad),
        "z": EARTH_RADIUS_METRES * sin(lat_rad),
    }


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def arc_length(chord_metres: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_METRES * asin(chord_metres / (2 * EARTH_RADIUS_METRES))


def to_millimetres(metres: Column) -> Column:
    """Convert metres to the nearest whole millimetre, the precision used for distance comparisons."""
    return rint(metres * 1000)
