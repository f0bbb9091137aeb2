"""Coordinates and distances. ``x`` is the longitude and ``y`` the latitude, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# A plain decimal number. A bare cast would also accept "NaN", "1d" and hexadecimal floats.
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"^{DECIMAL_PATTERN}\z") & (F.abs(number) < float("inf")), number
    )


def parse_coordinates(coordinates: Column | str) -> tuple[Column, Column]:
    """Parse a GeoJSON coordinate array into ``(x, y)``; each is null if missing or non-numeric."""
    return parse_number(F.get(coordinates, 0)), parse_number(F.get(coordinates, 1))


def is_valid_coordinate(x: Column, y: Column) -> Column:
    """Return whether a point is within the valid longitude and latitude ranges."""
    return x.between(-180, 180) & y.between(-90, 90)


def has_gps_fix(x: Column, y: Column) -> Column:
    """Return whether a point is valid and not (0, 0), which receivers report without a signal."""
    return is_valid_coordinate(x, y) & ((x != 0) | (y != 0))


def haversine_distance_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Return the haversine distance between two points, in metres."""
    lon_term = (
        F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * F.sin(F.radians(x2 - x1) / 2) ** 2
    )
    haversine = F.sin(F.radians(y2 - y1) / 2) ** 2 + lon_term
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_m(x: Column, y: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates, in metres.

    These have no discontinuities at the poles or the antimeridian.
    """
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(y))
    return (
        axis_distance * F.cos(F.radians(x)),
        axis_distance * F.sin(F.radians(x)),
        EARTH_RADIUS_M * F.sin(F.radians(y)),
    )
