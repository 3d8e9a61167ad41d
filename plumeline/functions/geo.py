"""Geospatial functions on a spherical Earth. A position is a struct of `latitude` and `longitude` in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_position() -> Column:
    """Check that a row's coordinates are in range and not (0, 0), which receivers report without a GPS fix."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def position() -> Column:
    """Combine a row's coordinates into a position struct."""
    return struct("latitude", "longitude")


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two positions in metres, using the haversine formula."""
    sin_half_dlat = sin(radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = sin(radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def offset_m(origin: Column, target: Column) -> Column:
    """Return the `east` and `north` offsets of `target` from a nearby origin, in metres."""
    east = radians(
        _wrap_longitude(target["longitude"] - origin["longitude"])
    ) * _parallel_radius_m(origin)
    north = radians(target["latitude"] - origin["latitude"]) * EARTH_RADIUS_M
    return struct(east.alias("east"), north.alias("north"))


def translate_position(origin: Column, east_m: Column, north_m: Column) -> Column:
    """Return the position at a small offset from `origin`."""
    latitude = origin["latitude"] + degrees(north_m / EARTH_RADIUS_M)
    longitude = _wrap_longitude(
        origin["longitude"] + degrees(east_m / _parallel_radius_m(origin))
    )
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def _parallel_radius_m(location: Column) -> Column:
    return EARTH_RADIUS_M * cos(radians(location["latitude"]))


def _wrap_longitude(longitude: Column) -> Column:
    return longitude - 360 * floor((longitude + 180) / 360)


def to_cartesian(location: Column) -> Column:
    """Convert a position to Earth-centred `x`, `y` and `z` coordinates in metres.

    A grid over these coordinates has no discontinuity at the antimeridian and no degenerate cells at the poles.
    """
    latitude = radians(location["latitude"])
    longitude = radians(location["longitude"])
    return struct(
        (EARTH_RADIUS_M * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_M * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * sin(latitude)).alias("z"),
    )


def to_grid_cell(point: Column, cell_size_m: Column | float) -> Column:
    """Return the index of the 3D grid cell containing a Cartesian point."""
    return struct(*(floor(point[axis] / cell_size_m).alias(axis) for axis in AXES))


def chord_length_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
