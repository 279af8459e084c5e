"""Geospatial functions on a spherical Earth. Angles are in degrees and distances in nautical miles.

Inputs must be finite or null. Nulls propagate to the result.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike, as_column

# Mean radius of the Earth in nautical miles.
EARTH_RADIUS = 3440.065


def angle_change(from_angle: ColumnLike, to_angle: ColumnLike) -> Column:
    """Return the shortest signed difference between two courses or longitudes, in [-180, 180)."""
    return F.pmod(as_column(to_angle) - as_column(from_angle) + 540.0, 360.0) - 180.0


def wrap_longitude(lon: ColumnLike) -> Column:
    """Wrap a longitude to [-180, 180). Values already in range are returned unchanged, with no rounding error."""
    lon = as_column(lon)
    return F.when((lon >= -180) & (lon < 180), lon).otherwise(
        F.pmod(lon + 180.0, 360.0) - 180.0
    )


def great_circle_miles(
    from_lat: ColumnLike, from_lon: ColumnLike, to_lat: ColumnLike, to_lon: ColumnLike
) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""

    def haversine(start: Column, end: Column) -> Column:
        return F.pow(F.sin((end - start) / 2), 2)

    lat1 = F.radians(from_lat)
    lat2 = F.radians(to_lat)
    lon_term = (
        F.cos(lat1) * F.cos(lat2) * haversine(F.radians(from_lon), F.radians(to_lon))
    )
    half_angle = F.asin(F.sqrt(haversine(lat1, lat2) + lon_term))
    # For antipodal points, rounding can push the sine just above 1, where asin returns NaN.
    return F.nanvl(half_angle, F.lit(math.pi / 2)) * (2 * EARTH_RADIUS)


def initial_bearing(
    from_lat: ColumnLike, from_lon: ColumnLike, to_lat: ColumnLike, to_lon: ColumnLike
) -> Column:
    """Compute the initial great-circle bearing from the first position to the second, in [0, 360)."""
    lat1 = F.radians(from_lat)
    lat2 = F.radians(to_lat)
    delta_lon = F.radians(as_column(to_lon) - as_column(from_lon))
    east = F.sin(delta_lon) * F.cos(lat2)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(delta_lon)
    return F.pmod(F.degrees(F.atan2(east, north)), 360.0)


def destination(
    lat: ColumnLike, lon: ColumnLike, course: ColumnLike, miles: ColumnLike
) -> tuple[Column, Column]:
    """Return the latitude and longitude reached after `miles` along a great circle with initial bearing `course`."""
    start_lat = F.radians(lat)
    bearing = F.radians(course)
    arc = as_column(miles) / EARTH_RADIUS
    north = F.sin(arc) * F.cos(bearing)
    z = F.sin(start_lat) * F.cos(arc) + F.cos(start_lat) * north
    x = F.cos(start_lat) * F.cos(arc) - F.sin(start_lat) * north
    end_lat, delta_lon = vector_position(x, F.sin(arc) * F.sin(bearing), z)
    return end_lat, F.pmod(as_column(lon) + delta_lon + 180.0, 360.0) - 180.0


def unit_vector(lat: ColumnLike, lon: ColumnLike) -> tuple[Column, Column, Column]:
    """Convert a position to a Cartesian unit vector, which is continuous at the antimeridian and the poles."""
    lat, lon = F.radians(lat), F.radians(lon)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def velocity_vector(
    lat: ColumnLike, lon: ColumnLike, speed: ColumnLike, course: ColumnLike
) -> tuple[Column, Column, Column]:
    """Convert a speed and course at a position to a velocity in the coordinate frame of `unit_vector`."""
    lat = F.radians(lat)
    lon = F.radians(lon)
    course = F.radians(course)
    north = as_column(speed) * F.cos(course)
    east = as_column(speed) * F.sin(course)
    inward = north * F.sin(lat)
    return (
        -inward * F.cos(lon) - east * F.sin(lon),
        -inward * F.sin(lon) + east * F.cos(lon),
        north * F.cos(lat),
    )


def vector_position(
    x: ColumnLike, y: ColumnLike, z: ColumnLike
) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any length to latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def grid_index(degrees: ColumnLike, cells_per_degree: float) -> Column:
    """Return the grid row index of a latitude, or the grid column index of a longitude."""
    return F.floor(as_column(degrees) * cells_per_degree).cast("int")


def wrapped_grid_column(lon: ColumnLike, cells_per_degree: int) -> Column:
    """Return the `grid_index` of a longitude, mapping 180 degrees east and west to the same column."""
    half_width = 180 * cells_per_degree
    return (
        F.pmod(grid_index(lon, cells_per_degree) + half_width, 2 * half_width)
        - half_width
    )
