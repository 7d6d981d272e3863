"""Geospatial expressions. A point is a pair of (longitude, latitude) column names."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, radians, sin

from cablake.functions.columns import quoted

Point = tuple[str, str]

EARTH_RADIUS_KM = 6371
# Maximum absolute longitude and latitude, in degrees.
COORDINATE_LIMITS = (180, 90)


def has_valid_coordinates(*points: Point) -> Column:
    """Check that every coordinate is in range. NaN is invalid."""
    checks = (
        f"{quoted(coord_col)} BETWEEN -{limit} AND {limit}"
        for point in points
        for coord_col, limit in zip(point, COORDINATE_LIMITS, strict=True)
    )
    return expr(" AND ".join(checks))


def is_null_island(point: Point) -> Column:
    """Check whether the point is (0, 0), which meters record when they have no GPS fix."""
    lon, lat = map(quoted, point)
    return expr(f"{lon} = 0 AND {lat} = 0")


def great_circle_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance between two points, in kilometres."""
    haversine = _haversine(start, end)
    # Rounding can push the haversine just above 1 for antipodal points, making the square root NaN.
    half_angle = f"atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0)))"
    return expr(f"{half_angle} * {2 * EARTH_RADIUS_KM}")


def is_within(start: Point, end: Point, metres: float) -> Column:
    """Check whether two points are at most ``metres`` apart.

    This costs half as much as computing the distance.
    """
    return expr(_haversine(start, end)) <= math.sin(arc_radians(metres) / 2) ** 2


def _haversine(start: Point, end: Point) -> str:
    lon1, lat1, lon2, lat2 = (
        f"radians({quoted(coord_col)})" for coord_col in (*start, *end)
    )
    lat_term, lon_term = (
        f"pow(sin(({b} - {a}) / 2), 2)" for a, b in ((lat1, lat2), (lon1, lon2))
    )
    return f"({lat_term} + cos({lat1}) * cos({lat2}) * {lon_term})"


def arc_radians(metres: float) -> float:
    """Convert a distance along the Earth's surface to a central angle in radians."""
    return metres / (EARTH_RADIUS_KM * 1000)


def unit_vector(point: Point) -> list[Column]:
    """Convert a point to x, y and z on the unit sphere, where chord length grows with distance."""
    lon, lat = map(radians, point)
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def grid_cell(
    point: Point, cells_per_degree: int, aliases: tuple[str, str] = ("cell_x", "cell_y")
) -> list[Column]:
    """Return the x and y indexes of the longitude/latitude grid cell that contains the point."""
    return [
        expr(
            f"int(floor(double({quoted(coord_col)}) * {cells_per_degree})) AS {quoted(alias)}"
        )
        for coord_col, alias in zip(point, aliases, strict=True)
    ]
