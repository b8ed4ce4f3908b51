"""Coordinates, distances, grid cells and the Web Mercator projection."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    col,
    cos,
    floor,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    tan,
)

from roadbeat.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0

# A grid cell is 1/256 of a degree wide, about 430 m from south to north.
CELLS_PER_DEGREE = 256

# Latitude limit of Web Mercator maps, which cannot represent the poles.
MAX_MAP_LATITUDE = 85


def is_valid_latitude(degrees: ColumnOrName) -> Column:
    """Check that a value is in [-90, 90]. NaN is invalid."""
    return as_column(degrees).between(-90, 90)


def is_valid_longitude(degrees: ColumnOrName) -> Column:
    """Check that a value is in [-180, 180]. NaN is invalid."""
    return as_column(degrees).between(-180, 180)


def float32_coordinates() -> dict[str, Column]:
    """Cast `lat` and `lng` to 32-bit floats, the precision used to serve the maps."""
    return {"lat": col("lat").cast("float"), "lng": col("lng").cast("float")}


def grid_cell() -> dict[str, Column]:
    """Derive the grid cell indices `cell_y` and `cell_x` from `lat` and `lng`."""
    return {
        "cell_y": floor(col("lat").cast("double") * CELLS_PER_DEGREE).cast("int"),
        "cell_x": floor(col("lng").cast("double") * CELLS_PER_DEGREE).cast("int"),
    }


def haversine_distance_m(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlng = sin(radians(as_column(lng_b) - as_column(lng_a)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * F.pow(sin_half_dlng, 2)
    # For antipodal points, rounding error can push the sum just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def ecef_coordinates() -> dict[str, Column]:
    """Convert `lat` and `lng` to Earth-centred (ECEF) `x`, `y` and `z` in metres.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    lat, lng = radians("lat"), radians("lng")
    axis_distance = EARTH_RADIUS_M * cos(lat)
    return {
        "x": axis_distance * cos(lng),
        "y": axis_distance * sin(lng),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def web_mercator_position() -> tuple[Column, Column]:
    """Project `lng` and `lat` to Web Mercator (x, y), as fractions of the map size from the top left."""
    x = (col("lng") + 180) / 360
    y = (1 - asinh(tan(radians("lat"))) / math.pi) / 2
    return x, y
