"""Geospatial expressions: coordinate validation, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from voltledger.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# Scale factors for an equirectangular projection, accurate at the home state's latitude.
KM_PER_DEGREE_LATITUDE = 111.2
KM_PER_DEGREE_LONGITUDE = 75.8


def is_valid_location(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that the coordinates are in range and not the (0, 0) missing-location placeholder."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_cell(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid cell index for a coordinate in decimal degrees."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def z_order(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Compute a Z-order key that clusters nearby points by interleaving 500 m cell index bits."""
    cells = (grid_cell(as_column(axis) + 256, 256) for axis in (longitude, latitude))

    # Parsing binary digits as base 4 inserts a zero bit between them, ready for interleaving.
    x, y = (conv(F.bin(greatest(cell, lit(0))), 4, 10).cast("long") for cell in cells)
    return 2 * y + x


def great_circle_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    lat1 = radians(latitude)
    lat2 = radians(other_latitude)
    lon_term = sin((radians(other_longitude) - radians(longitude)) / 2) ** 2
    haversine = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert to 3D Cartesian coordinates, avoiding edge cases at the poles and the date line."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return [xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)]
