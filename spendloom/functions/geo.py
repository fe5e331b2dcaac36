"""Distance calculations for latitude and longitude coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    isnan,
    isnotnull,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from spendloom.functions.common import ColumnOrName, as_column

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return whether both coordinates are in range. Null and NaN are invalid."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return coalesce(in_range, lit(False))


def from_miles(miles: ColumnOrName, unit: str) -> Column:
    """Convert a distance in miles to ``'mi'`` or ``'km'``."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {list(UNITS_PER_MILE)}, not {unit!r}")
    return as_column(miles) * UNITS_PER_MILE[unit]


def haversine_distance(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null or NaN."""
    delta_lat = as_column(latitude_b) - as_column(latitude_a)
    delta_lon = as_column(longitude_b) - as_column(longitude_a)
    hav_angle = _haversine(delta_lat) + cos(radians(latitude_a)) * cos(
        radians(latitude_b)
    ) * _haversine(delta_lon)
    # For antipodal points, floating-point error can push the haversine above 1.
    half_angle = asin(least(sqrt(hav_angle), lit(1.0)))
    has_coordinates = isnotnull(delta_lat + delta_lon) & ~isnan(delta_lat + delta_lon)
    return when(
        has_coordinates, from_miles(half_angle * (2 * EARTH_RADIUS_MILES), unit)
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
