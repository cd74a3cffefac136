"""Geospatial distances and grid cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faremill.functions.numeric import is_finite
from faremill.spec import EARTH_RADIUS_KM


def haversine_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the great-circle distance between points in degrees; null, never NaN, for null or non-finite input."""
    haversine = f"""
        pow(sin(radians({to_lat} * 0.5D - {from_lat} * 0.5D)), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat}))
        * pow(sin(radians({to_lon} * 0.5D - {from_lon} * 0.5D)), 2)
    """
    distance = F.expr(
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least(greatest({haversine}, 0D), 1D)))"
    )
    return F.when(is_finite(from_lat, from_lon, to_lat, to_lon), distance)


def grid_cell(coordinate_col: str) -> Column:
    """Return the index of the 0.01-degree grid cell containing a coordinate."""
    return F.floor(F.col(coordinate_col) * 100).cast("int")
