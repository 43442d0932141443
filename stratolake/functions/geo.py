"""Positions and distances on a spherical earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return true if both coordinates are non-null and within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the haversine distance between two positions in kilometres."""
    sin_half_dlat = F.sin(F.radians(latitude_b - latitude_a) / 2)
    sin_half_dlon = F.sin(F.radians(longitude_b - longitude_a) / 2)
    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    haversine = F.least(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon,
        F.lit(1.0),
    )
    return F.asin(F.sqrt(haversine)) * (2 * EARTH_RADIUS_KM)


def to_cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return geocentric ``x``, ``y`` and ``z``, which are continuous at the poles and date line."""
    lat_radians = F.radians(latitude)
    lon_radians = F.radians(longitude)
    axis_distance_km = F.cos(lat_radians) * EARTH_RADIUS_KM
    return {
        "x": axis_distance_km * F.cos(lon_radians),
        "y": axis_distance_km * F.sin(lon_radians),
        "z": F.sin(lat_radians) * EARTH_RADIUS_KM,
    }
