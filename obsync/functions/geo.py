"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if a coordinate is missing or not finite."""
    sin_half_dlat = sin(radians(col(latitude_b) - col(latitude_a)) / 2)
    sin_half_dlon = sin(radians(col(longitude_b) - col(longitude_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(latitude_a)) * cos(radians(latitude_b)) * sin_half_dlon**2
    )
    half_angle = atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    return nanvl(2 * EARTH_RADIUS_M * half_angle, lit(None))


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding grid discontinuities at the antimeridian and poles."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }
