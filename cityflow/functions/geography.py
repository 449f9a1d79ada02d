"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether latitude and longitude are in range. Null and NaN never pass."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def great_circle_metres(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute great-circle distance with the atan2 formula, which is accurate for nearby and antipodal points."""
    lat1 = F.radians(latitude)
    lat2 = F.radians(other_latitude)
    delta_lon = F.radians(F.col(other_longitude) - F.col(longitude))
    east = F.cos(lat2) * F.sin(delta_lon)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(delta_lon)
    up = F.sin(lat1) * F.sin(lat2) + F.cos(lat1) * F.cos(lat2) * F.cos(delta_lon)
    return EARTH_RADIUS_METRES * F.atan2(F.hypot(east, north), up)
