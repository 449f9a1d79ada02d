"""Source field name mappings and type casts for traffic readings."""

from pyspark.sql import DataFrame

from cityflow.functions.parsing import parse_number, parse_timestamp
from cityflow.schema import READING_NUMBERS

# Field names of the traffic feed.
FEED_NAMES = {
    "obs_ts": "datetime",
    "route": "denomination",
    "avg_speed": "averagevehiclespeed",
    "max_speed": "vitesse_maxi",
    "travel_time": "traveltime",
    "reliability": "traveltimereliability",
    "status": "trafficstatus",
    "road_class": "hierarchie",
}

# Field names of the flat documents that loaders write, where they differ from the feed's.
LOADER_NAMES = {
    "route": "route",
    "avg_speed": "avg_vehicle_speed_kmh",
    "max_speed": "max_speed_kmh",
    "travel_time": "travel_time_s",
    "reliability": "reliability_pct",
    "status": "traffic_status",
    "latitude": "latitude",
    "longitude": "longitude",
}

# Human-readable column headers used in CSV files.
DISPLAY_NAMES = {
    "obs_ts": "Date/Heure",
    "route": "Route",
    "avg_speed": "Vitesse Moyenne (km/h)",
    "max_speed": "Vitesse Max (km/h)",
    "travel_time": "Temps de Trajet (s)",
    "reliability": "Fiabilité (%)",
    "status": "Statut Trafic",
    "road_class": "Hiérarchie",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

# Accented headers as they appear when UTF-8 is incorrectly decoded as Latin-1.
MOJIBAKE_NAMES = {"reliability": "FiabilitÃ© (%)", "road_class": "HiÃ©rarchie"}

# JSON paths to each coordinate in the feed's point field, which may be an object or an array.
POINT_FIELD = "geo_point_2d"
POINT_PATHS = {"latitude": (".lat", "[0]"), "longitude": (".lon", "[1]")}


def cast_reading_values(df: DataFrame) -> DataFrame:
    """Parse the timestamp and numeric columns of raw readings from strings."""
    return df.withColumns(
        {"obs_ts": parse_timestamp("obs_ts")}
        | {name: parse_number(name) for name in READING_NUMBERS}
    )
