"""Measured traffic metrics for each district of a site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geography import great_circle_metres, has_valid_coordinates
from cityflow.operators.joins import salted_join
from cityflow.operators.scaling import compute_bounds
from cityflow.traffic.cleaning import clean_readings, filter_usable_readings
from cityflow.traffic.scores import SCORE_COLUMNS, hour_score, hourly_means

# Districts whose distances differ by no more than this are treated as equidistant.
TIE_TOLERANCE_METRES = 0.001

_LOCATION_KEY = ("site_id", "latitude", "longitude")


def find_nearest_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Map each distinct location to the nearest district's `zone_id` within its site, ignoring invalid coordinates.

    Ties are broken by the smallest id. Distances are computed per road segment rather than per reading, and are
    aggregated map-side: first to find the minimum distance, then to choose among the tied ids.
    """
    valid_zones_df = zones.filter(has_valid_coordinates())
    centres_df = valid_zones_df.selectExpr(
        "site_id", "zone_id", "latitude AS zone_lat", "longitude AS zone_lon"
    )
    distance_metres = great_circle_metres(
        "latitude", "longitude", "zone_lat", "zone_lon"
    )

    def join_centres(df: DataFrame) -> DataFrame:
        return salted_join(
            df, centres_df, ["site_id"], ["latitude", "longitude"], "inner"
        )

    locations_df = (
        points.filter(has_valid_coordinates()).select(*_LOCATION_KEY).distinct()
    )
    thresholds_df = (
        join_centres(locations_df)
        .groupBy(*_LOCATION_KEY)
        .agg((F.min(distance_metres) + TIE_TOLERANCE_METRES).alias("reach"))
    )
    return (
        join_centres(thresholds_df)
        .filter(distance_metres <= F.col("reach"))
        .groupBy(*_LOCATION_KEY)
        .agg(F.min("zone_id").alias("zone_id"))
    )


def hourly_zone_traffic(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the reading count, mean score, mean speed and distinct route count per district and hour.

    Travel times are scaled by site-wide bounds, including readings without coordinates, to make districts comparable.
    Readings without valid coordinates and sites without a geolocated district produce no output rows.
    """
    usable_df = filter_usable_readings(readings)
    geolocated_df = clean_readings(
        readings.filter(has_valid_coordinates()),
        (*SCORE_COLUMNS, "latitude", "longitude"),
    )
    assigned_df = salted_join(
        geolocated_df,
        find_nearest_zones(usable_df, zones),
        _LOCATION_KEY,
        ["reading_id"],
        "inner",
        salts=1,
    )
    hourly_df = hourly_means(assigned_df, ("site_id", "zone_id"))
    zone_bounds_df = salted_join(
        zones,
        compute_bounds(usable_df, ["travel_time"], ["site_id"]),
        ["site_id"],
        ["zone_id"],
        "inner",
    )
    return salted_join(
        hourly_df, zone_bounds_df, ["site_id", "zone_id"], ["hour_ts"], "inner"
    ).select(
        "zone_id",
        "site_id",
        "zone_name",
        "hour_ts",
        "readings",
        hour_score().alias("traffic_real_score"),
        "avg_speed",
        "routes_observed",
    )
