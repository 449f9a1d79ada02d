"""Traffic and zone markers for site maps."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.labels import (
    GREY,
    RISK_COLOURS,
    STATUS_COLOURS,
    lookup,
    risk_label,
)
from cityflow.functions.numbers import clip, finite_or_null_columns
from cityflow.operators.joins import salted_join
from cityflow.traffic.cleaning import filter_by_status

POINT_COLUMNS = ("route", "avg_speed", "status", "latitude", "longitude")


def zone_scores(zones: DataFrame, current_scores: DataFrame) -> DataFrame:
    """Scale each site's current score by its zone weights, and add a risk label and marker size per zone."""
    site_scores = current_scores.select("site_id", "pressure_score")
    clean_zones = zones.withColumns(
        finite_or_null_columns(("latitude", "longitude", "weight"))
    )
    joined_df = salted_join(clean_zones, site_scores, ["site_id"], ["zone_id"], "inner")
    return (
        joined_df.withColumn(
            "zone_score", F.round(clip("pressure_score * weight", 0, 100), 1)
        )
        .select(
            "zone_id", "site_id", "zone_name", "latitude", "longitude", "zone_score"
        )
        .withColumns(
            {
                "risk_label": risk_label("zone_score"),
                "marker_size": F.expr("18 + zone_score / 3"),
            }
        )
    )


def build_map_points(
    clean_df: DataFrame,
    zones: DataFrame,
    current_scores: DataFrame,
    statuses: Collection[str] = (),
) -> DataFrame:
    """Build map points from geolocated readings, falling back to zones for sites that have none.

    `statuses` only filters which readings are shown. It never triggers the zone fallback.
    """
    geolocated_df = clean_df.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    traffic_points = filter_by_status(geolocated_df, statuses).select(
        "site_id",
        *named_exprs(
            layer="'traffic'",
            reading_id="reading_id",
            zone_id="bigint(NULL)",
            label="route",
        ),
        *named_exprs(latitude="latitude", longitude="longitude", category="status"),
        lookup("status", STATUS_COLOURS, GREY).alias("colour"),
        *named_exprs(marker_size="avg_speed"),
    )
    fallback_sites = current_scores.join(
        geolocated_df.select("site_id").distinct(), "site_id", "left_anti"
    )
    zone_points = (
        zone_scores(zones, fallback_sites)
        .withColumns(
            {"layer": F.lit("zone"), "colour": lookup("risk_label", RISK_COLOURS, GREY)}
        )
        .withColumnsRenamed({"zone_name": "label", "risk_label": "category"})
        .drop("zone_score")
    )
    return traffic_points.unionByName(zone_points, allowMissingColumns=True)
