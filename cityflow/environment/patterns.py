"""Nitrogen dioxide distribution by health band and hour of the week."""

from pyspark.sql import DataFrame

from cityflow.environment.features import with_model_features
from cityflow.functions import named_exprs
from cityflow.functions.calendar import day_of_week, hour_of_day
from cityflow.functions.labels import NO2_BANDS, NO2_LIMIT, no2_band
from cityflow.functions.numbers import all_finite
from cityflow.operators.series import rolling_mean
from cityflow.operators.statistics import correlation_matrix, melt
from cityflow.schema import AIR_MEASURES, HOUR_KEY

SMOOTHING_WINDOW_ROWS = 3

CORRELATION_COLUMNS = (
    "temperature_2m",
    "precipitation",
    "wind_kmh",
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "ozone",
)


def compute_health_band_distribution(hours: DataFrame) -> DataFrame:
    """Return the count and share of hours per site and NO2 health band, including empty bands."""
    banded = hours.filter(all_finite("nitrogen_dioxide")).withColumn(
        "band", no2_band("nitrogen_dioxide")
    )
    counts = banded.groupBy("site_id").agg(
        *named_exprs(
            total="count(*)",
            **{band: f"count_if(band = '{band}')" for band in NO2_BANDS},
        )
    )
    unpivoted = counts.unpivot(["site_id", "total"], list(NO2_BANDS), "band", "n_hours")
    return unpivoted.selectExpr(
        "site_id", "band", "n_hours", "n_hours / total AS share"
    )


def compute_weekly_pattern(hours: DataFrame) -> DataFrame:
    """Aggregate NO2 across all sites by day of week and hour of day.

    `mean_excess` centres each value on its site's mean, so that a polluted site with uneven
    coverage does not create a spurious weekly peak.
    """
    calendar_cols = {
        "day_of_week": day_of_week("obs_ts"),
        "hour_of_day": hour_of_day("obs_ts"),
    }
    site_aggregates = (
        hours.filter(all_finite("nitrogen_dioxide"))
        .withColumns(calendar_cols)
        .groupBy("site_id", *calendar_cols)
        .agg(
            *named_exprs(
                n="count(*)",
                total="sum(nitrogen_dioxide)",
                above=f"count_if(nitrogen_dioxide > {NO2_LIMIT})",
            )
        )
    )
    # Each window partition has at most 168 rows (one per hour of the week), regardless of input size.
    site_mean_sql = (
        "sum(total) OVER (PARTITION BY site_id) / sum(n) OVER (PARTITION BY site_id)"
    )
    return (
        site_aggregates.selectExpr("*", f"{site_mean_sql} AS site_mean")
        .groupBy(*calendar_cols)
        .agg(
            *named_exprs(
                n_hours="sum(n)",
                n_sites="count(*)",
                mean_no2="sum(total) / sum(n)",
                mean_excess="sum(total - n * site_mean) / sum(n)",
                hours_above_40="sum(above)",
            )
        )
    )


def no2_trend(hours: DataFrame) -> DataFrame:
    """Return each site's raw NO2 series and its three-row rolling mean. Measures must be finite or null."""
    series = hours.select(*HOUR_KEY, "nitrogen_dioxide")
    return rolling_mean(
        series,
        "nitrogen_dioxide",
        ["site_id"],
        "obs_ts",
        SMOOTHING_WINDOW_ROWS,
        "no2_smoothed",
    )


def unpivot_pollutants(hours: DataFrame) -> DataFrame:
    """Unpivot to one row per site, hour and `pollutant`, with the value in `concentration`."""
    return melt(hours, HOUR_KEY, AIR_MEASURES, "pollutant", "concentration")


def compute_correlations(hours: DataFrame) -> DataFrame:
    """Compute per-site correlations between weather and pollution variables. Measures must be finite or null."""
    return correlation_matrix(
        with_model_features(hours), CORRELATION_COLUMNS, ["site_id"]
    )
