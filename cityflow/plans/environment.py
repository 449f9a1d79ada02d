"""Queries on weather and air quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cityflow.environment import patterns, quality, runs, scores
from cityflow.environment.features import (
    nullify_non_finite_measures,
    filter_usable_hours,
    with_display_features,
    with_model_features,
)
from cityflow.functions.calendar import within_dates
from cityflow.operators.checks import require_columns, require_key, require_rows
from cityflow.operators.scaling import min_max_scale
from cityflow.operators.statistics import profile_columns
from cityflow.schema import HOUR_KEY, MEASURES, MODEL_VARIABLES
from cityflow.sources.env_documents import parse_deduplicated_hours
from cityflow.sources.env_feeds import (
    AIR,
    RUN_KEY,
    WEATHER,
    Feed,
    audit_responses,
    response_hours,
)
from cityflow.sources.tables import read_with_inferred_schema, read_table
from cityflow.traffic.cleaning import clean_readings


def _hours(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    return nullify_non_finite_measures(
        read_table(spark, data_dir, "env_hours").filter(
            within_dates("obs_ts", first_date, last_date)
        )
    )


def _responses(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, f"{feed.name}_responses")


def _read_feed_hours(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    responses_df = _responses(spark, data_dir, feed).dropDuplicates(["run_id"])
    return response_hours(responses_df, feed).select(
        *RUN_KEY, "position", "obs_ts", *feed.measures
    )


def _load_scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    usable_df = filter_usable_hours(read_table(spark, data_dir, "env_hours"))
    return scores.with_scores(usable_df, scores.compute_site_bounds(usable_df))


def env_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each weather and air-quality response is accepted, with the reason for any rejection."""
    weather_df, air_df = (
        audit_responses(_responses(spark, data_dir, feed), feed)
        for feed in (WEATHER, AIR)
    )
    return weather_df.unionByName(air_df).distinct()


def weather_response_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the weather feed's hourly arrays into typed rows."""
    return _read_feed_hours(spark, data_dir, WEATHER)


def air_response_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the air-quality feed's hourly arrays into typed rows."""
    return _read_feed_hours(spark, data_dir, AIR)


def env_run_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's weather and pollution data and add derived columns. Fail if a feed has no valid hour."""
    weather_df, air_df = (_responses(spark, data_dir, feed) for feed in (WEATHER, AIR))
    runs.require_valid_feeds(weather_df, air_df)
    return with_display_features(
        runs.merged_hours(weather_df, air_df).selectExpr(*RUN_KEY, "obs_ts", *MEASURES)
    )


def env_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly records that each daily run inserts, updates or leaves unchanged."""
    merged_df = runs.merged_hours(
        *(_responses(spark, data_dir, feed) for feed in (WEATHER, AIR))
    )
    return runs.upsert_counts(_hours(spark, data_dir), merged_df)


def env_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much later runs revise the feeds' forecasts, by measure and lead time in days."""
    return runs.forecast_errors(
        runs.merged_hours(
            *(_responses(spark, data_dir, feed) for feed in (WEATHER, AIR))
        )
    )


def env_document_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate environment documents, keeping the first per site and timestamp, and add model features."""
    return with_model_features(
        parse_deduplicated_hours(read_table(spark, data_dir, "env_documents"))
    )


def env_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar, rain, wind and particulate features to every stored hourly record."""
    return with_model_features(_hours(spark, data_dir))


def env_contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible values per site and measure. Fail on a missing column, an empty table or a key violation."""
    hours_df = read_with_inferred_schema(spark, data_dir, "env_hours")
    require_columns(hours_df, (*HOUR_KEY, *MEASURES), "environment hours")
    require_rows(hours_df, "environment hours")
    require_key(hours_df, HOUR_KEY, "environment hours")
    return quality.count_rule_violations(nullify_non_finite_measures(hours_df))


def site_data_freshness(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Report each site's data coverage and the lag between its latest traffic and environment dates.

    The date range filters only the environment data. Traffic is never filtered by date.
    """
    readings_df = clean_readings(
        read_table(spark, data_dir, "traffic_readings"), ["obs_ts"]
    )
    hours_df = _hours(spark, data_dir, first_date, last_date)
    return quality.compute_freshness(
        read_table(spark, data_dir, "sites"), hours_df, readings_df
    )


def env_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each site's hourly series that are candidates for backfill."""
    return quality.find_coverage_gaps(read_table(spark, data_dir, "env_hours"))


def env_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and null count of each model variable per site."""
    return profile_columns(
        env_hour_features(spark, data_dir), MODEL_VARIABLES, ["site_id"]
    ).drop("n_values")


def env_minmax_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the score inputs to [0, 1], using global bounds across all sites."""
    return min_max_scale(_hours(spark, data_dir), scores.SCALED_MEASURES).selectExpr(
        *HOUR_KEY,
        "nitrogen_dioxide AS no2_scaled",
        "pm10 AS pm10_scaled",
        "pm2_5 AS pm2_5_scaled",
        "carbon_monoxide AS co_scaled",
        "wind_speed_10m AS wind_scaled",
    )


def pollution_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each usable hour's pollution from 0 to 100, relative to its site's own history."""
    return _load_scored_hours(spark, data_dir).select(*HOUR_KEY, "pollution_score")


def traffic_proxy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each usable hour's traffic pressure from 0 to 100 without using traffic readings."""
    return _load_scored_hours(spark, data_dir).select(
        *HOUR_KEY, "rush_flag", "rain_flag", "traffic_proxy_score"
    )


def network_worst_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted sites for each day."""
    return scores.rank_most_polluted_sites(
        _hours(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def no2_health_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each site's hours across the four NO2 health bands."""
    return patterns.compute_health_band_distribution(
        read_table(spark, data_dir, "env_hours")
    )


def no2_weekly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate NO2 across all sites by day of week and hour."""
    return patterns.compute_weekly_pattern(read_table(spark, data_dir, "env_hours"))


def no2_rolling_trend(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Compute a trailing three-row rolling mean of NO2 per site, using only rows in the date range."""
    return patterns.no2_trend(_hours(spark, data_dir, first_date, last_date))


def pollutants_long(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Unpivot the six pollutants to long format for every hour in the date range."""
    return patterns.unpivot_pollutants(_hours(spark, data_dir, first_date, last_date))


def env_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Compute per-site correlations between weather and pollution variables over the date range."""
    return patterns.compute_correlations(_hours(spark, data_dir, first_date, last_date))
