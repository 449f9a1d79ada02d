"""Risk queries that combine pollution and traffic data."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cityflow.environment.features import nullify_non_finite_measures
from cityflow.plans.traffic import traffic_hourly_score
from cityflow.risk import decisions, history, maps
from cityflow.risk.pressure import PRESSURE_COLUMNS, current_situation, scored_history
from cityflow.schema import HOUR_KEY
from cityflow.sources.tables import read_table
from cityflow.traffic.cleaning import clean_readings


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "env_hours"), read_table(
        spark, data_dir, "traffic_readings"
    )


def pressure_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a pressure score and risk level per site and hour from pollution and measured or estimated traffic."""
    return scored_history(*_read_inputs(spark, data_dir)).selectExpr(
        *HOUR_KEY, *PRESSURE_COLUMNS
    )


def zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone scores from each site's latest score and its zone weights."""
    return maps.zone_scores(
        read_table(spark, data_dir, "zones"),
        current_situation(*_read_inputs(spark, data_dir)),
    )


def map_layer(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ()
) -> DataFrame:
    """Build each site's map points from its geolocated readings, falling back to its zones if it has none.

    `statuses` filters only the displayed readings. Zone scores are computed from all readings.
    """
    hours_df, readings_df = _read_inputs(spark, data_dir)
    points_df = clean_readings(readings_df, maps.POINT_COLUMNS)
    return maps.build_map_points(
        points_df,
        read_table(spark, data_dir, "zones"),
        current_situation(hours_df, readings_df),
        statuses,
    )


def decision_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk label, dominant factor and notable conditions for each scored hour."""
    context_df = decisions.with_context(scored_history(*_read_inputs(spark, data_dir)))
    return context_df.select(*HOUR_KEY, "risk_label", "dominant_factor", "facts")


def action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend actions based on each site's current risk."""
    return decisions.recommend_actions(
        current_situation(*_read_inputs(spark, data_dir))
    )


def situation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short text summary of each site's current risk for its decision report header."""
    return decisions.build_summaries(current_situation(*_read_inputs(spark, data_dir)))


def site_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by site and day: hours per risk level, mean and peak score, and hours with measured traffic."""
    return history.daily_risk(scored_history(*_read_inputs(spark, data_dir)))


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive critical hours for each site."""
    return history.find_critical_episodes(
        scored_history(*_read_inputs(spark, data_dir))
    )


def traffic_asof_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each hourly environment record to the latest hourly traffic score available at that time."""
    return history.join_last_known_traffic(
        read_table(spark, data_dir, "env_hours"), traffic_hourly_score(spark, data_dir)
    )


def traffic_proxy_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the traffic proxy score against measured traffic for each site."""
    return history.proxy_accuracy(scored_history(*_read_inputs(spark, data_dir)))


def traffic_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-site correlation between each pollutant and measured traffic."""
    hours_df = nullify_non_finite_measures(read_table(spark, data_dir, "env_hours"))
    return history.regress_pollution_on_traffic(
        hours_df, traffic_hourly_score(spark, data_dir)
    )
