"""The pressure score: a weighted sum of pollution and measured or estimated traffic scores."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.environment.features import filter_usable_hours
from cityflow.environment.scores import SCALED_MEASURES, with_scores
from cityflow.functions import named_exprs
from cityflow.functions.calendar import floor_hour
from cityflow.functions.labels import first_matching_label, risk_label, risk_level
from cityflow.functions.numbers import clip
from cityflow.operators.joins import salted_join
from cityflow.operators.ranking import last_per_group
from cityflow.operators.scaling import build_agg_exprs
from cityflow.schema import HOUR_KEY, MEASURES
from cityflow.storage.folders import checkpointed
from cityflow.traffic.cleaning import clean_readings, filter_usable_readings
from cityflow.traffic.scores import SCORE_COLUMNS, hour_score, hourly_means

POLLUTION_WEIGHT = 0.62
TRAFFIC_WEIGHT = 0.38

PRESSURE_COLUMNS = (
    "pollution_score",
    "traffic_proxy_score",
    "traffic_score",
    "traffic_source",
    "avg_speed",
    "routes_observed",
    "pressure_score",
    "risk_level",
)

# Maps each hourly min/max column to its source column in the readings.
_MIN_MAX_COLUMNS = {
    "shortest_travel_time": "travel_time",
    "longest_travel_time": "travel_time",
    "last_ts": "obs_ts",
}


def _repartition_by_site_hour(readings: DataFrame) -> DataFrame:
    return readings.repartition("site_id", "hour_ts")


def _aggregate_hourly_traffic(
    readings: DataFrame,
    arrange: Callable[[DataFrame], DataFrame] = _repartition_by_site_hour,
) -> DataFrame:
    """Clean the readings and compute their `hourly_means`, with each hour's latest timestamp as `last_ts`."""
    return hourly_means(
        clean_readings(readings, (*SCORE_COLUMNS, "obs_ts"), arrange),
        last_ts="max(obs_ts)",
    )


def _compute_site_stats(usable_hours: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute the statistics needed for scoring over each site's full history.

    These are the min and max of each scaled measure, the latest reading timestamp, and `fallback_hour`: the
    latest traffic hour, set only if the site's traffic and environment hours never overlap. `traffic` may hold
    the min/max columns per hour or per reading. Duplicate rows do not affect the result.
    """
    env_df = usable_hours.select(
        "site_id", floor_hour("obs_ts").alias("hour_ts"), *SCALED_MEASURES
    )
    combined_df = env_df.unionByName(
        traffic.select("site_id", "hour_ts", *_MIN_MAX_COLUMNS),
        allowMissingColumns=True,
    )
    # Only the overlap check groups by hour. Min/max values are partially aggregated per site before the shuffle.
    has_overlap = "count(nitrogen_dioxide) > 0 AND count(longest_travel_time) > 0"
    overlapping_hours = (
        combined_df.groupBy("site_id", "hour_ts")
        .agg(*named_exprs(meets=has_overlap))
        .filter("meets")
    )
    history = combined_df.unionByName(overlapping_hours, allowMissingColumns=True)
    return history.groupBy("site_id").agg(
        *build_agg_exprs(SCALED_MEASURES, "min", "max"),
        *named_exprs(
            travel_time_min="min(shortest_travel_time)",
            travel_time_max="max(longest_travel_time)",
        ),
        *named_exprs(traffic_last_ts="max(last_ts)"),
        floor_hour("IF(bool_or(meets), NULL, max(last_ts))").alias("fallback_hour"),
    )


def _with_proxy_scores(
    chosen: DataFrame, usable_hours: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Add the environment-based scores and the traffic join key `hour_ts` to the hours in `chosen`."""
    proxy_df = with_scores(chosen, _compute_site_stats(usable_hours, traffic))
    return proxy_df.withColumn("hour_ts", floor_hour("coalesce(fallback_hour, obs_ts)"))


def _compute_pressure_scores(
    proxy_df: DataFrame, traffic: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    # All hours of a site with a fallback join to the same traffic hour, so this join key can also be skewed.
    joined_df = salted_join(
        proxy_df, traffic, ["site_id", "hour_ts"], ["obs_ts"], salts=1
    )
    source = first_matching_label(
        {"proxy": "own_points IS NULL", "real": "fallback_hour IS NULL"},
        otherwise="recent",
    )
    weighted_sum = (
        f"{POLLUTION_WEIGHT}D * pollution_score + {TRAFFIC_WEIGHT}D * traffic_score"
    )
    return (
        joined_df.withColumns(
            {
                "traffic_score": F.coalesce(hour_score(), "traffic_proxy_score"),
                "traffic_source": source,
            }
        )
        .withColumn("pressure_score", clip(weighted_sum, 0, 100))
        .withColumns(
            {
                "risk_level": risk_level("pressure_score"),
                "risk_label": risk_label("pressure_score"),
            }
        )
        .selectExpr(
            *HOUR_KEY,
            *MEASURES,
            *PRESSURE_COLUMNS,
            "risk_label",
            "traffic_last_ts",
            *carried,
        )
    )


def scored_history(
    hours: DataFrame, readings: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return measures, scores and risk classes per usable environment hour, passing through `carried` columns.

    `traffic_source` is `real` for readings from the same hour, `recent` for the latest readings of a site
    whose traffic and environment hours never overlap, and `proxy` for the estimate.
    The readings are scanned once: their hourly aggregates are reused for the per-site statistics.
    """
    usable_hours = filter_usable_hours(hours)
    traffic = checkpointed(_aggregate_hourly_traffic(readings))
    return _compute_pressure_scores(
        _with_proxy_scores(usable_hours, usable_hours, traffic), traffic, carried
    )


def current_situation(hours: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each site's latest `scored_history` row, cleaning and scoring only one hour of readings per site."""
    usable_hours = filter_usable_hours(hours)
    usable_readings = filter_usable_readings(readings).select(
        "site_id", "hour_ts", *named_exprs(**_MIN_MAX_COLUMNS)
    )
    proxy_df = checkpointed(
        _with_proxy_scores(
            last_per_group(usable_hours, ["site_id"], ["obs_ts"]),
            usable_hours,
            usable_readings,
        )
    )
    matched_df = readings.withColumn("hour_ts", floor_hour("obs_ts")).join(
        proxy_df, ["site_id", "hour_ts"], "left_semi"
    )
    return _compute_pressure_scores(
        proxy_df, _aggregate_hourly_traffic(matched_df, lambda df: df)
    )
