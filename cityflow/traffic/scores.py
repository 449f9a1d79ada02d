"""Congestion scores from 0 to 100, per reading and per hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.labels import lookup
from cityflow.functions.numbers import clip, finite_or_null_columns, min_max
from cityflow.functions.parsing import category
from cityflow.operators.joins import salted_join
from cityflow.operators.quantiles import exact_medians
from cityflow.operators.scaling import build_agg_exprs, compute_bounds

# Congestion pressure per status, from 0 to 100. Any other status is treated as unknown.
STATUS_PRESSURE = {"freeflow": 0.0, "heavy": 65.0, "congested": 100.0, "unknown": 35.0}

# Score weights: status 50%, speed 35%, travel time 15%.
_BASE_SCORE_EXPR = "0.5D * status_pressure + 35 * speed_pressure"
_TRAVEL_TIME_WEIGHT = 15

SCORE_COLUMNS = ("hour_ts", "route", "avg_speed", "max_speed", "travel_time", "status")
HOURLY_COLUMNS = (
    "site_id",
    "hour_ts",
    "traffic_real_score",
    "avg_speed",
    "readings",
    "routes_observed",
)


def _with_pressures(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "status_pressure": lookup(
                "status", STATUS_PRESSURE, STATUS_PRESSURE["unknown"]
            ),
            "speed_pressure": clip(
                "coalesce(1 - try_divide(avg_speed, max_speed), 0D)", 0, 1
            ),
        }
    )


def reading_scores(readings: DataFrame) -> DataFrame:
    """Compute the score and its three components for every timestamped raw reading, even if incomplete.

    Missing travel times are imputed with the site's median to avoid biasing the score.
    """
    numeric_columns = ("avg_speed", "max_speed", "travel_time")
    # Apply the null filters the joins would infer, so all uses of `deduped` have the same plan and share one shuffle.
    timestamped = readings.filter(
        "obs_ts IS NOT NULL AND site_id IS NOT NULL"
    ).withColumns(
        finite_or_null_columns(numeric_columns) | {"status": category("status")}
    )
    input_columns = (
        "reading_id",
        "site_id",
        "travel_time",
        "status_pressure",
        "speed_pressure",
    )
    deduped = _with_pressures(timestamped).select(*input_columns).distinct()
    medians = exact_medians(
        deduped, ["travel_time"], ["site_id"], ["reading_id"], mixed=True
    )
    site_stats = medians.join(
        compute_bounds(timestamped, ["travel_time"], ["site_id"]), "site_id"
    )
    imputed = salted_join(deduped, site_stats, ["site_id"], ["reading_id"]).withColumn(
        "travel_time", F.expr("coalesce(travel_time, travel_time_median)")
    )
    return imputed.withColumn("time_pressure", min_max("travel_time")).selectExpr(
        "reading_id",
        "site_id",
        "status_pressure",
        "speed_pressure",
        "time_pressure",
        f"{_BASE_SCORE_EXPR} + {_TRAVEL_TIME_WEIGHT} * time_pressure AS score",
    )


def hourly_means(
    clean_df: DataFrame, group_keys: Sequence[str] = ("site_id",), **extra_aggs: str
) -> DataFrame:
    """Aggregate the score inputs by `group_keys` and hour, along with any SQL aggregates in `extra_aggs`.

    The score is linear in travel time, so the mean score can be derived from the mean travel time. Site
    bounds can therefore be joined to the hourly aggregates instead of to every reading.
    """
    return (
        _with_pressures(clean_df)
        .groupBy(*group_keys, "hour_ts")
        .agg(
            *named_exprs(
                own_points=f"avg({_BASE_SCORE_EXPR})",
                travel_time="avg(travel_time)",
                shortest_travel_time="min(travel_time)",
                longest_travel_time="max(travel_time)",
                avg_speed="avg(avg_speed)",
                readings="count(*)",
                routes_observed="count(DISTINCT route)",
                **extra_aggs,
            )
        )
    )


def hour_score() -> Column:
    """Return the score of an `hourly_means` row joined to its site's `travel_time_min` and `travel_time_max`."""
    # Clamp to [0, 1] because floating-point rounding can push a mean just outside the min/max bounds.
    time_pressure = F.least(F.greatest(min_max("travel_time"), F.lit(0.0)), F.lit(1.0))
    return F.expr("own_points") + time_pressure * _TRAVEL_TIME_WEIGHT


def hourly_scores(clean_df: DataFrame) -> DataFrame:
    """Compute the mean score, mean speed, reading count and distinct route count per site and hour."""
    with_bounds = salted_join(
        hourly_means(clean_df),
        compute_bounds(clean_df, ["travel_time"], ["site_id"]),
        ["site_id"],
        ["hour_ts"],
    )
    return with_bounds.withColumn("traffic_real_score", hour_score()).selectExpr(
        *HOURLY_COLUMNS
    )


def current_scores(clean_df: DataFrame) -> DataFrame:
    """Return each site's latest `hourly_scores` row, with the site's total reading count as `selected_readings`.

    Routes are counted for the latest hour only.
    """
    site_stats = clean_df.groupBy("site_id").agg(
        *build_agg_exprs(["travel_time"], "min", "max"),
        *named_exprs(hour_ts="max(hour_ts)", selected_readings="count(*)"),
    )
    join_keys = ["site_id", "hour_ts"]
    latest = hourly_means(clean_df.join(site_stats, join_keys, "left_semi")).join(
        site_stats, join_keys
    )
    return latest.select(
        *join_keys,
        hour_score().alias("traffic_real_score"),
        "avg_speed",
        "routes_observed",
        "selected_readings",
    )
