"""Pollution and traffic proxy scores (0 to 100), computed without road data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.environment.features import rain_flag
from cityflow.functions import named_exprs
from cityflow.functions.calendar import is_rush_hour, utc_date
from cityflow.functions.numbers import clip, min_max
from cityflow.operators.joins import salted_join
from cityflow.operators.ranking import top_per_group
from cityflow.operators.scaling import compute_bounds, min_max_scale

# Each weight is the pollutant's maximum contribution to the score.
POLLUTION_WEIGHTS = {
    "nitrogen_dioxide": 38,
    "pm10": 24,
    "pm2_5": 24,
    "carbon_monoxide": 14,
}

SCALED_MEASURES = (*POLLUTION_WEIGHTS, "wind_speed_10m")


def _pollution_score(suffix: str) -> Column:
    return F.expr(
        " + ".join(
            f"{weight} * {name}{suffix}" for name, weight in POLLUTION_WEIGHTS.items()
        )
    )


def compute_site_bounds(usable_hours: DataFrame) -> DataFrame:
    """Compute the min and max of every scaled measure over each site's history."""
    return compute_bounds(usable_hours, SCALED_MEASURES, ["site_id"])


def with_scores(usable_hours: DataFrame, site_bounds: DataFrame) -> DataFrame:
    """Add `pollution_score`, `traffic_proxy_score`, their flags and the columns of `site_bounds`.

    `site_bounds` must contain the `compute_site_bounds` output for a history that includes these hours. The
    traffic proxy increases with rush hour, rain, high carbon monoxide and low wind speed.
    """
    scaled = salted_join(
        usable_hours, site_bounds, ["site_id"], ["obs_ts"]
    ).withColumns(
        {f"{name}_scaled": min_max(name) for name in SCALED_MEASURES}
        | {"rush_flag": is_rush_hour("obs_ts").cast("int"), "rain_flag": rain_flag()}
    )
    proxy_sql = "45 * rush_flag + 22 * rain_flag + 25 * carbon_monoxide_scaled + 8 * (1 - wind_speed_10m_scaled)"
    return scaled.withColumns(
        {
            "pollution_score": _pollution_score("_scaled"),
            "traffic_proxy_score": F.expr(proxy_sql),
        }
    )


def score_with_saved_bounds(hours: DataFrame, saved_bounds: DataFrame) -> DataFrame:
    """Add `pollution_score` to new records using saved `compute_site_bounds` output. Supports streaming.

    Out-of-range values are clipped to the nearest bound. Sites without bounds get a null score.
    """
    joined = salted_join(
        hours, saved_bounds.selectExpr("*", "true AS known"), ["site_id"], ["obs_ts"]
    )
    scaled = joined.withColumns(
        {f"{name}_scaled": min_max(name) for name in POLLUTION_WEIGHTS}
    )
    clipped = scaled.withColumns(
        {f"{name}_scaled": clip(f"{name}_scaled", 0, 1) for name in POLLUTION_WEIGHTS}
    )
    return clipped.select(
        *hours.columns,
        F.when(F.col("known"), _pollution_score("_scaled")).alias("pollution_score"),
    )


def rank_most_polluted_sites(
    hours: DataFrame, sites: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` sites per date by mean pollution score, min-max scaled across the whole network."""
    scored = min_max_scale(hours, list(POLLUTION_WEIGHTS)).withColumn(
        "score", _pollution_score("")
    )
    daily_scores = scored.groupBy(utc_date("obs_ts").alias("obs_date"), "site_id").agg(
        *named_exprs(mean_score="avg(score)", n_hours="count(score)")
    )
    order_by = [F.round("mean_score", 9).desc(), F.col("site_id")]
    top_sites = top_per_group(
        daily_scores.filter("n_hours > 0"), ["obs_date"], order_by, top_n, "site_rank"
    )
    return top_sites.join(sites, "site_id", "left").select(
        "obs_date", "site_id", "site_name", "site_rank", "mean_score", "n_hours"
    )
