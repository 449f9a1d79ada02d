"""Historical risk analysis: daily aggregates, critical episodes and regression of pollution on traffic."""

from pyspark.sql import DataFrame

from cityflow.functions import named_exprs
from cityflow.functions.calendar import HOUR_SECONDS, floor_hour, utc_date
from cityflow.operators.series import asof_join, sessionize
from cityflow.operators.statistics import fit_linear_regression, melt
from cityflow.schema import AIR_MEASURES, HOUR_KEY

# Score differences below this tolerance are treated as floating-point error.
SCORE_RESOLUTION = 1e-9


def daily_risk(scored_df: DataFrame) -> DataFrame:
    """Aggregate by site and date: hours per risk level, hours with measured traffic, and mean and max score."""
    level_count_exprs = {
        f"{level}_hours": f"count_if(risk_level = '{level}')"
        for level in ("normal", "watch", "critical")
    }
    return scored_df.groupBy("site_id", utc_date("obs_ts").alias("obs_date")).agg(
        *named_exprs(
            n_hours="count(*)",
            **level_count_exprs,
            unscored_hours="count_if(risk_level IS NULL)",
            real_traffic_hours="count_if(traffic_source = 'real')",
            mean_score="avg(pressure_score)",
            max_score="max(pressure_score)",
        )
    )


def find_critical_episodes(scored_df: DataFrame) -> DataFrame:
    """Sessionize consecutive critical hours into episodes, with their peak score and NO2."""
    peak_columns = {"peak_score": "pressure_score", "peak_no2": "nitrogen_dioxide"}
    episodes = sessionize(
        scored_df.filter("risk_level = 'critical'"),
        ["site_id"],
        "obs_ts",
        HOUR_SECONDS,
        peak_columns,
    )
    return episodes.withColumnRenamed("n_rows", "n_hours")


def join_last_known_traffic(hours: DataFrame, hourly_traffic: DataFrame) -> DataFrame:
    """As-of join each environment hour to its site's last known traffic hour, adding its age in whole hours."""
    value_columns = ("traffic_real_score", "avg_speed", "routes_observed")
    traffic = hourly_traffic.selectExpr(
        "site_id", "hour_ts AS traffic_hour_ts", *value_columns
    )
    joined_df = asof_join(
        hours.select(*HOUR_KEY), traffic, ["site_id"], "obs_ts", "traffic_hour_ts"
    )
    age_sql = (
        f"(unix_seconds(obs_ts) - unix_seconds(traffic_hour_ts)) DIV {HOUR_SECONDS}"
    )
    return joined_df.selectExpr(
        *HOUR_KEY, "traffic_hour_ts", f"{age_sql} AS age_hours", *value_columns
    )


def regress_pollution_on_traffic(
    hours: DataFrame, hourly_traffic: DataFrame
) -> DataFrame:
    """Fit a linear regression of each pollutant on the same hour's traffic score, per site."""
    traffic = hourly_traffic.selectExpr("site_id", "hour_ts", "traffic_real_score AS x")
    joined_df = hours.withColumn("hour_ts", floor_hour("obs_ts")).join(
        traffic, ["site_id", "hour_ts"]
    )
    long_df = melt(joined_df, ["site_id", "x"], AIR_MEASURES, "pollutant", "y")
    return fit_linear_regression(long_df, ["site_id", "pollutant"], SCORE_RESOLUTION)


def proxy_accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute per-site error metrics for the traffic proxy score, over hours that also have a measured score.

    A positive `bias` means that the proxy overestimates, so hours without traffic readings are scored too high.
    """
    errors_df = scored_df.filter("traffic_source = 'real'").selectExpr(
        "*", "traffic_proxy_score - traffic_score AS error"
    )
    return errors_df.groupBy("site_id").agg(
        *named_exprs(
            n_hours="count(*)",
            bias="avg(error)",
            mae="avg(abs(error))",
            worst_error="max(abs(error))",
        )
    )
