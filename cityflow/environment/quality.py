"""Data quality checks for hourly environment records: value ranges, freshness and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.calendar import HOUR_SECONDS, floor_hour, utc_date
from cityflow.functions.labels import first_matching_label
from cityflow.operators.checks import check_rules
from cityflow.operators.series import sessionize

# Validation rule per measure. Nulls do not count as violations.
_RULES = {"temperature_2m": "temperature_2m > -10 AND temperature_2m < 50"} | {
    name: f"{name} >= 0"
    for name in (
        "precipitation",
        "wind_speed_10m",
        "pm2_5",
        "pm10",
        "nitrogen_dioxide",
        "ozone",
    )
}


def count_rule_violations(hours: DataFrame) -> DataFrame:
    """Count out-of-range values per site and measure, and report the timestamp of the first violation."""
    rule_aggregates = {
        name: named_exprs(
            checked_rows=f"count({name})",
            violations=f"count_if(NOT ({rule}))",
            first_violation_ts=f"min(obs_ts) FILTER (WHERE NOT ({rule}))",
        )
        for name, rule in _RULES.items()
    }
    return check_rules(hours, ["site_id"], rule_aggregates)


def _summarize_coverage(df: DataFrame, prefix: str) -> DataFrame:
    metrics = {"rows": "count(*)", "first_ts": "min(obs_ts)", "last_ts": "max(obs_ts)"}
    return df.groupBy("site_id").agg(
        *named_exprs(**{f"{prefix}_{name}": expr for name, expr in metrics.items()})
    )


def compute_freshness(
    sites: DataFrame, hours: DataFrame, clean_traffic: DataFrame
) -> DataFrame:
    """Report each site's environment and traffic coverage, and the gap in days between their latest dates."""
    coverage = (
        sites.select("site_id", "site_name")
        .join(_summarize_coverage(hours, "env"), "site_id", "left")
        .join(_summarize_coverage(clean_traffic, "traffic"), "site_id", "left")
        .fillna(0, ["env_rows", "traffic_rows"])
        .withColumn(
            "gap_days", F.datediff(utc_date("traffic_last_ts"), utc_date("env_last_ts"))
        )
    )
    state = first_matching_label(
        {
            "no_data": "env_rows = 0 AND traffic_rows = 0",
            "no_env": "env_rows = 0",
            "no_traffic": "traffic_rows = 0",
            "aligned": "gap_days = 0",
        },
        otherwise="apart",
    )
    return coverage.withColumn("state", state)


def find_coverage_gaps(hours: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing clock hours between each site's first and last observation."""
    sessions = sessionize(
        hours.withColumn("hour_ts", floor_hour("obs_ts")),
        ["site_id"],
        "hour_ts",
        HOUR_SECONDS,
        {},
    )
    # Sessions are at least two hours apart, so the time range bounds the size of each site's window partition.
    with_next_start = sessions.selectExpr(
        "*", "lead(start_ts) OVER (PARTITION BY site_id ORDER BY start_ts) AS next_ts"
    )
    return with_next_start.filter("next_ts IS NOT NULL").selectExpr(
        "site_id",
        "end_ts + INTERVAL 1 HOUR AS first_missing_ts",
        "next_ts - INTERVAL 1 HOUR AS last_missing_ts",
        f"(unix_seconds(next_ts) - unix_seconds(end_ts)) DIV {HOUR_SECONDS} - 1 AS missing_hours",
    )
