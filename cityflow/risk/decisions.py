"""Explanations and recommended actions for hourly risk scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.calendar import is_rush_hour
from cityflow.functions.labels import NO2_LIMIT, first_matching_label

# Wind speed in m/s above which pollutants disperse.
DISPERSION_WIND_SPEED = 3

_FACT_CONDITIONS = {
    "no2_above_limit": f"nitrogen_dioxide > {NO2_LIMIT}",
    "rush_hour": "rush",
    "rain": "precipitation > 0",
}

# SQL expressions for each risk label's actions, in priority order.
_ACTIONS_BY_RISK = {
    "critical": (
        "'reduce_traffic'",
        "'lower_speed_limits'",
        "'alert_population'",
        "'boost_public_transport'",
    ),
    "watch": (
        "'optimise_signals'",
        "IF(rush, 'extend_slow_zones', 'keep_slow_zones')",
        "'promote_soft_mobility'",
    ),
    "normal": (
        "'plan_prevention'",
        "'analyse_trends'",
        f"IF(wind_speed_10m > {DISPERSION_WIND_SPEED}, 'dispersion_good', 'dispersion_weak')",
    ),
}


def with_context(scored_df: DataFrame) -> DataFrame:
    """Add the score's `dominant_factor` and the `facts` array used in decision reports."""
    facts_sql = ", ".join(
        f"IF({condition}, '{fact}', NULL)"
        for fact, condition in _FACT_CONDITIONS.items()
    )
    dominant_factor = first_matching_label(
        {
            "pollution": "pollution_score >= traffic_score",
            "traffic": "pollution_score < traffic_score",
        }
    )
    return (
        scored_df.withColumn("rush", is_rush_hour("obs_ts"))
        .withColumns(
            {
                "dominant_factor": dominant_factor,
                "facts": F.expr(f"array_compact(array({facts_sql}))"),
            }
        )
        .drop("rush")
    )


def recommend_actions(scored_df: DataFrame) -> DataFrame:
    """Explode each scored hour into one row per action for its `risk_label`, numbered by priority."""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN array({', '.join(actions)})"
        for label, actions in _ACTIONS_BY_RISK.items()
    )
    actions_df = scored_df.withColumn("rush", is_rush_hour("obs_ts")).selectExpr(
        "site_id",
        "obs_ts",
        "risk_label",
        f"posexplode(CASE risk_label {when_clauses} END) AS (action_no, action_code)",
    )
    return actions_df.withColumn("action_no", F.expr("action_no + 1"))


def build_summaries(scored_df: DataFrame) -> DataFrame:
    """Build a text summary per hour: risk label, score and dominant factor when available, plus notable facts."""
    sentence_exprs = {
        "no2_above_limit": f"format_string('NO2 is at %.1f µg/m³, above the limit of {NO2_LIMIT}.', nitrogen_dioxide)",
        "rush_hour": "'It is rush hour.'",
        "rain": "'Rain is washing the air.'",
    }
    headline_sql = """IF(pressure_score IS NULL, 'The risk score is unavailable.', format_string(
        'Risk is %s at %.0f/100, mainly from %s (pollution %.0f, %s traffic %.0f).',
        risk_label, pressure_score, dominant_factor, pollution_score, traffic_source, traffic_score
    ))"""
    facts_sql = ", ".join(
        f"IF(array_contains(facts, '{fact}'), {expr}, NULL)"
        for fact, expr in sentence_exprs.items()
    )
    context_df = with_context(scored_df)
    return context_df.selectExpr(
        "site_id",
        "obs_ts",
        "risk_label",
        f"concat_ws(' ', {headline_sql}, {facts_sql}) AS summary",
    )
