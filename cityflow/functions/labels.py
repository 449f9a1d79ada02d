"""Column expressions for categorical labels and lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityflow.functions import literal

# Risk class thresholds on the 0..100 score.
WATCH_SCORE = 35
CRITICAL_SCORE = 65

# Health limits, in micrograms per cubic metre.
NO2_LIMIT = 40
PM10_LIMIT = 50
PM2_5_LIMIT = 25

NO2_BANDS = ("good", "moderate", "high", "very_high")

# Display colours for traffic statuses and risk classes.
GREEN, AMBER, RED, GREY = "#0CAF6D", "#D97706", "#DC2626", "#9CA3AF"
STATUS_COLOURS = {"freeflow": GREEN, "heavy": AMBER, "congested": RED}
RISK_COLOURS = {"normal": GREEN, "watch": AMBER, "critical": RED}


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the first label whose SQL condition is true, or `otherwise` if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return F.expr(
        f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"
    )


def lookup(
    key: str, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    """Look up the key in `mapping`, returning `default` for unmapped or null keys."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}" for name, value in mapping.items()
    )
    return F.expr(f"CASE {key} {branches} ELSE {literal(default)} END")


def risk_level(score: str) -> Column:
    """Return the risk class used in the history. A score equal to a threshold gets the lower class."""
    return first_matching_label(
        {
            "critical": f"{score} > {CRITICAL_SCORE}",
            "watch": f"{score} > {WATCH_SCORE}",
            "normal": f"{score} IS NOT NULL",
        }
    )


def risk_label(score: str) -> Column:
    """Return the risk class used for decisions. A score equal to a threshold gets the higher class."""
    return first_matching_label(
        {
            "critical": f"{score} >= {CRITICAL_SCORE}",
            "watch": f"{score} >= {WATCH_SCORE}",
            "normal": f"{score} IS NOT NULL",
        }
    )


def no2_band(concentration: str) -> Column:
    """Return the health band for a nitrogen dioxide concentration."""
    limits = ("< 10", "< 25", f"<= {NO2_LIMIT}", f"> {NO2_LIMIT}")
    return first_matching_label(
        {band: f"{concentration} {limit}" for band, limit in zip(NO2_BANDS, limits)}
    )
