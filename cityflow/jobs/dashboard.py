"""Dashboard tables and CSV export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cityflow.functions.calendar import utc_date, within_dates
from cityflow.operators.ranking import last_per_group
from cityflow.risk.pressure import scored_history
from cityflow.schema import HOUR_KEY, MEASURES
from cityflow.storage.warehouse import Warehouse

HISTORY_TABLE = "scored_history"
SITUATION_TABLE = "current_situation"
PERIOD_EXPORT = "env_period_csv"


def refresh(
    warehouse: Warehouse,
    hours: DataFrame,
    readings: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the scored history and the latest per-site snapshot, and return the snapshot.

    The date range only filters the output; scores are always computed from the full history.
    `carried` lists the columns of `hours` to pass through to the history table.
    """
    filtered = scored_history(hours, readings, carried).filter(
        within_dates("obs_ts", start_date, end_date)
    )
    history = warehouse.output(HISTORY_TABLE).write_parquet(filtered)
    metrics = history.select(
        *HOUR_KEY,
        "pressure_score",
        "pollution_score",
        "traffic_score",
        "traffic_source",
        "risk_label",
        "nitrogen_dioxide",
        "pm2_5",
        "temperature_2m",
        "traffic_last_ts",
    )
    latest = last_per_group(metrics, ["site_id"], ["obs_ts"])
    snapshot = latest.withColumn(
        "dates_differ", utc_date("obs_ts") != utc_date("traffic_last_ts")
    )
    return warehouse.output(SITUATION_TABLE).write_parquet(snapshot)


def export_period(
    warehouse: Warehouse,
    hours: DataFrame,
    readings: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Overwrite the CSV export with the scored records in the inclusive date range, then read it back."""
    score_cols = (
        "pollution_score",
        "traffic_score",
        "traffic_source",
        "pressure_score",
        "risk_level",
    )
    filtered = scored_history(hours, readings).filter(
        within_dates("obs_ts", start_date, end_date)
    )
    return warehouse.output(PERIOD_EXPORT).write_csv(
        filtered.selectExpr(*HOUR_KEY, *MEASURES, *score_cols), bom=True
    )
