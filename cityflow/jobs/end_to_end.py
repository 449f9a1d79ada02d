"""End-to-end pipeline from the landed feeds to the dashboard."""

from pyspark.sql import DataFrame

from cityflow.jobs import dashboard, environment, stage, traffic
from cityflow.risk.pressure import PRESSURE_COLUMNS
from cityflow.schema import HOUR_KEY, MEASURES
from cityflow.session import run_in_parallel
from cityflow.storage.warehouse import Warehouse


def run_end_to_end(
    warehouse: Warehouse,
    sites: DataFrame,
    responses: DataFrame,
    initial_readings: DataFrame,
    weather: DataFrame,
    air: DataFrame,
    initial_hours: DataFrame,
) -> DataFrame:
    """Run the traffic and environment pipelines, refresh the dashboard, and return the scored history.

    The pipelines run in parallel. If one fails, the other still finishes, but the dashboard is not refreshed.
    Scores use the clean layer, which includes sites that fail the quality gate. `is_new` flags appended records
    with no null key columns. It is stored in the history to avoid a join to the feature table.
    """
    pipelines = [
        lambda: traffic.run_hourly_pipeline(
            warehouse, sites, responses, initial_readings
        ),
        lambda: environment.update_features(warehouse, weather, air, initial_hours),
    ]
    run_in_parallel(warehouse.spark, lambda pipeline: pipeline(), pipelines)
    features, clean_traffic = (
        warehouse.table(name).read()
        for name in (environment.FEATURES_TABLE, traffic.CLEAN_TABLE)
    )
    is_new_sql = "appended AND site_id IS NOT NULL AND obs_ts IS NOT NULL AS is_new"
    with stage("refresh dashboard"):
        dashboard.refresh(
            warehouse,
            features.selectExpr(*HOUR_KEY, *MEASURES, is_new_sql),
            clean_traffic,
            carried=["is_new"],
        )
    history = warehouse.spark.read.parquet(
        warehouse.output(dashboard.HISTORY_TABLE).path()
    )
    return history.select(*HOUR_KEY, "is_new", *PRESSURE_COLUMNS)
