"""Production model lifecycle for the daily pipeline: update the features, monitor drift, then retrain.

The feature table is append-only, so its row count serves as a version. Both reports store that count in their
metadata. A restart therefore reuses existing results, even if the model they evaluated has since been replaced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.jobs import environment, stage
from cityflow.jobs.models import add_baselines
from cityflow.learning import drift
from cityflow.learning.dataset import model_rows
from cityflow.learning.evaluation import compute_error_metrics, predict
from cityflow.learning.saved import MODEL_OUTPUT, load_model, train_and_save
from cityflow.storage.folders import staged
from cityflow.storage.tables import Table
from cityflow.storage.warehouse import Warehouse

BASELINES = "lifecycle_baselines"
DRIFT_REPORT = "lifecycle_drift_report"
LIFECYCLE_REPORT = "lifecycle_report"


def _json_table(warehouse: Warehouse, name: str) -> Table:
    return Table(warehouse.root / name, file_format="json")


def start(warehouse: Warehouse, initial_hours: DataFrame) -> None:
    """Save the initial model and baselines from the feature table's seed rows, once per warehouse."""
    baselines = _json_table(warehouse, BASELINES)
    if not baselines.exists():
        hours = (
            environment.get_or_create_feature_table(warehouse, initial_hours)
            .read()
            .filter("NOT appended")
        )
        train_and_save(warehouse.output(MODEL_OUTPUT), hours)
        add_baselines(baselines, drift.compute_site_profiles(model_rows(hours)))


def monitor(warehouse: Warehouse) -> DataFrame:
    """Check the feature table for drift using the saved baselines and model, and return the persisted report.

    Baselines for new sites are added after the report is written.
    """
    baselines = _json_table(warehouse, BASELINES)
    report = _json_table(warehouse, DRIFT_REPORT)
    hours = environment.read_features(warehouse)
    model_input = model_rows(hours)
    n_hours = hours.count()
    with staged(drift.compute_site_profiles(model_input)) as profiles:
        if report.notes().get("hours") != n_hours:
            predictions = predict(
                load_model(warehouse.output(MODEL_OUTPUT)), model_input
            )
            new_counts = (
                model_rows(hours.filter("appended"))
                .groupBy("site_id")
                .agg(*named_exprs(new_rows="count(*)"))
            )
            drift_df = drift.build_site_report(
                baselines.read(), profiles, predictions
            ).join(new_counts, "site_id", "left")
            report_df = drift_df.fillna(0, "new_rows").withColumn(
                "generated_at", F.current_timestamp()
            )
            report.replace(report_df, hours=n_hours)
        add_baselines(baselines, profiles)
    return report.read()


def retrain(warehouse: Warehouse) -> DataFrame:
    """Retrain on the full feature table, overwrite the saved model, and return the reloaded model's per-site errors."""
    hours = environment.read_features(warehouse)
    model_output = warehouse.output(MODEL_OUTPUT)
    train_and_save(model_output, hours)
    return compute_error_metrics(
        predict(load_model(model_output), model_rows(hours)), ["site_id"]
    )


def run(
    warehouse: Warehouse, weather: DataFrame, air: DataFrame, initial_hours: DataFrame
) -> DataFrame:
    """Run one cycle, and return each site's drift status and MAE before and after retraining.

    If the feature table has no new rows since the last cycle, the existing model and report are kept.
    """
    report = _json_table(warehouse, LIFECYCLE_REPORT)
    with stage("first model and baselines"):
        start(warehouse, initial_hours)
    environment.update_features(warehouse, weather, air, initial_hours)
    hours = warehouse.table(environment.FEATURES_TABLE).read()
    if report.notes().get("hours") != (n_hours := hours.count()):
        with stage("copy features"):
            warehouse.output(environment.FEATURES_CSV).write_csv(hours)
        with stage("monitor"):
            count_cols = ("n_rows", "new_rows", "alert_count")
            metrics_before = monitor(warehouse).selectExpr(
                "site_id", *count_cols, "status", "mae AS mae_before"
            )
        with stage("retrain"):
            metrics_after = retrain(warehouse).selectExpr("site_id", "mae AS mae_after")
            report.replace(metrics_before.join(metrics_after, "site_id"), hours=n_hours)
    return report.read()
