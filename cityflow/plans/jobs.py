"""Batch jobs. Each writes to `warehouse_dir`, defaulting to a new subdirectory of the shared checkpoint directory."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cityflow.functions.calendar import before_date
from cityflow.jobs import (
    dashboard,
    end_to_end,
    environment,
    lifecycle,
    models,
    pages,
    traffic,
    traffic_files,
)
from cityflow.jobs.inputs import current_hours, current_readings
from cityflow.learning.boosting import BOOSTED_TREES
from cityflow.learning.comparison import CANDIDATES
from cityflow.learning.dataset import model_rows
from cityflow.learning.drift import BASELINE_END
from cityflow.learning.saved import save_model
from cityflow.schema import READING_VALUES
from cityflow.sources.tables import read_table
from cityflow.storage.database import Database
from cityflow.storage.warehouse import Warehouse


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def traffic_ingest_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the traffic feed, skipping existing readings, and return the inserted rows."""
    inputs = _read_tables(spark, data_dir, "traffic_responses", "traffic_readings")
    inserted_df = traffic.ingest(Warehouse(spark, warehouse_dir), *inputs)
    return inserted_df.select("site_id", *READING_VALUES, "response_id", "ingested_at")


def traffic_hourly_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Run the hourly pipeline (ingest, clean, validate, publish) and return each site's counts and quality status."""
    inputs = _read_tables(
        spark, data_dir, "sites", "traffic_responses", "traffic_readings"
    )
    database = Database(spark, jdbc_url) if jdbc_url else None
    return traffic.run_hourly_pipeline(
        Warehouse(spark, warehouse_dir), *inputs, database
    )


def traffic_preprocess_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    condition: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write parsed and cleaned CSV layers from the raw traffic documents and return the cleaned layer."""
    documents_df = read_table(spark, data_dir, "traffic_documents")
    return traffic_files.preprocess(
        Warehouse(spark, warehouse_dir), documents_df, condition, limit
    )


def traffic_direct_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the CSV of each site's latest clean readings directly from the feed and return its contents."""
    responses_df = read_table(spark, data_dir, "traffic_responses")
    return traffic_files.refresh_latest_readings(
        Warehouse(spark, warehouse_dir), responses_df
    )


def traffic_csv_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all clean readings as CSV for spreadsheets and return the rows read back from the export."""
    return traffic_files.export(
        Warehouse(spark, warehouse_dir), read_table(spark, data_dir, "traffic_readings")
    )


def traffic_cleaning_losses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows rejected during cleaning and return row counts by site and outcome."""
    readings_df = read_table(spark, data_dir, "traffic_readings")
    return traffic_files.quarantine_rejected_rows(
        Warehouse(spark, warehouse_dir), readings_df
    )


def traffic_quality_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each site's data quality metrics before and after cleaning as JSON and return the report."""
    inputs = _read_tables(spark, data_dir, "sites", "traffic_readings")
    return traffic_files.write_quality_report(
        Warehouse(spark, warehouse_dir), *inputs
    ).drop("checked_at")


def traffic_history_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge stored readings, feed, documents and CSV files into a clean history and return it with each row's source."""
    inputs = _read_tables(
        spark,
        data_dir,
        "traffic_readings",
        "traffic_responses",
        "traffic_documents",
        "traffic_files",
    )
    return traffic.rebuild_history(Warehouse(spark, warehouse_dir), *inputs)


def env_ingest_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the weather and air-quality runs into the hourly table and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    environment.ingest(
        warehouse,
        *_read_tables(
            spark, data_dir, "weather_responses", "air_responses", "env_hours"
        )
    )
    return warehouse.table(environment.STORE_TABLE).read()


def env_replace_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload each site's hourly records from its latest valid run and return the hourly table."""
    inputs = _read_tables(
        spark, data_dir, "weather_responses", "air_responses", "env_hours"
    )
    return environment.reload_sites(Warehouse(spark, warehouse_dir), *inputs).read()


def env_feature_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new hourly records from the environment documents to the feature table and return the table."""
    inputs = _read_tables(spark, data_dir, "env_documents", "env_hours")
    return environment.load_documents(Warehouse(spark, warehouse_dir), *inputs).read()


def env_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    candidates: Collection[str] = CANDIDATES,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Run the daily pipeline (upsert, update and validate features, compare models) and return each site's counts."""
    inputs = _read_tables(
        spark, data_dir, "sites", "weather_responses", "air_responses", "env_hours"
    )
    database = Database(spark, jdbc_url) if jdbc_url else None
    return environment.run_daily_pipeline(
        Warehouse(spark, warehouse_dir), *inputs, candidates, database
    )


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write the scored history and the latest snapshot per site, and return the snapshot. Traffic data is optional."""
    warehouse = Warehouse(spark, warehouse_dir)
    hours_df = current_hours(warehouse, data_dir)
    readings_df = current_readings(warehouse, data_dir)
    return dashboard.refresh(warehouse, hours_df, readings_df, first_date, last_date)


def feeds_to_dashboard_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run both pipelines, refresh the dashboard from their output and return the scored history."""
    traffic_inputs = _read_tables(
        spark, data_dir, "sites", "traffic_responses", "traffic_readings"
    )
    env_inputs = _read_tables(
        spark, data_dir, "weather_responses", "air_responses", "env_hours"
    )
    return end_to_end.run_end_to_end(
        Warehouse(spark, warehouse_dir), *traffic_inputs, *env_inputs
    )


def traffic_page_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    statuses: Collection[str] = ("heavy", "congested"),
) -> DataFrame:
    """Publish the traffic panels and map with a shared status filter and return each site's overview."""
    warehouse = Warehouse(spark, warehouse_dir)
    hours_df = current_hours(warehouse, data_dir)
    readings_df = current_readings(warehouse, data_dir)
    zones_df = read_table(spark, data_dir, "zones")
    return pages.build_traffic_overview(
        pages.publish_traffic_page(warehouse, readings_df, zones_df, hours_df, statuses)
    )


def env_period_report_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_date: date | None = date(2025, 3, 24),
    last_date: date | None = date(2025, 4, 6),
) -> DataFrame:
    """Publish trend, pollutant, correlation and coverage panels for a date range and return them in long format."""
    warehouse = Warehouse(spark, warehouse_dir)
    panels = pages.publish_environment_page(
        warehouse, current_hours(warehouse, data_dir), first_date, last_date
    )
    return pages.build_environment_overview(panels)


def env_period_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_date: date = date(2025, 3, 24),
    last_date: date = date(2025, 4, 6),
) -> DataFrame:
    """Export the scored hours in a date range as CSV for spreadsheets and return the rows read back from the export."""
    warehouse = Warehouse(spark, warehouse_dir)
    hours_df = current_hours(warehouse, data_dir)
    readings_df = current_readings(warehouse, data_dir)
    return dashboard.export_period(
        warehouse, hours_df, readings_df, first_date, last_date
    )


def no2_training_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train, test, cross-validate and save the boosted model, and return its metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    return models.train(warehouse, current_hours(warehouse, data_dir))


def model_comparison_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    candidates: Collection[str] = CANDIDATES,
) -> DataFrame:
    """Test and cross-validate the regressors (six by default), write the ranked report and return one row per model."""
    warehouse = Warehouse(spark, warehouse_dir)
    return models.compare_models(
        warehouse, current_hours(warehouse, data_dir), candidates
    )


def drift_monitor_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    baseline_end: date = BASELINE_END,
) -> DataFrame:
    """Monitor drift across all hourly records and return the report.

    The baselines and the monitor's model, which is separate from the production one, use data before `baseline_end`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    hours_df = current_hours(warehouse, data_dir)
    baseline_df = hours_df.filter(before_date("obs_ts", baseline_end))
    if not warehouse.output(models.DRIFT_MODEL).exists():
        (model,) = BOOSTED_TREES.fit_each(model_rows(baseline_df), ["true"])
        if model:
            save_model(warehouse.output(models.DRIFT_MODEL), model)
    if not warehouse.output(models.BASELINES).exists():
        models.monitor_drift(warehouse, baseline_df)
    return models.monitor_drift(warehouse, hours_df).select(
        "site_id",
        "n_rows",
        "status",
        "alert_count",
        "no2_mean_current",
        "no2_mean_predicted",
        "mae",
    )


def model_lifecycle_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the features, check the production model for drift, retrain it and return each site's results."""
    inputs = _read_tables(
        spark, data_dir, "weather_responses", "air_responses", "env_hours"
    )
    return lifecycle.run(Warehouse(spark, warehouse_dir), *inputs)
