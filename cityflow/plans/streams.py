"""Streaming queries over the landing tables. Each processes all available files and returns its output table.

Rerunning with the same `warehouse_dir` resumes from the checkpoint. With an `interval`, the query keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from cityflow.jobs.inputs import current_hours
from cityflow.sources.tables import read_stream, read_table
from cityflow.storage.warehouse import Warehouse
from cityflow.streaming import environment, traffic
from cityflow.traffic.scores import HOURLY_COLUMNS


def stream_traffic_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate readings by site, timestamp and route, storing only the first."""
    readings_df = read_stream(spark, data_dir, "traffic_readings")
    return traffic.store_first_readings(
        readings_df, Warehouse(spark, warehouse_dir), interval
    ).result()


def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep each site's hourly traffic score up to date."""
    readings_df = read_stream(spark, data_dir, "traffic_readings")
    hourly_scores = traffic.maintain_hourly_scores(
        readings_df, Warehouse(spark, warehouse_dir), interval
    )
    return hourly_scores.result().select(*HOURLY_COLUMNS)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor data quality and late-arriving readings per site and arrival hour."""
    readings_df = read_stream(spark, data_dir, "traffic_readings")
    return traffic.monitor_quality(
        readings_df, Warehouse(spark, warehouse_dir), interval
    ).result()


def stream_route_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each route's latest speed, status and position for a live map."""
    readings_df = read_stream(spark, data_dir, "traffic_readings")
    return traffic.maintain_route_status(
        readings_df, Warehouse(spark, warehouse_dir), interval
    ).result()


def stream_env_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert environment documents into an hourly table, keeping the latest revision."""
    documents_df = read_stream(spark, data_dir, "env_documents")
    hours_df = read_table(spark, data_dir, "env_hours")
    return environment.upsert_documents(
        documents_df, Warehouse(spark, warehouse_dir), hours_df, interval
    ).result()


def stream_env_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the weather and air-quality streams as their responses arrive."""
    weather_df, air_df = (
        read_stream(spark, data_dir, name)
        for name in ("weather_responses", "air_responses")
    )
    return environment.join_feeds(
        weather_df, air_df, Warehouse(spark, warehouse_dir), interval
    ).result()


def stream_pollution_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score environment documents against each site's saved bounds, and flag exceeded limits."""
    documents_df = read_stream(spark, data_dir, "env_documents")
    warehouse = Warehouse(spark, warehouse_dir)
    return environment.score_pollution(
        documents_df, warehouse, current_hours(warehouse, data_dir), interval
    ).result()


def stream_no2_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply the saved model to environment documents, and record its prediction errors."""
    documents_df = read_stream(spark, data_dir, "env_documents")
    warehouse = Warehouse(spark, warehouse_dir)
    return environment.predict_no2(
        documents_df, warehouse, current_hours(warehouse, data_dir), interval
    ).result()
