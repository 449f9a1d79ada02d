"""Road traffic queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cityflow.operators.checks import require_columns, require_rows
from cityflow.schema import READING_VALUES
from cityflow.sources.tables import read_with_inferred_schema, read_table
from cityflow.sources.traffic_csv import parse_csv_readings
from cityflow.sources.traffic_json import (
    parse_document_readings,
    parse_response_records,
)
from cityflow.traffic import districts, quality, scores, summaries
from cityflow.traffic.cleaning import (
    CLEAN_COLUMNS,
    clean_readings,
    filter_usable_readings,
    filter_by_status,
)


def _load_clean_readings(
    spark: SparkSession, data_dir: str, *columns: str, statuses: Collection[str] = ()
) -> DataFrame:
    return clean_readings(
        filter_by_status(read_table(spark, data_dir, "traffic_readings"), statuses),
        columns,
    )


def traffic_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all feed responses into typed rows."""
    responses = read_table(spark, data_dir, "traffic_responses").dropDuplicates(
        ["response_id"]
    )
    return parse_response_records(responses).drop("fetched_at")


def traffic_document_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw traffic documents from any loader into a common schema."""
    return parse_document_readings(read_table(spark, data_dir, "traffic_documents"))


def traffic_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all traffic CSV files into typed rows, dropping records without a valid timestamp."""
    return parse_csv_readings(read_table(spark, data_dir, "traffic_files")).drop(
        "position"
    )


def traffic_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable, deduplicated readings with a normalised status and an hourly timestamp."""
    return _load_clean_readings(spark, data_dir, *CLEAN_COLUMNS)


def traffic_contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per site and column rule. Raise if a column is missing or there are no clean readings."""
    readings = read_with_inferred_schema(spark, data_dir, "traffic_readings")
    require_columns(
        readings, ("reading_id", "site_id", *READING_VALUES), "traffic readings"
    )
    require_rows(filter_usable_readings(readings), "clean traffic readings")
    return quality.count_rule_violations(clean_readings(readings, quality.RULE_COLUMNS))


def traffic_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses and road classes seen across the network, each with a validity flag."""
    return quality.profile_categories(
        _load_clean_readings(spark, data_dir, "status", "road_class")
    )


def traffic_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a congestion score for every timestamped reading, including incomplete ones."""
    return scores.reading_scores(read_table(spark, data_dir, "traffic_readings"))


def traffic_hourly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion score, mean speed and route count per site and hour."""
    return scores.hourly_scores(
        _load_clean_readings(spark, data_dir, *scores.SCORE_COLUMNS)
    )


def zone_measured_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly congestion per zone, assigning each geolocated reading to its nearest zone."""
    readings = read_table(spark, data_dir, "traffic_readings")
    return districts.hourly_zone_traffic(readings, read_table(spark, data_dir, "zones"))


def traffic_status_filtered_score(
    spark: SparkSession,
    data_dir: str,
    statuses: Collection[str] = ("heavy", "congested"),
) -> DataFrame:
    """Compute each site's current traffic score using only readings with the given statuses."""
    return scores.current_scores(
        _load_clean_readings(spark, data_dir, *scores.SCORE_COLUMNS, statuses=statuses)
    )


def traffic_kpis(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ()
) -> DataFrame:
    """Compute traffic KPIs per site, optionally filtering readings by status."""
    columns = ("obs_ts", "route", "avg_speed", "max_speed", "status")
    return summaries.site_kpis(
        _load_clean_readings(spark, data_dir, *columns, statuses=statuses)
    )


def slowest_routes(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ()
) -> DataFrame:
    """Return the 15 slowest routes per site, optionally filtering readings by status."""
    return summaries.slowest_routes(
        _load_clean_readings(
            spark, data_dir, "route", "avg_speed", "max_speed", statuses=statuses
        )
    )


def traffic_status_counts(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ()
) -> DataFrame:
    """Count readings per site and status, with share, rank and colour, optionally filtering by status first."""
    return summaries.status_counts(
        _load_clean_readings(spark, data_dir, "status", statuses=statuses)
    )


def traffic_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent clean readings per site."""
    return summaries.latest_readings(
        _load_clean_readings(spark, data_dir, *summaries.LISTED_COLUMNS)
    )


def route_rush_hour_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's rush-hour slowdown relative to off-peak hours."""
    return summaries.rush_hour_slowdown(
        _load_clean_readings(spark, data_dir, "obs_ts", "route", "avg_speed")
    )


def approx_routes_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct route count across the network, per day and overall."""
    return summaries.approx_distinct_routes(
        _load_clean_readings(spark, data_dir, "obs_ts", "route")
    )


def approx_traffic_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median travel time and speed, per site and network-wide."""
    return summaries.approx_medians(
        _load_clean_readings(spark, data_dir, "travel_time", "avg_speed")
    )
