"""Validation, normalisation and deduplication of raw traffic readings."""

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.calendar import floor_hour
from cityflow.functions.labels import first_matching_label
from cityflow.functions.numbers import all_finite, finite_or_null_columns
from cityflow.functions.parsing import category
from cityflow.schema import READING_NUMBERS, READING_VALUES

# In km/h; higher speeds indicate a sensor fault.
MAX_VALID_SPEED = 130

CLEAN_COLUMNS = (*READING_VALUES, "hour_ts")

# Approximate maximum number of readings per deduplication task, which holds them all in memory.
TASK_READINGS = 500_000


def _filter_plausible(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(all_finite("avg_speed", "travel_time"))
        .filter(f"obs_ts IS NOT NULL AND avg_speed <= {MAX_VALID_SPEED}")
        .withColumns(
            finite_or_null_columns(
                ("max_speed", "reliability", "latitude", "longitude")
            )
        )
        .withColumn("reliability", F.expr("coalesce(reliability, 0D)"))
    )


def _normalise_readings(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {"status": category("status"), "hour_ts": floor_hour("obs_ts")}
    )


def filter_by_status(readings: DataFrame, statuses: Collection[str]) -> DataFrame:
    """Return readings whose normalised status is in `statuses`, or all readings if `statuses` is empty."""
    return (
        readings.filter(
            category("status").isin([status.lower() for status in statuses])
        )
        if statuses
        else readings
    )


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Filter and normalise readings without deduplicating. Needs no shuffle and supports streaming DataFrames.

    A usable reading has a timestamp, a travel time and a speed of at most 130 km/h. Negative speeds are kept for the
    quality gate to detect. Missing reliability defaults to 0, the status is normalised and `hour_ts` is added.
    """
    return _normalise_readings(_filter_plausible(readings))


def by_id(readings: DataFrame) -> DataFrame:
    """Repartition by `reading_id` to distribute readings evenly and co-locate duplicates.

    Rows are counted first because Spark coalesces small shuffle partitions but never splits large ones.
    """
    num_partitions = math.ceil(readings.count() / TASK_READINGS)
    if num_partitions > int(
        readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return readings.repartition(num_partitions, "reading_id")
    return readings.repartition("reading_id")


def clean_readings(
    readings: DataFrame,
    columns: Sequence[str] = CLEAN_COLUMNS,
    arrange: Callable[[DataFrame], DataFrame] = by_id,
) -> DataFrame:
    """Return the usable readings, one row per `reading_id`. Only the ids and `columns` are read and shuffled.

    Deduplication runs after the shuffle, so that no task holds its entire input split in memory.
    `arrange` performs that shuffle. Callers can choose a partitioning to reuse downstream; the result is the same.
    """
    return arrange(
        filter_usable_readings(readings).selectExpr("reading_id", "site_id", *columns)
    ).distinct()


def clean_records(records: DataFrame) -> DataFrame:
    """Return the usable feed records. They have no id, so they are deduplicated on all values within a response.

    Deduplication runs before normalisation, so records that differ only in the case of their status are both kept.
    """
    value_columns = (*READING_VALUES, "geo_shape")
    deduplicated_df = (
        _filter_plausible(records)
        .groupBy("site_id", "response_id", *value_columns)
        .agg(*named_exprs(position="min(position)"))
    )
    return _normalise_readings(
        deduplicated_df.select("site_id", "response_id", "position", *value_columns)
    )


def cleaning_outcomes(readings: DataFrame) -> DataFrame:
    """Return each raw row's values, its cleaning `outcome` and the count (`n_rows`) of rows that share both."""
    verdict = first_matching_label(
        {
            "no_time": "obs_ts IS NULL",
            "no_speed": "avg_speed IS NULL",
            "no_travel_time": "travel_time IS NULL",
            "too_fast": f"avg_speed > {MAX_VALID_SPEED}",
        },
        otherwise="kept",
    )
    classified_df = (
        by_id(readings)
        .withColumns(finite_or_null_columns(READING_NUMBERS))
        .withColumn("verdict", verdict)
    )
    counts_df = classified_df.groupBy(*readings.columns, "verdict").agg(
        *named_exprs(copies="count(*)")
    )
    # Identical incomplete rows share a rejection reason; for complete rows, all but one count as duplicates.
    duplicate_count_expr = "IF(verdict IN ('kept', 'too_fast'), copies - 1, 0)"
    unpivot_expr = f"stack(2, verdict, copies - {duplicate_count_expr}, 'duplicate', {duplicate_count_expr}) AS (outcome, n_rows)"
    return counts_df.selectExpr(*readings.columns, unpivot_expr).filter("n_rows > 0")
