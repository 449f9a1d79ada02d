"""Traffic jobs with file outputs: CSV layers, exports, quarantined rows and the quality report."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.errors import DataError
from cityflow.functions import named_exprs
from cityflow.operators.checks import require_rows
from cityflow.sources.traffic_fields import DISPLAY_NAMES
from cityflow.sources.traffic_json import (
    parse_document_readings,
    get_latest_responses,
    parse_response_records,
)
from cityflow.storage.folders import staged
from cityflow.storage.warehouse import Warehouse
from cityflow.traffic.cleaning import (
    clean_readings,
    clean_records,
    cleaning_outcomes,
    filter_usable_readings,
)
from cityflow.traffic.quality import (
    QUALITY_CHECK_COLUMNS,
    count_duplicates,
    site_quality,
)

log = logging.getLogger(__name__)

PARSED_LAYER = "traffic_parsed_csv"
CLEANED_LAYER = "traffic_cleaned_csv"
LATEST_LAYER = "traffic_latest_csv"
EXPORT = "traffic_export_csv"
QUARANTINE = "traffic_quarantine"
QUALITY_REPORT = "traffic_quality_report"


def preprocess(
    warehouse: Warehouse,
    documents: DataFrame,
    condition: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write the documents to the parsed and cleaned CSV layers, and return the cleaned layer.

    For test runs, `condition` filters the documents and `limit` keeps only the first N by ID.
    """
    if condition is not None:
        documents = documents.filter(condition)
    if limit is not None:
        documents = documents.orderBy("doc_id").limit(limit)
    require_rows(documents, "traffic documents")
    parsed_df = warehouse.output(PARSED_LAYER).write_csv(
        parse_document_readings(documents)
    )
    cleaned_df = warehouse.output(CLEANED_LAYER).write_csv(
        filter_usable_readings(parsed_df).orderBy(F.desc("obs_ts"), "doc_id")
    )
    require_rows(cleaned_df, "cleaned traffic layer")
    return cleaned_df


def refresh_latest_readings(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Overwrite the CSV of each site's latest clean readings and road geometry, parsed directly from the feed."""
    with staged(parse_response_records(get_latest_responses(responses))) as records:
        raw_count = records.count()
        if raw_count == 0:
            raise DataError("no traffic response holds a record")
        sorted_df = clean_records(records).orderBy(
            F.desc("obs_ts"), "response_id", "position"
        )
        cleaned_df = warehouse.output(LATEST_LAYER).write_csv(sorted_df)
    log.info("%d raw records gave %d clean readings", raw_count, cleaned_df.count())
    return cleaned_df


def export(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Overwrite the spreadsheet export of all clean readings, then read it back."""
    return warehouse.output(EXPORT).write_csv(
        clean_readings(readings), DISPLAY_NAMES, bom=True
    )


def quarantine_rejected_rows(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Quarantine the rows rejected by cleaning, and return the row count and share of each outcome per site.

    Duplicate rows with the same rejection reason are written once, with their count in `n_rows`.
    """
    quarantined_df = warehouse.output(QUARANTINE).write_parquet(
        cleaning_outcomes(readings).filter("outcome != 'kept'")
    )
    # Derive the kept count as total minus quarantined to avoid shuffling the readings a second time.
    adjustments = quarantined_df.selectExpr(
        "site_id", "stack(2, outcome, n_rows, 'kept', -n_rows) AS (outcome, n_rows)"
    )
    outcomes = readings.selectExpr(
        "site_id", "'kept' AS outcome", "1L AS n_rows"
    ).unionByName(adjustments)
    counts = (
        outcomes.groupBy("site_id", "outcome")
        .agg(*named_exprs(n_rows="sum(n_rows)"))
        .filter("n_rows > 0")
    )
    return counts.selectExpr(
        "*", "n_rows / sum(n_rows) OVER (PARTITION BY site_id) AS share"
    )


def write_quality_report(
    warehouse: Warehouse, sites: DataFrame, readings: DataFrame
) -> DataFrame:
    """Write and return a JSON report of each site's data quality before and after cleaning, even if checks fail."""

    def check_quality(stage: str, df: DataFrame) -> DataFrame:
        return site_quality(df, sites).selectExpr(
            "site_id", f"'{stage}' AS stage", "* EXCEPT (site_id)"
        )

    raw_report = check_quality("raw", count_duplicates(readings))
    clean_report = check_quality(
        "clean", clean_readings(readings, QUALITY_CHECK_COLUMNS)
    )
    report = raw_report.unionByName(clean_report).withColumn(
        "checked_at", F.current_timestamp()
    )
    return warehouse.output(QUALITY_REPORT).write_json(report)
