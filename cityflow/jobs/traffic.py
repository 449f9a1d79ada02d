"""Hourly traffic pipeline: ingest and clean new readings, run quality checks, and publish the sites that pass."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.jobs import stage
from cityflow.jobs.mirror import mirror
from cityflow.jobs.progress import unprocessed, with_ids
from cityflow.operators.checks import require_rows
from cityflow.operators.merging import new_rows
from cityflow.operators.ranking import first_per_group
from cityflow.schema import READING_KEY
from cityflow.sources.traffic_json import parse_response_records
from cityflow.storage.database import Database
from cityflow.storage.folders import staged
from cityflow.storage.tables import Table
from cityflow.storage.warehouse import Warehouse
from cityflow.traffic.cleaning import clean_readings
from cityflow.traffic.history import consolidate_readings
from cityflow.traffic.quality import site_quality

log = logging.getLogger(__name__)

STORE = "traffic_store"
LEDGER_TABLE = "traffic_loaded_responses"
CLEAN_TABLE = "traffic_clean"
QUALITY_GATE_REPORT = "traffic_gate_report"
PUBLISHED_TABLE = "traffic_published"
HISTORY_TABLE = "traffic_history"

# Number of interleaved ID sequences. Separate sequences let tasks assign new IDs independently.
ID_SEQUENCES = 4096


def _get_max_id(store: Table) -> int:
    """Return the maximum stored ID, using the last load's high-water mark and the files written since."""
    metadata = store.notes()
    (recent_max_id,) = (
        store.read(since=metadata.get("highest_id_version"))
        .agg(F.max("reading_id"))
        .first()
    )
    return max(recent_max_id or 0, metadata.get("highest_id", 0))


def _with_new_ids(records: DataFrame, max_id: int) -> DataFrame:
    """Assign IDs above `max_id` to records with unique keys. The IDs are deterministic across task retries."""
    sequence = F.pmod(F.xxhash64(*READING_KEY), F.lit(ID_SEQUENCES))
    row_num = (
        F.row_number()
        .over(Window.partitionBy(sequence).orderBy(*READING_KEY))
        .cast("bigint")
    )
    return records.withColumn("reading_id", row_num * ID_SEQUENCES - sequence + max_id)


def _insert_records(store: Table, responses: DataFrame) -> DataFrame:
    records = parse_response_records(responses).drop("geo_shape")
    deduplicated_df = first_per_group(
        records, READING_KEY, ["fetched_at", "response_id", "position"]
    )
    max_id = _get_max_id(store)
    return store.insert_new(
        deduplicated_df.drop("fetched_at", "position"),
        READING_KEY,
        lambda new_df: _with_new_ids(new_df, max_id).withColumn(
            "ingested_at", F.current_timestamp()
        ),
        highest_id=max_id,
        highest_id_version=store.version(),
    )


def ingest(
    warehouse: Warehouse, responses: DataFrame, initial_readings: DataFrame
) -> DataFrame:
    """Insert feed records whose (site, time, route) key is not in the store, and return the inserted rows.

    Only unprocessed responses are parsed. Records are deduplicated by key, keeping the earliest fetched.
    A new store is seeded with `initial_readings`.
    """
    store = warehouse.table(STORE)
    store.create_if_missing(
        initial_readings.selectExpr("*", "bigint(NULL) AS response_id")
    )
    with unprocessed(
        warehouse, LEDGER_TABLE, responses.select("response_id")
    ) as pending_ids:
        if pending_ids is None:
            inserted_df = store.read(partitions=())
        else:
            inserted_df = _insert_records(
                store, with_ids(responses, pending_ids, "response_id")
            )
    log.info("inserted %d traffic readings", inserted_df.count())
    return inserted_df


def _repartition_by_time(readings: DataFrame) -> DataFrame:
    """Range-partition by time to colocate both duplicate readings and rows of the same table partition."""
    return readings.repartitionByRange("obs_ts", "reading_id")


def refresh_clean_layer(store: Table, clean_table: Table) -> None:
    """Clean the rows written to the store since the last refresh, and check that the clean layer is not empty."""
    processed_version = clean_table.notes().get("store_version")
    current_version = store.version()
    if processed_version != current_version:
        cleaned_df = clean_readings(
            store.read(since=processed_version), arrange=_repartition_by_time
        )
        clean_table.insert_new(
            cleaned_df, ["reading_id"], arranged=True, store_version=current_version
        )
    require_rows(clean_table.read(), "clean traffic layer")


def publish(source: Table, target: Table, report: DataFrame) -> None:
    """Append the unpublished clean readings of sites that passed the quality checks.

    Row counts per site and partition identify incomplete partitions, and only those are compared by ID.
    The passing sites are staged first so that Spark knows their size and can avoid shuffling the readings.
    """

    def count_by_partition(table: Table) -> DataFrame:
        return table.read().groupBy("site_id", source.partition().alias("part")).count()

    with staged(report.filter("verdict = 'pass'").select("site_id")) as passing_sites:

        def filter_passing_sites(readings: DataFrame) -> DataFrame:
            return readings.join(passing_sites, "site_id", "left_semi").select(
                readings.columns
            )

        if not target.exists():
            eligible_df = filter_passing_sites(source.read())
            target.append(eligible_df, arranged=target.is_arranged(eligible_df))
            return
        stale_df = (
            filter_passing_sites(count_by_partition(source))
            .subtract(count_by_partition(target))
            .select("part")
            .distinct()
        )
        if partitions := {name for (name,) in stale_df.collect()}:
            eligible_df = filter_passing_sites(source.read(partitions))
            target.append(
                new_rows(
                    eligible_df,
                    target.read(target.partitions_of(eligible_df)),
                    ["reading_id"],
                )
            )


def run_hourly_pipeline(
    warehouse: Warehouse,
    sites: DataFrame,
    responses: DataFrame,
    initial_readings: DataFrame,
    database: Database | None = None,
) -> DataFrame:
    """Run the pipeline on the responses, and return each site's row counts and quality verdict.

    If `database` is given, the published readings are also mirrored to it.
    """
    store, clean_table, published_table = (
        warehouse.table(name) for name in (STORE, CLEAN_TABLE, PUBLISHED_TABLE)
    )
    with stage("ingest"):
        inserted_df = ingest(warehouse, responses, initial_readings)
    with stage("clean"):
        refresh_clean_layer(store, clean_table)
    with stage("check quality"):
        quality_df = site_quality(
            clean_table.read(), sites, unlisted=True, itemised=False
        )
        report = warehouse.output(QUALITY_GATE_REPORT).write_json(
            quality_df.withColumn("checked_at", F.current_timestamp())
        )
    with stage("publish"):
        publish(clean_table, published_table, report)
        if database:
            mirror(warehouse, PUBLISHED_TABLE, ["reading_id"], database)
    return (
        sites.select("site_id")
        .join(
            inserted_df.groupBy("site_id").agg(*named_exprs(inserted_rows="count(*)")),
            "site_id",
            "left",
        )
        .join(
            report.selectExpr("site_id", "total_rows AS clean_rows", "verdict"),
            "site_id",
        )
        .join(
            published_table.read()
            .groupBy("site_id")
            .agg(*named_exprs(published_rows="count(*)")),
            "site_id",
            "left",
        )
        .fillna(0, ["inserted_rows", "published_rows"])
    )


def rebuild_history(
    warehouse: Warehouse,
    stored_df: DataFrame,
    responses: DataFrame,
    documents: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Overwrite the consolidated history of all four sources, then read it back."""
    return warehouse.output(HISTORY_TABLE).write_parquet(
        consolidate_readings(stored_df, responses, documents, files)
    )
