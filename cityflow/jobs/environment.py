"""Daily environment pipeline: upsert the feeds, append to the feature table, validate it, and compare models."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.environment import runs
from cityflow.environment.features import (
    nullify_non_finite_measures,
    filter_usable_hours,
    with_display_features,
    with_model_features,
)
from cityflow.errors import DataError
from cityflow.functions import named_exprs
from cityflow.jobs import stage
from cityflow.jobs.mirror import mirror
from cityflow.jobs.models import compare_models
from cityflow.jobs.progress import unprocessed, with_ids
from cityflow.learning.comparison import CANDIDATES
from cityflow.operators.checks import require_rows
from cityflow.operators.frames import create_literal_df
from cityflow.operators.joins import salted_join
from cityflow.operators.merging import collapse_revisions, new_rows, upsert
from cityflow.schema import HOUR_KEY, MEASURES, TABLE_SCHEMAS
from cityflow.sources.env_documents import parse_deduplicated_hours
from cityflow.sources.env_feeds import AIR, RUN_KEY, WEATHER
from cityflow.sources.tables import is_available
from cityflow.storage.database import Database
from cityflow.storage.folders import staged
from cityflow.storage.tables import Table
from cityflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STORE_TABLE = "env_store"
LEDGER_TABLE = "env_loaded_responses"
INGEST_REPORT = "env_ingest_report"
RELOADED_STORE_TABLE = "env_reloaded"
RELOAD_LEDGER_TABLE = "env_reloaded_responses"
FEATURES_TABLE = "env_features"
FEATURES_CSV = "env_features_csv"
PREPROCESSED_LAYER = "env_preprocessed_csv"

_STORE_COLUMNS = (*HOUR_KEY, *MEASURES)
_INGEST_REPORT_SCHEMA = "site_id bigint, inserted_hours bigint, changed_hours bigint"


def _response_ids(weather: DataFrame, air: DataFrame) -> DataFrame:
    def select_ids(responses: DataFrame, feed: str) -> DataFrame:
        return responses.select(*RUN_KEY, F.lit(feed).alias("feed"))

    return select_ids(weather, WEATHER.name).union(select_ids(air, AIR.name))


def _find_runs_to_apply(weather: DataFrame, pending: DataFrame) -> DataFrame:
    """Return each site's run IDs from its earliest pending run onward, so late arrivals cannot overwrite newer data."""
    run_order = weather.select(*RUN_KEY, F.struct(*runs.RUN_ORDER).alias("place"))
    first_pending = (
        run_order.join(pending, "run_id", "left_semi")
        .groupBy("site_id")
        .agg(*named_exprs(start="min(place)"))
    )
    return (
        salted_join(run_order, first_pending, ["site_id"], ["run_id"], "inner")
        .filter("place >= start")
        .select("run_id")
    )


def _upsert_runs(warehouse: Warehouse, weather: DataFrame, air: DataFrame) -> None:
    """Upsert the runs' hourly records, rewriting only the partitions that change.

    The report is written first so that it survives an interruption. The store's metadata records the last load
    that modified it, so retrying a committed load does not overwrite that load's report.
    """
    store = warehouse.table(STORE_TABLE)
    report = warehouse.output(INGEST_REPORT)
    load_id = warehouse.output(LEDGER_TABLE).version() or "first"
    # Each hour has only a few runs, spread across tasks, so map-side aggregation would only widen the rows.
    merged = runs.merged_hours(*runs.by_run(weather, air)).repartition(*HOUR_KEY)
    with staged(
        collapse_revisions(merged, HOUR_KEY, runs.RUN_ORDER, MEASURES)
    ) as revisions:
        affected_partitions = store.partitions_of(revisions)
        if not affected_partitions and not report.exists():
            return
        with staged(
            upsert(
                store.read(affected_partitions).select(*_STORE_COLUMNS),
                revisions,
                HOUR_KEY,
            )
        ) as upserted:
            changed_partitions = store.partitions_of(
                upserted.filter("change != 'unchanged'")
            )
            if not changed_partitions and store.notes().get("load") == load_id:
                return
            counts = named_exprs(
                inserted_hours="count_if(change = 'inserted')",
                changed_hours="count_if(change = 'updated')",
            )
            report_df = report.write_json(upserted.groupBy("site_id").agg(*counts))
            if changed_partitions:
                inserted, updated = report_df.agg(
                    F.sum("inserted_hours"), F.sum("changed_hours")
                ).first()
                total = (store.notes().get("total") or store.read().count()) + inserted
                output_df = with_display_features(
                    upserted.filter(store.partition().isin(changed_partitions)).drop(
                        "change"
                    )
                )
                notes = {
                    "load": load_id,
                    "inserted": inserted,
                    "updated": updated,
                    "total": total,
                }
                store.replace(
                    output_df,
                    changed_partitions,
                    arranged=store.is_arranged(output_df),
                    **notes
                )
                log.info(
                    "inserted %d and updated %d hours; the store holds %d",
                    inserted,
                    updated,
                    total,
                )


def ingest(
    warehouse: Warehouse, weather: DataFrame, air: DataFrame, initial_hours: DataFrame
) -> DataFrame:
    """Upsert valid runs into the hourly store, and return inserted and updated row counts per site.

    Only runs affected by new responses are parsed. If there are none, nothing is written and the latest load's
    counts are returned. Totals are kept in the store's metadata. A new store is seeded from `initial_hours`.
    """
    warehouse.table(STORE_TABLE).create_if_missing(
        with_display_features(nullify_non_finite_measures(initial_hours))
    )
    with unprocessed(warehouse, LEDGER_TABLE, _response_ids(weather, air)) as pending:
        if pending is not None:
            with staged(_find_runs_to_apply(weather, pending)) as run_ids:
                _upsert_runs(
                    warehouse,
                    with_ids(weather, run_ids, "run_id"),
                    with_ids(air, run_ids, "run_id"),
                )
    report = warehouse.output(INGEST_REPORT)
    if not report.exists():
        raise DataError(
            "no run has a valid hour in both feeds, so there is nothing to save"
        )
    return warehouse.spark.read.schema(_INGEST_REPORT_SCHEMA).json(report.path())


def reload_sites(
    warehouse: Warehouse, weather: DataFrame, air: DataFrame, initial_hours: DataFrame
) -> Table:
    """Replace each site's stored records with those from its latest valid run, if it has one.

    Only sites with new responses are processed, and only the affected partitions are rewritten. A reload may
    contain duplicate timestamps, so it writes to a table separate from the keyed store.
    """

    def filter_by_sites(
        df: DataFrame, sites: DataFrame, salt_col: str, how: str = "left_semi"
    ) -> DataFrame:
        return salted_join(
            df, sites.select("site_id").distinct(), ["site_id"], [salt_col], how
        )

    store = warehouse.table(RELOADED_STORE_TABLE)
    store.create_if_missing(
        nullify_non_finite_measures(initial_hours).selectExpr(
            "*", "bigint(NULL) AS run_id"
        )
    )
    with unprocessed(
        warehouse, RELOAD_LEDGER_TABLE, _response_ids(weather, air)
    ) as pending:
        if pending is not None:
            feeds = [
                filter_by_sites(responses, pending, "run_id")
                for responses in (weather, air)
            ]
            with staged(runs.latest_sound_runs(*feeds)) as latest_runs, staged(
                runs.paired_entries(*feeds, latest_runs)
            ) as hours:
                partitions = store.partitions_of(hours) | store.partitions_of(
                    filter_by_sites(store.read(), latest_runs, "obs_ts")
                )
                store.replace(
                    filter_by_sites(
                        store.read(partitions), latest_runs, "obs_ts", "left_anti"
                    ).unionByName(hours),
                    partitions,
                )
    return store


def _append_features(
    features: Table,
    hours: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    **notes: str | None
) -> None:
    """Append records not yet in the table. `enrich` runs after that check to keep its columns out of the lookup."""
    if features.exists():
        hours = new_rows(hours, features.read(features.partitions_of(hours)), HOUR_KEY)
    enriched = enrich(hours).withColumn("appended", F.lit(True))
    log.info(
        "appended %d hours to the feature table",
        features.append(enriched, **notes).count(),
    )


def _build_initial_features(hours: DataFrame) -> DataFrame:
    return with_model_features(
        nullify_non_finite_measures(hours.select(*_STORE_COLUMNS))
    ).withColumn("appended", F.lit(False))


def get_or_create_feature_table(
    warehouse: Warehouse, initial_hours: DataFrame | None
) -> Table:
    """Return the feature table, seeding it from `initial_hours` if missing. Later rows are flagged as `appended`."""
    features = warehouse.table(FEATURES_TABLE)
    if initial_hours is not None:
        features.create_if_missing(_build_initial_features(initial_hours))
    return features


def read_features(warehouse: Warehouse) -> DataFrame:
    """Read the feature table, falling back to its CSV copy (if any) when the table is unavailable."""
    features = warehouse.table(FEATURES_TABLE)
    csv_copy = warehouse.output(FEATURES_CSV)
    # count() opens every file footer without reading any column data.
    if csv_copy.exists() and not (
        features.exists() and is_available(lambda: features.read().count())
    ):
        log.warning(
            "the feature table is unavailable; reading its copy %s", csv_copy.path()
        )
        return csv_copy.read_csv(
            _build_initial_features(
                create_literal_df(warehouse.spark, TABLE_SCHEMAS["env_hours"])
            ).schema
        )
    return features.read()


def load_documents(
    warehouse: Warehouse, documents: DataFrame, initial_hours: DataFrame | None = None
) -> Table:
    """Parse the documents into a CSV feature layer, and append new records to the feature table."""
    features = get_or_create_feature_table(warehouse, initial_hours)
    preprocessed = warehouse.output(PREPROCESSED_LAYER).write_csv(
        with_model_features(parse_deduplicated_hours(documents))
    )
    _append_features(features, preprocessed)
    return features


def update_features(
    warehouse: Warehouse,
    weather: DataFrame,
    air: DataFrame,
    initial_hours: DataFrame,
    database: Database | None = None,
) -> DataFrame:
    """Run the pipeline through feature table validation, and return inserted and updated row counts per site."""
    store = warehouse.table(STORE_TABLE)
    with stage("upsert feeds"):
        change_counts = ingest(warehouse, weather, air, initial_hours)
    with stage("extend features"):
        features = get_or_create_feature_table(warehouse, initial_hours)
        incremental_df = store.read(since=features.notes().get("store_version")).select(
            *_STORE_COLUMNS
        )
        _append_features(
            features, incremental_df, with_model_features, store_version=store.version()
        )
        if database:
            mirror(warehouse, FEATURES_TABLE, HOUR_KEY, database)
    with stage("check features"):
        require_rows(features.read(), "feature table")
    return change_counts


def run_daily_pipeline(
    warehouse: Warehouse,
    sites: DataFrame,
    weather: DataFrame,
    air: DataFrame,
    initial_hours: DataFrame,
    candidates: Collection[str] = CANDIDATES,
    database: Database | None = None,
) -> DataFrame:
    """Run the full pipeline on the feed responses, and return row counts and a status per site.

    If `database` is given, the feature table is also mirrored to it.
    """
    change_counts = update_features(warehouse, weather, air, initial_hours, database)
    hours = warehouse.table(FEATURES_TABLE).read()
    with stage("compare models"):
        compare_models(warehouse, hours, candidates)
    coverage = hours.groupBy("site_id").agg(
        *named_exprs(feature_rows="count(*)", last_ts="max(obs_ts)")
    )
    count_cols = ["inserted_hours", "changed_hours", "feature_rows", "model_rows"]
    return (
        sites.join(change_counts, "site_id", "left")
        .join(coverage, "site_id", "left")
        .join(
            filter_usable_hours(hours)
            .groupBy("site_id")
            .agg(*named_exprs(model_rows="count(*)")),
            "site_id",
            "left",
        )
        .fillna(0, count_cols)
        .selectExpr(
            "site_id",
            *count_cols,
            "last_ts",
            "IF(feature_rows = 0, 'empty', 'ok') AS verdict"
        )
    )
