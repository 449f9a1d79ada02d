"""Streaming jobs for environment documents and feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.environment.features import (
    MEASURED_FEATURES,
    nullify_non_finite_measures,
    filter_usable_hours,
    with_model_features,
)
from cityflow.environment.runs import merged_hours
from cityflow.environment.scores import score_with_saved_bounds, compute_site_bounds
from cityflow.functions.labels import NO2_LIMIT, PM2_5_LIMIT, PM10_LIMIT
from cityflow.functions.numbers import exceeds
from cityflow.learning.interfaces import Model
from cityflow.learning.saved import MODEL_OUTPUT, load_model, load_or_train, save_model
from cityflow.operators.ranking import last_per_group
from cityflow.schema import HOUR_KEY, MEASURES, TARGET
from cityflow.sources.env_documents import parse_env_documents
from cityflow.sources.env_feeds import AIR, RUN_KEY, WEATHER
from cityflow.storage.folders import staged
from cityflow.storage.tables import Table
from cityflow.storage.warehouse import Warehouse
from cityflow.streaming.sinks import (
    LiveTable,
    append_changes,
    append_to_files,
    apply_batches,
    compact_changes,
    is_new,
)


def upsert_documents(
    documents: DataFrame,
    warehouse: Warehouse,
    initial_hours: DataFrame,
    interval: str | None = None,
) -> LiveTable:
    """Upsert documents into an hourly table, keeping the highest `doc_id` per key regardless of arrival order."""
    table = warehouse.table("live_env_store")
    table.create_if_missing(
        nullify_non_finite_measures(initial_hours).selectExpr(
            "*", "bigint(NULL) AS doc_id"
        )
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_group(df, HOUR_KEY, ["doc_id"])

    hourly_df = parse_env_documents(documents).selectExpr(
        *HOUR_KEY, *MEASURES, "doc_id"
    )
    return append_changes(
        hourly_df, table, get_latest_records, get_latest_records, interval
    )


def _filter_matching_runs(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Return the table rows whose `run_id` appears in `incoming_df`."""
    if not table.exists():
        return incoming_df.limit(0)
    # The range predicate lets the scan skip files from old runs.
    min_run_id, max_run_id = incoming_df.selectExpr(
        "min(run_id)", "max(run_id)"
    ).first()
    return (
        table.read()
        .filter(F.col("run_id").between(min_run_id, max_run_id))
        .join(incoming_df, "run_id", "left_semi")
    )


def _filter_unpaired_responses(responses: DataFrame) -> DataFrame:
    return responses.join(
        responses.groupBy("run_id").count().filter("count = 1"), "run_id", "left_semi"
    )


def join_feeds(
    weather: DataFrame,
    air: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Append a run's merged hourly rows once both responses arrive, regardless of the delay between them.

    An unbounded stream-stream join would keep every response body in state indefinitely. This query is stateless:
    one table tracks processed ids for deduplication, and another buffers responses until they are paired.
    """
    merged_table = warehouse.table("live_env_runs")
    pending_table, seen_table = (
        Table(warehouse.root / name) for name in ("live_env_waiting", "live_env_seen")
    )
    responses = weather.withColumn("feed", F.lit(WEATHER.name)).union(
        air.withColumn("feed", F.lit(AIR.name))
    )
    dedup_key = ["run_id", "feed"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df.dropDuplicates(dedup_key), warehouse.spark) as staged_df:
            new_df = staged_df.join(
                _filter_matching_runs(seen_table, staged_df), dedup_key, "left_anti"
            )
            if is_new(batch_id, merged_table):
                available_df = new_df.unionByName(
                    _filter_matching_runs(pending_table, new_df)
                )
                hourly_df = merged_hours(
                    *(
                        available_df.filter(F.col("feed") == feed.name)
                        for feed in (WEATHER, AIR)
                    )
                )
                merged_table.append(
                    hourly_df.selectExpr(*RUN_KEY, "obs_ts", *MEASURES), batch=batch_id
                )
            for table, df in (
                (pending_table, _filter_unpaired_responses(new_df)),
                (seen_table, new_df.select(dedup_key)),
            ):
                if is_new(batch_id, table):
                    table.append(df, batch=batch_id)
        compact_changes(pending_table, _filter_unpaired_responses)

    return apply_batches(responses, merged_table, process_batch, interval)


def score_pollution(
    documents: DataFrame,
    warehouse: Warehouse,
    history: DataFrame,
    interval: str | None = None,
) -> LiveTable:
    """Append each document's pollution score and exceedance flags. Scaling bounds are saved once, from `history`."""
    bounds_output = warehouse.output("live_pollution_bounds")
    bounds_df = compute_site_bounds(filter_usable_hours(history))
    bounds_df = (
        bounds_output.read_parquet(bounds_df.schema)
        if bounds_output.exists()
        else bounds_output.write_parquet(bounds_df)
    )
    scored_df = score_with_saved_bounds(
        parse_env_documents(documents), bounds_df
    ).select(
        "doc_id",
        *HOUR_KEY,
        "pollution_score",
        exceeds("nitrogen_dioxide", NO2_LIMIT).alias("high_no2"),
        exceeds("pm10", PM10_LIMIT).alias("high_pm10"),
        exceeds("pm2_5", PM2_5_LIMIT).alias("high_pm2_5"),
    )
    return append_to_files(scored_df, warehouse.path("live_pollution_scores"), interval)


def _load_pinned_model(warehouse: Warehouse, history: DataFrame) -> Model:
    """Load the model snapshot taken when the stream first started, so that retraining never affects the stream."""
    pinned_output = warehouse.output("live_no2_model")
    if not pinned_output.exists():
        save_model(
            pinned_output, load_or_train(warehouse.output(MODEL_OUTPUT), history)
        )
    return load_model(pinned_output)


def predict_no2(
    documents: DataFrame,
    warehouse: Warehouse,
    history: DataFrame,
    interval: str | None = None,
) -> LiveTable:
    """Append the NO2 prediction and residual for each document with no missing features."""
    features_df = with_model_features(
        parse_env_documents(documents).dropna(subset=list(MEASURED_FEATURES))
    )
    predictions_df = _load_pinned_model(warehouse, history).transform(features_df)
    residuals_df = predictions_df.selectExpr(
        "doc_id",
        *HOUR_KEY,
        f"{TARGET} AS actual_no2",
        "round(prediction, 2) AS predicted_no2",
        "predicted_no2 - actual_no2 AS residual",
    )
    return append_to_files(
        residuals_df, warehouse.path("live_no2_predictions"), interval
    )
