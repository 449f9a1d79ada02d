"""Holdout accuracy and output invariants of the models, using production hyperparameters."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cityflow.plans import jobs, learning, streams
from cityflow.plans.catalog import render_sql
from cityflow.schema import FEATURES
from cityflow.sources.tables import read_table
from cityflow.storage.warehouse import Warehouse
from tests.support import at, records, run_sql, collect_tuples, write_table


def table(df, *order_by):
    return pd.DataFrame(records(df, *order_by))


def r2(predictions):
    return 1 - (predictions.residual**2).mean() / predictions.actual_no2.var(ddof=0)


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    """Return a warehouse containing a saved model, along with the model's training metrics."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    return (
        warehouse,
        jobs.no2_training_job(spark, small_dir, warehouse.root.path).first(),
    )


def test_holdout_is_20_percent_and_independent_of_partitioning(
    spark, medium_dir, tmp_path
):
    split = table(learning.model_holdout_split(spark, medium_dir), "site_id", "obs_ts")
    assert 0.18 < split.is_test.mean() < 0.22
    assert split.groupby(split.obs_ts.dt.hour).is_test.mean().between(0.15, 0.25).all()
    read_table(spark, medium_dir, "env_hours").repartition(5).write.parquet(
        str(tmp_path / "env_hours.parquet")
    )
    assert split.equals(
        table(learning.model_holdout_split(spark, str(tmp_path)), "site_id", "obs_ts")
    )


@pytest.mark.parametrize(
    "name", ["no2_leafwise_boosting", "no2_ordered_boosting", "no2_forest_predictions"]
)
def test_candidate_models_are_accurate_on_holdout(spark, small_dir, name):
    predictions = table(getattr(learning, name)(spark, small_dir))
    assert len(predictions) == learning.model_input_rows(spark, small_dir).count()
    assert r2(predictions[predictions.is_test]) > 0.7


def test_training_metrics_match_boosted_predictions(spark, small_dir, trained):
    metrics = trained[1]
    predictions = table(learning.no2_boosted_predictions(spark, small_dir))
    holdout = predictions[predictions.is_test]
    assert (
        predictions.residual == predictions.predicted_no2 - predictions.actual_no2
    ).all()
    assert (predictions.overestimated == (predictions.residual > 0)).all()
    assert (metrics.n_rows, metrics.n_train, metrics.n_test) == (
        len(predictions),
        len(predictions) - len(holdout),
        len(holdout),
    )
    assert (metrics.mae, metrics.r2) == (
        round(holdout.residual.abs().mean(), 3),
        round(r2(holdout), 3),
    )
    assert (
        metrics.mae < min(2, metrics.rmse) and min(metrics.r2, metrics.cv_r2_mean) > 0.7
    )


def test_scenario_grid_predicts_every_hour_of_each_scenario(spark, small_dir):
    grid = table(learning.no2_scenario_grid(spark, small_dir)).set_index(
        ["scenario", "hour_of_day"]
    )
    assert (
        len(grid) == 72
        and grid.index.is_unique
        and grid.predicted_no2.between(0, 100).all()
    )
    assert grid.predicted_no2["weekday"].nunique() > 1
    assert set(grid.rain_flag["rainy"]) == set(grid.is_weekend["weekend"]) == {1}


def test_stream_scoring_predicts_complete_documents_accurately(
    spark, small_dir, trained
):
    predictions = table(
        streams.stream_no2_scoring(spark, small_dir, trained[0].root.path)
    )
    documents = run_sql(render_sql("typed_env_documents"), small_dir).to_pandas()
    assert sorted(predictions.doc_id) == sorted(
        documents.dropna(subset=documents.columns.intersection(FEATURES)).doc_id
    )
    assert predictions.residual.abs().mean() < 2


def test_neural_network_stops_early_after_11_epochs_without_improvement(
    spark, small_dir
):
    epochs = table(learning.no2_neural_training(spark, small_dir), "epoch")
    no_improvement = epochs.validation_r2 < epochs.validation_r2.cummax().shift() + 1e-4
    assert epochs.epoch.tolist() == list(range(1, len(epochs) + 1))
    assert epochs.epoch[no_improvement.rolling(11).sum() == 11].tolist() == [
        len(epochs)
    ]
    assert epochs.index[epochs.is_best].tolist() == [epochs.validation_r2.idxmax()]
    assert epochs.test_r2.notna().equals(epochs.is_best) and epochs.test_r2.max() > 0.7


def test_site_with_level_shift_is_flagged_as_degraded(spark, small_dir, tmp_path):
    shift_expr = "IF(site_id = 1 AND obs_ts >= timestamp'2025-04-02 00:00:00Z', 20, 0)"
    hours_df = read_table(spark, small_dir, "env_hours")
    shifted_df = hours_df.selectExpr(
        "* EXCEPT (nitrogen_dioxide)",
        f"nitrogen_dioxide + {shift_expr} AS nitrogen_dioxide",
    )
    # Site 0 is the control: its baseline hours are repeated four weeks later.
    baseline_df = hours_df.where(
        "site_id = 1 AND obs_ts < timestamp'2025-04-02 00:00:00Z'"
    ).withColumn("site_id", F.lit(0))
    control_df = baseline_df.union(
        baseline_df.withColumn("obs_ts", F.expr("obs_ts + INTERVAL 672 HOURS"))
    )
    shifted_df.unionByName(control_df).write.parquet(
        str(tmp_path / "env_hours.parquet")
    )
    sites = table(learning.drift_error_degradation(spark, str(tmp_path))).set_index(
        "site_id"
    )
    assert (
        sites.degraded[1] and sites.recent_mae[1] > 15 and sites.baseline_mae.max() < 2
    )
    assert not sites.degraded[0]


def test_models_return_empty_results_without_valid_training_rows(spark, tmp_path):
    write_table(tmp_path, "env_hours", [{"site_id": 1, "obs_ts": at(0)}])
    data_dir = str(tmp_path)
    for name in (
        "boosted_predictions",
        "forest_predictions",
        "ridge_cross_validation",
        "neural_training",
    ):
        assert getattr(learning, f"no2_{name}")(spark, data_dir).count() == 0
    assert collect_tuples(jobs.no2_training_job(spark, data_dir)) == [
        (0, 0, 0, None, None, None, None, None)
    ]
    assert jobs.model_comparison_job(spark, data_dir).where("available").count() == 0
    assert jobs.drift_monitor_job(spark, data_dir).count() == 0
