"""Queries on the nitrogen dioxide (NO2) models: their inputs, predictions, comparisons and drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.calendar import before_date
from cityflow.jobs.inputs import current_hours
from cityflow.learning import comparison, drift, evaluation, scenarios
from cityflow.learning.boosting import (
    BOOSTED_TREES,
    LEAFWISE_BOOSTING,
    ORDERED_BOOSTING,
)
from cityflow.learning.dataset import model_rows, with_folds, with_holdout
from cityflow.learning.forest import Forest
from cityflow.learning.interfaces import Learner
from cityflow.learning.network import Network
from cityflow.learning.ridge import Ridge
from cityflow.learning.saved import MODEL_OUTPUT, load_or_train
from cityflow.operators.frames import create_literal_df
from cityflow.operators.scaling import standardize
from cityflow.schema import FEATURES, HOUR_KEY
from cityflow.sources.tables import read_hours_with_fallback, read_table
from cityflow.storage.warehouse import Warehouse


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete feature rows and targets used by all models, falling back to the table's CSV copy."""
    hours_df, _ = read_hours_with_fallback(spark, data_dir)
    return model_rows(hours_df)


def _load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_holdout(model_input_rows(spark, data_dir))


def _fit_and_predict(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    split_df = _load_holdout_split(spark, data_dir)
    return evaluation.compute_residuals(
        evaluation.fit_holdout(learner, split_df), split_df
    )


def model_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random 20% of the model input rows as the test set."""
    return _load_holdout_split(spark, data_dir).select(*HOUR_KEY, "is_test")


def model_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the model input rows to five chronological cross-validation folds."""
    return with_folds(model_input_rows(spark, data_dir).select(*HOUR_KEY))


def model_feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every model feature to zero mean and unit variance."""
    return standardize(model_input_rows(spark, data_dir), FEATURES)


def no2_boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted NO2 using boosted trees."""
    return _fit_and_predict(spark, data_dir, BOOSTED_TREES)


def no2_leafwise_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted NO2 using boosted trees with leaf-wise growth."""
    return _fit_and_predict(spark, data_dir, LEAFWISE_BOOSTING)


def no2_ordered_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted NO2 using ordered boosting with symmetric trees."""
    return _fit_and_predict(spark, data_dir, ORDERED_BOOSTING)


def no2_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted NO2 using a random forest."""
    return _fit_and_predict(spark, data_dir, Forest())


def no2_ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ridge regression and return error metrics for each of the five chronological folds."""
    return evaluation.cross_validate(
        Ridge(), with_folds(model_input_rows(spark, data_dir))
    )


def no2_site_ridge_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge regression per site and return the coefficients, showing which features drive its NO2."""
    return Ridge().site_coefficients(model_input_rows(spark, data_dir))


def no2_neural_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neural network's per-epoch training history, with the test R2 of the best epoch."""
    split_df = _load_holdout_split(spark, data_dir)
    model = evaluation.fit_holdout(Network(), split_df)
    (test_metrics,) = evaluation.measure(split_df, [model], ["is_test"])
    epoch_records = [
        vars(epoch)
        | {
            "epoch": epoch_number,
            "is_best": epoch_number == model.best_epoch,
            "test_r2": test_metrics.r2,
        }
        for epoch_number, epoch in enumerate(model.epochs if model else (), 1)
    ]
    schema = "epoch int, train_mse double, validation_r2 double, is_best boolean, test_r2 double"
    return create_literal_df(spark, schema, epoch_records).withColumn(
        "test_r2", F.expr("IF(is_best, test_r2, NULL)")
    )


def no2_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance, measured as their share of the boosted model's error reduction."""
    model = evaluation.fit_holdout(BOOSTED_TREES, _load_holdout_split(spark, data_dir))
    importances = (
        model.importances() if model else [(name, 0.0) for name in sorted(FEATURES)]
    )
    ranked_features = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(importances, 1)
    ]
    return create_literal_df(
        spark, "feature string, importance double, feature_rank int", ranked_features
    )


def no2_scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hourly NO2 with the boosted model for a weekday, a weekend day and a rainy day."""
    model = evaluation.fit_holdout(BOOSTED_TREES, _load_holdout_split(spark, data_dir))
    return evaluation.predict(
        model, scenarios.build_scenario_hours(spark)
    ).withColumnRenamed("prediction", "predicted_no2")


def scenario_default_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features in the scenario requests with per-site medians."""
    requests_df = read_table(spark, data_dir, "scenario_requests")
    return scenarios.impute_request_features(
        requests_df, model_input_rows(spark, data_dir)
    )


def no2_scenario_scoring(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score all scenario requests with the saved model, training and saving one first if none exists."""
    warehouse = Warehouse(spark, warehouse_dir)
    hours_df = current_hours(warehouse, data_dir)
    model = load_or_train(warehouse.output(MODEL_OUTPUT), hours_df)
    return scenarios.predict_requests(
        read_table(spark, data_dir, "scenario_requests"), model_rows(hours_df), model
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each stored comparison by R2."""
    return comparison.leaderboard(read_table(spark, data_dir, "model_reports"))


def model_criteria_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each compared model on accuracy, stability and speed, where higher is better."""
    return comparison.criteria_profile(model_leaderboard(spark, data_dir))


def drift_alerts(
    spark: SparkSession, data_dir: str, baseline_end: date = drift.BASELINE_END
) -> DataFrame:
    """Return the model variables whose mean or standard deviation has drifted from their site's baseline."""
    input_df = model_input_rows(spark, data_dir)
    return drift.alerts(
        drift.compute_site_profiles(
            input_df.filter(before_date("obs_ts", baseline_end))
        ),
        drift.compute_site_profiles(input_df),
    )


def drift_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift status for every past day, showing when each site began to drift."""
    return drift.compute_daily_drift_history(model_input_rows(spark, data_dir))


def drift_error_degradation(
    spark: SparkSession, data_dir: str, baseline_end: date = drift.BASELINE_END
) -> DataFrame:
    """Identify sites where a model trained on the baseline period performs much worse on later data."""
    input_df = model_input_rows(spark, data_dir)
    (model,) = BOOSTED_TREES.fit_each(
        input_df.filter(before_date("obs_ts", baseline_end)), ["true"]
    )
    return drift.compute_error_degradation(
        evaluation.predict(model, input_df), baseline_end
    )
