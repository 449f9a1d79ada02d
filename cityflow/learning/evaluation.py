"""Model evaluation on held-out data."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.learning.dataset import FOLDS, TRAIN_CONDITION
from cityflow.learning.interfaces import Learner, Model
from cityflow.operators.frames import create_literal_df
from cityflow.schema import HOUR_KEY, TARGET

FOLD_CONDITIONS = tuple(f"fold = {fold}" for fold in range(1, FOLDS + 1))
METRICS_SCHEMA = (
    "mae double, rmse double, r2 double, cv_r2_mean double, cv_r2_std double"
)


@dataclass(frozen=True)
class ErrorMetrics:
    """Regression metrics for a set of rows. Undefined metrics are None."""

    n_rows: int = 0
    mae: float | None = None
    rmse: float | None = None
    r2: float | None = None


def compute_error_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `mae`, `rmse` and `r2` for the `prediction` column. R2 is null for a constant target."""
    mse_expr = f"avg(pow(prediction - {TARGET}, 2))"
    return predictions.groupBy(*group_cols).agg(
        *named_exprs(
            n_rows="count(*)",
            mae=f"avg(abs(prediction - {TARGET}))",
            rmse=f"sqrt({mse_expr})",
            r2=f"IF(min({TARGET}) < max({TARGET}), 1 - try_divide({mse_expr}, var_pop({TARGET})), NULL)",
        )
    )


def predict(model: Model | None, df: DataFrame) -> DataFrame:
    """Add a `prediction` column, which is null if `model` is None (no training data)."""
    return (
        model.transform(df)
        if model
        else df.withColumn("prediction", F.lit(None).cast("double"))
    )


def measure(
    df: DataFrame, models: Sequence[Model | None], subsets: Sequence[str]
) -> list[ErrorMetrics]:
    """Compute each model's metrics on the rows that match its SQL condition, in a single scan."""
    case_cols = []
    for index, (model, condition) in enumerate(zip(models, subsets, strict=True)):
        # Putting the condition in its own column lets a JVM model skip scoring rows from other subsets.
        case_expr = F.expr(
            f"IF({condition}, struct({index} AS number, prediction), NULL)"
        )
        case_cols.append(f"case_{index}")
        df = predict(model, df).withColumn(case_cols[-1], case_expr).drop("prediction")
    predictions = df.selectExpr(
        TARGET, f"inline(array({', '.join(case_cols)}))"
    ).filter("number IS NOT NULL")
    metric_rows = compute_error_metrics(predictions, ["number"]).collect()
    metrics_by_model = {index: ErrorMetrics(*values) for index, *values in metric_rows}
    return [metrics_by_model.get(index, ErrorMetrics()) for index in range(len(models))]


def fit_holdout(learner: Learner, df: DataFrame) -> Model | None:
    """Fit a model on the training split."""
    return learner.fit_each(df, [TRAIN_CONDITION])[0]


def compute_residuals(model: Model | None, df: DataFrame) -> DataFrame:
    """Return the actual NO2, predicted NO2 and residual for each row. The result is empty if there is no model."""
    return predict(model, df if model else df.limit(0)).selectExpr(
        *HOUR_KEY,
        "is_test",
        f"{TARGET} AS actual_no2",
        "prediction AS predicted_no2",
        "predicted_no2 - actual_no2 AS residual",
        "residual > 0 AS overestimated",
    )


def validate(
    learner: Learner, df: DataFrame, test_conditions: Sequence[str]
) -> tuple[list[Model | None], list[ErrorMetrics]]:
    """For each SQL condition, fit a model on the non-matching rows and evaluate it on the matching rows."""
    models = learner.fit_each(
        df, [f"NOT ({condition})" for condition in test_conditions]
    )
    return models, measure(df, models, test_conditions)


def _summarize_r2(folds: Sequence[ErrorMetrics]) -> dict[str, float | None]:
    scores = [fold.r2 for fold in folds if fold.r2 is not None]
    return {
        "cv_r2_mean": fmean(scores) if scores else None,
        "cv_r2_std": pstdev(scores) if scores else None,
    }


def cross_validate(learner: Learner, df: DataFrame) -> DataFrame:
    """Return the metrics for each `fold`, with the mean and population standard deviation of R2.

    The result is empty if there are fewer than two rows per fold.
    """
    _, folds = validate(learner, df, FOLD_CONDITIONS)
    total_rows = sum(fold.n_rows for fold in folds)
    results = [
        {"fold": fold_id, "n_train": total_rows - fold.n_rows, "n_test": fold.n_rows}
        | vars(fold)
        | _summarize_r2(folds)
        for fold_id, fold in enumerate(folds if total_rows >= 2 * len(folds) else (), 1)
    ]
    return create_literal_df(
        df.sparkSession,
        f"fold int, n_train bigint, n_test bigint, {METRICS_SCHEMA}",
        results,
    )


@dataclass(frozen=True)
class EvaluationResult:
    """The model fitted on the training split, its test metrics, and the learner's metrics per time-based fold."""

    model: Model | None
    test: ErrorMetrics
    folds: list[ErrorMetrics]

    def metrics(self) -> dict[str, float | None]:
        """Return the five summary metrics, rounded to three decimal places."""
        unrounded = {
            "mae": self.test.mae,
            "rmse": self.test.rmse,
            "r2": self.test.r2,
        } | _summarize_r2(self.folds)
        return {
            name: None if value is None else round(value, 3)
            for name, value in unrounded.items()
        }


def evaluate_learner(learner: Learner, df: DataFrame) -> EvaluationResult:
    """Run holdout evaluation and cross-validation together. Requires the `is_test` and `fold` columns."""
    models, (test_metrics, *fold_metrics) = validate(
        learner, df, ["is_test", *FOLD_CONDITIONS]
    )
    return EvaluationResult(models[0], test_metrics, fold_metrics)
