"""Per-site detection of data drift and model degradation against a baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.calendar import before_date, utc_date
from cityflow.functions.labels import first_matching_label
from cityflow.operators.statistics import profile_columns
from cityflow.schema import MODEL_VARIABLES, TARGET

# Default end date of the baseline period (exclusive).
BASELINE_END = date(2025, 4, 2)

# Alert thresholds, as a percentage change from the baseline.
MEAN_SHIFT_PCT = 20
STD_SHIFT_PCT = 30
MAE_DEGRADATION_PCT = 50

# Floating-point tolerance. Prevents division by a near-zero baseline and alerts caused by rounding error.
_EPSILON = "1e-9"


def _shift_pct_sql(baseline: str, current: str) -> str:
    return f"CASE WHEN abs({baseline}) > {_EPSILON} THEN 100 * abs({current} - {baseline}) / abs({baseline}) END"


def _has_drifted_sql(baseline: str, current: str, threshold: int | str) -> str:
    return f"{_shift_pct_sql(baseline, current)} - {threshold} > {_EPSILON}"


def _drift_status(is_new: str, alert_count: str) -> Column:
    """Return a site's drift status for a monitoring run."""
    return first_matching_label(
        {"REFERENCE_CREATED": is_new, "DRIFT_DETECTED": f"{alert_count} > 0"},
        otherwise="OK",
    )


def compute_site_profiles(df: DataFrame) -> DataFrame:
    """Compute per-site summary statistics for each model variable. Baselines consist of these profiles."""
    return profile_columns(df, MODEL_VARIABLES, ["site_id"])


def alerts(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare two `compute_site_profiles` results and return mean and standard deviation shifts above threshold."""
    join_keys = ["site_id", "variable"]
    joined_df = baseline_df.selectExpr(
        *join_keys, "mean_value AS baseline_mean", "std_value AS baseline_std"
    ).join(current_df, join_keys)
    unpivoted_df = joined_df.selectExpr(
        *join_keys,
        f"""stack(2,
            'mean_shift', baseline_mean, mean_value, {MEAN_SHIFT_PCT},
            'std_shift', baseline_std, std_value, {STD_SHIFT_PCT}
        ) AS (alert_type, baseline_value, current_value, threshold)""",
    )
    return (
        unpivoted_df.filter(
            _has_drifted_sql("baseline_value", "current_value", "threshold")
        )
        .withColumn(
            "shift_pct",
            F.expr(f"round({_shift_pct_sql('baseline_value', 'current_value')}, 2)"),
        )
        .drop("threshold")
    )


def compute_daily_drift_history(df: DataFrame) -> DataFrame:
    """Backfill each site's end-of-day drift status, using its first day as the baseline.

    Rows are aggregated into daily moments once, so each window processes only one row per day. The moments are
    accumulated as deviations from the baseline mean to keep the running variance numerically stable.
    """
    daily_stats = profile_columns(
        df.withColumn("run_date", utc_date("obs_ts")),
        MODEL_VARIABLES,
        ["site_id", "run_date"],
    )
    window = "OVER (PARTITION BY site_id, variable ORDER BY run_date ROWS UNBOUNDED PRECEDING)"
    stats_with_baseline = daily_stats.select(
        "*",
        *named_exprs(
            baseline_mean=f"first(mean_value) {window}",
            baseline_std=f"first(std_value) {window}",
        ),
    )
    offset = "(mean_value - baseline_mean)"
    daily_sum_squares = "(n_values - 1) * coalesce(std_value * std_value, 0)"
    running_totals = stats_with_baseline.select(
        "site_id",
        "run_date",
        "baseline_mean",
        "baseline_std",
        *named_exprs(
            is_first=f"count(*) {window} = 1",
            n_rows=f"sum(n_values) {window}",
            offsets=f"sum(n_values * {offset}) {window}",
            squares=f"sum({daily_sum_squares} + n_values * {offset} * {offset}) {window}",
            varies=f"min(min_value) {window} < max(max_value) {window}",
        ),
    )
    running_stats = running_totals.select(
        "*",
        *named_exprs(
            mean="baseline_mean + offsets / n_rows",
            std="IF(varies, sqrt(greatest(squares - offsets * offsets / n_rows, 0) / (n_rows - 1)), 0D)",
        ),
    )
    alert_counts = running_stats.groupBy(
        "site_id", "run_date", "n_rows", "is_first"
    ).agg(
        *named_exprs(
            mean_alerts=f"count_if({_has_drifted_sql('baseline_mean', 'mean', MEAN_SHIFT_PCT)})",
            std_alerts=f"count_if({_has_drifted_sql('baseline_std', 'std', STD_SHIFT_PCT)})",
        )
    )
    return alert_counts.withColumn(
        "status", _drift_status("is_first", "mean_alerts + std_alerts")
    ).drop("is_first")


def build_site_report(
    baseline_df: DataFrame, current_df: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return each site's drift status, alerts, mean actual and predicted values, and mean absolute error."""
    site_metrics = predictions.groupBy("site_id").agg(
        *named_exprs(
            n_rows="count(*)",
            no2_mean_current=f"avg({TARGET})",
            no2_mean_predicted="avg(prediction)",
            mae=f"avg(abs(prediction - {TARGET}))",
        )
    )
    # The collected list is bounded: a site has at most two alerts for each of the twelve variables.
    alerts_expr = "sort_array(collect_list(struct(variable, alert_type, baseline_value, current_value, shift_pct)))"
    return (
        site_metrics.join(
            baseline_df.selectExpr("site_id", "true AS has_baseline").distinct(),
            "site_id",
            "left",
        )
        .join(
            alerts(baseline_df, current_df)
            .groupBy("site_id")
            .agg(*named_exprs(alerts=alerts_expr)),
            "site_id",
            "left",
        )
        .withColumn("alerts", F.coalesce("alerts", F.array()))
        .withColumn("alert_count", F.size("alerts").cast("bigint"))
        .withColumn("status", _drift_status("has_baseline IS NULL", "alert_count"))
        .drop("has_baseline")
    )


def compute_error_degradation(predictions: DataFrame, baseline_end: date) -> DataFrame:
    """Compute the percentage increase in MAE since `baseline_end` for sites with both baseline and recent rows."""
    errors = predictions.withColumns(
        {
            "early": before_date("obs_ts", baseline_end),
            "error": F.expr(f"abs(prediction - {TARGET})"),
        }
    )
    site_metrics = errors.groupBy("site_id").agg(
        *named_exprs(
            n_baseline="count_if(early)",
            n_recent="count_if(NOT early)",
            baseline_mae="avg(error) FILTER (WHERE early)",
            recent_mae="avg(error) FILTER (WHERE NOT early)",
        )
    )
    return site_metrics.filter("n_baseline > 0 AND n_recent > 0").selectExpr(
        "*",
        "try_divide(100 * (recent_mae - baseline_mae), baseline_mae) AS degradation_pct",
        f"coalesce(degradation_pct > {MAE_DEGRADATION_PCT}, false) AS degraded",
    )
