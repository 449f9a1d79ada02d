"""Model predictions for what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.environment.features import rain_flag
from cityflow.functions import literal, named_exprs
from cityflow.functions.labels import no2_band
from cityflow.functions.numbers import finite_or_null_columns
from cityflow.learning.interfaces import Model
from cityflow.operators.frames import create_literal_df
from cityflow.operators.joins import salted_join
from cityflow.operators.quantiles import exact_medians
from cityflow.schema import FEATURES, TARGET

# Default feature values for sites with no history, representing a mild, dry morning in May.
TYPICAL_CONDITIONS = {
    "temperature_2m": 15.0,
    "precipitation": 0.0,
    "wind_speed_10m": 5.0,
    "wind_kmh": 18.0,
    "carbon_monoxide": 140.0,
    "ozone": 65.0,
    "hour_of_day": 8,
    "month_of_year": 5,
}

# Scenarios whose hourly predictions are compared, defined as overrides of a typical Monday.
_MONDAY = TYPICAL_CONDITIONS | {"rain_flag": 0, "day_of_week": 0, "is_weekend": 0}
SCENARIO_DAYS = {
    "weekday": _MONDAY,
    "weekend": _MONDAY | {"day_of_week": 5, "is_weekend": 1},
    "rainy": _MONDAY | {"precipitation": 1.5, "rain_flag": 1},
}


def build_scenario_hours(spark: SparkSession) -> DataFrame:
    """Build one feature row for each hour of each scenario day."""
    schema_fields = (
        f"{name} {'int' if isinstance(_MONDAY[name], int) else 'double'}"
        for name in FEATURES
    )
    rows = [
        day | {"scenario": name, "hour_of_day": hour}
        for name, day in SCENARIO_DAYS.items()
        for hour in range(24)
    ]
    return create_literal_df(
        spark, f"scenario string, {', '.join(schema_fields)}", rows
    )


def impute_request_features(requests: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each request's features, imputing missing values with the site's medians from `history_df`.

    A missing day of week defaults to Monday, and a missing rain flag is derived from precipitation after imputation.
    """
    medians = exact_medians(
        history_df, list(TYPICAL_CONDITIONS), ["site_id"], ["obs_ts"]
    )

    def build_impute_sql(name: str, default: float) -> str:
        if isinstance(default, int):
            return f"coalesce({name}, int(floor({name}_median)), {default})"
        return f"coalesce({name}, {name}_median, {literal(default)})"

    float_cols = [
        name
        for name, default in TYPICAL_CONDITIONS.items()
        if isinstance(default, float)
    ]
    return (
        salted_join(
            requests.withColumns(finite_or_null_columns(float_cols)),
            medians,
            ["site_id"],
            ["request_id"],
        )
        .withColumns(
            {
                name: F.expr(build_impute_sql(name, default))
                for name, default in TYPICAL_CONDITIONS.items()
            }
        )
        .fillna({"day_of_week": 0})
        .withColumns(
            {
                "rain_flag": F.coalesce("rain_flag", rain_flag()),
                "is_weekend": F.expr("int(day_of_week >= 5)"),
            }
        )
        .selectExpr("request_id", "site_id", *FEATURES)
    )


def predict_requests(
    requests: DataFrame, history_df: DataFrame, model: Model
) -> DataFrame:
    """Return each request's predicted NO2, health band and `projected_risk` (percentage of the site's maximum)."""
    predictions = model.transform(
        impute_request_features(requests, history_df)
    ).selectExpr("request_id", "site_id", "round(prediction, 2) AS predicted_no2")
    site_max_df = history_df.groupBy("site_id").agg(
        *named_exprs(site_max_no2=f"max({TARGET})")
    )
    risk_expr = "IF(site_max_no2 IS NULL, NULL, least(100D, 100 * predicted_no2 / greatest(site_max_no2, 1D)))"
    return salted_join(predictions, site_max_df, ["site_id"], ["request_id"]).select(
        "request_id",
        "site_id",
        "predicted_no2",
        "site_max_no2",
        F.expr(risk_expr).alias("projected_risk"),
        no2_band("predicted_no2").alias("band"),
    )
