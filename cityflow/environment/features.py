"""Feature columns for hourly environment records. All transformations are shuffle-free and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions.calendar import (
    day_name,
    day_of_week,
    hour_of_day,
    is_weekend,
    month_of_year,
)
from cityflow.functions.labels import PM2_5_LIMIT, PM10_LIMIT
from cityflow.functions.numbers import all_finite, exceeds, finite_or_null_columns
from cityflow.schema import FEATURES, MEASURES, TARGET

KMH_PER_METRE_PER_SECOND = 3.6

MEASURED_FEATURES = tuple(name for name in FEATURES if name in MEASURES)


def nullify_non_finite_measures(hours: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null, keeping all rows."""
    return hours.withColumns(finite_or_null_columns(MEASURES))


def filter_usable_hours(hours: DataFrame) -> DataFrame:
    """Keep rows where every measure the models require is finite. Scoring uses the same filter."""
    required_cols = (*MEASURED_FEATURES, TARGET)
    optional_cols = [
        name for name in MEASURES if name not in required_cols and name in hours.columns
    ]
    return hours.filter(all_finite(*required_cols)).withColumns(
        finite_or_null_columns(optional_cols)
    )


def _wind_and_particulate_features() -> dict[str, Column]:
    return {
        "wind_kmh": F.expr(f"{KMH_PER_METRE_PER_SECOND}D * wind_speed_10m"),
        "high_pm2_5": exceeds("pm2_5", PM2_5_LIMIT),
        "high_pm10": exceeds("pm10", PM10_LIMIT),
    }


def rain_flag() -> Column:
    """Return 1 if there is any precipitation, otherwise 0."""
    return F.expr("IF(precipitation > 0, 1, 0)")


def with_display_features(hours: DataFrame) -> DataFrame:
    """Add the human-readable derived columns for the hourly store."""
    calendar_cols = {
        "hour_of_day": hour_of_day("obs_ts"),
        "day_name": day_name("obs_ts"),
        "is_weekend": is_weekend("obs_ts"),
    }
    return hours.withColumns(calendar_cols | _wind_and_particulate_features())


def with_model_features(hours: DataFrame) -> DataFrame:
    """Add the derived columns for the feature table, with calendar features encoded as numbers."""
    calendar_cols = {
        "hour_of_day": hour_of_day("obs_ts"),
        "day_of_week": day_of_week("obs_ts"),
        "month_of_year": month_of_year("obs_ts"),
        "is_weekend": is_weekend("obs_ts").cast("int"),
    }
    return hours.withColumns(
        _wind_and_particulate_features() | calendar_cols | {"rain_flag": rain_flag()}
    )
