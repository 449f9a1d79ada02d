"""Training data preparation, holdout splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.environment.features import filter_usable_hours, with_model_features
from cityflow.learning.interfaces import SEED
from cityflow.operators.quantiles import with_tiles
from cityflow.schema import HOUR_KEY, MODEL_VARIABLES

FOLDS = 5
TRAIN_CONDITION = "NOT is_test"


def model_rows(hours: DataFrame) -> DataFrame:
    """Return the key, the eleven features and the target for each usable hour. The result contains no nulls."""
    return with_model_features(filter_usable_hours(hours)).selectExpr(
        *HOUR_KEY, *MODEL_VARIABLES
    )


def with_holdout(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Flag 20% of the rows as `is_test`. Hashing the key keeps each row in the same split as the table grows."""
    return df.withColumn(
        "is_test", F.expr(f"pmod(xxhash64({seed}, site_id, obs_ts), 5) = 0")
    )


def with_folds(df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add a 1-based `fold` column that assigns rows to contiguous, equal-sized folds ordered by time, then site."""
    return with_tiles(df, "unix_micros(obs_ts)", "site_id", num_folds, "fold")


def select_subset_rows(df: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Select the model variables, cast to double, for rows that match any subset condition.

    `members` is a bitmask with bit i set if the row matches condition i. `draw` is a hash of the row key that seeds
    all sampling for that row, making it deterministic across task retries and independent of other rows.
    """
    bitmask_expr = " + ".join(
        f"IF({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(subsets)
    )
    variable_exprs = (f"double({name}) AS {name}" for name in MODEL_VARIABLES)
    # Use explode to drop rows that match no subset without repeating all the conditions in a filter.
    members_expr = f"explode(array_remove(array({bitmask_expr}), 0L)) AS members"
    return df.selectExpr(
        "xxhash64(site_id, obs_ts) AS draw", members_expr, *variable_exprs
    )
