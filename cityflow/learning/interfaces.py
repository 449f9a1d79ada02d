"""Interfaces shared by all six regressor types."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

SEED = 42


class Model(Protocol):
    """A fitted model. `pyspark.ml` models satisfy this protocol."""

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add a `prediction` column to a DataFrame that contains the feature columns."""


class Learner(Protocol):
    """A regression algorithm and its hyperparameters."""

    def fit_each(self, df: DataFrame, subsets: Sequence[str]) -> list[Model | None]:
        """Fit one model per SQL condition on the matching rows, returning None for conditions that match no rows.

        Fitting the holdout model and all fold models in one call lets them share every pass over the data.
        """
