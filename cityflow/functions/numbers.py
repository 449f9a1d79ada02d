"""Numeric expressions that use null as the only missing value.

Spark orders NaN above every number, and `greatest` and `least` skip nulls; these functions do neither.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_finite_sql(value: str) -> str:
    return f"{value} > double('-inf') AND {value} < double('inf')"


def all_finite(*values: str) -> Column:
    """Return whether all values are finite, using plain comparisons to allow Parquet predicate pushdown."""
    return F.expr(" AND ".join(map(_is_finite_sql, values)))


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN {_is_finite_sql(value)} THEN {value} END")


def finite_or_null_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its `finite_or_null` expression, for use with `withColumns`."""
    return {name: finite_or_null(name) for name in columns}


def clip(value: str, lower: float, upper: float) -> Column:
    """Clip the value to [`lower`, `upper`], preserving nulls."""
    return F.expr(
        f"CASE WHEN ({value}) IS NOT NULL THEN least(greatest({value}, {lower}D), {upper}D) END"
    )


def min_max(column: str) -> Column:
    """Min-max scale using `<column>_min` and `<column>_max`; return 0 if the bounds are null or equal."""
    min_col = f"{column}_min"
    max_col = f"{column}_max"
    return F.expr(
        f"CASE WHEN {min_col} < {max_col} THEN ({column} - {min_col}) / ({max_col} - {min_col}) ELSE 0D END"
    )


def exceeds(value: str, threshold: float) -> Column:
    """Return whether the value is strictly above the threshold; false for null."""
    return F.expr(f"coalesce({value} > {threshold}, false)")
