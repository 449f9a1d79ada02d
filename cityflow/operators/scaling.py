"""Min-max scaling and standardisation, per group or over the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions.numbers import min_max
from cityflow.operators.joins import salted_join, with_global_aggregates


def build_agg_exprs(columns: Sequence[str], *agg_funcs: str) -> list[Column]:
    """Build one aggregate expression per column and function, aliased as `<column>_<function>`."""
    return [
        F.expr(f"{func}({name}) AS {name}_{func}")
        for name in columns
        for func in agg_funcs
    ]


def compute_bounds(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `<column>_min` and `<column>_max` for each group."""
    return rows.groupBy(*by).agg(*build_agg_exprs(columns, "min", "max"))


def _join_stats(
    rows: DataFrame, stats_df: DataFrame, by: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    return (
        salted_join(rows, stats_df, by, spread_by or rows.columns)
        if by
        else with_global_aggregates(rows, stats_df)
    )


def min_max_scale(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Scale the columns to [0, 1] within each group. A column with zero range becomes 0."""
    joined_df = _join_stats(rows, compute_bounds(rows, columns, by), by, spread_by)
    return joined_df.withColumns({name: min_max(name) for name in columns}).select(
        rows.columns
    )


def standardize(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Scale the columns to mean 0 and population standard deviation 1 per group. A constant column becomes 0.

    Constant columns are detected by their range, since floating-point error can yield a tiny nonzero stddev.
    """
    stats_df = rows.groupBy(*by).agg(
        *build_agg_exprs(columns, "avg"),
        *(
            F.expr(
                f"IF(min({name}) < max({name}), stddev_pop({name}), 0D) AS {name}_std"
            )
            for name in columns
        ),
    )
    scaled_cols = {
        name: F.expr(f"IF({name}_std > 0, ({name} - {name}_avg) / {name}_std, 0D)")
        for name in columns
    }
    return (
        _join_stats(rows, stats_df, by, spread_by)
        .withColumns(scaled_cols)
        .select(rows.columns)
    )
