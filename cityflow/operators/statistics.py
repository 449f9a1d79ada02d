"""Column profiles and correlations, computed with map-side partial aggregation before the shuffle."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import named_exprs


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the columns to long format, casting values to double and preserving nulls."""
    cast_df = df.selectExpr(
        *id_cols, *(f"double({column}) AS {column}" for column in columns)
    )
    return cast_df.unpivot(list(id_cols), list(columns), variable_col, value_col)


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean, sample standard deviation, min, max, and null and non-null counts per group and `variable`.

    The standard deviation is null for fewer than two values and exactly 0 if all values are equal.
    """
    metrics = {
        "mean_value": "avg({0})",
        "std_value": "IF(count({0}) > 1 AND min({0}) = max({0}), 0D, stddev_samp({0}))",
        "min_value": "double(min({0}))",
        "max_value": "double(max({0}))",
        "null_count": "count(*) - count({0})",
        "n_values": "count({0})",
    }
    agg_exprs = {
        f"{name}_{metric}": template.format(name)
        for name in columns
        for metric, template in metrics.items()
    }
    stack_args = ", ".join(
        f"'{name}', " + ", ".join(f"{name}_{metric}" for metric in metrics)
        for name in columns
    )
    wide_df = df.groupBy(*by).agg(*named_exprs(**agg_exprs))
    return wide_df.selectExpr(
        *by, f"stack({len(columns)}, {stack_args}) AS (variable, {', '.join(metrics)})"
    )


def fit_linear_regression(
    df: DataFrame, by: Sequence[str], min_x_range: float = 0.0
) -> DataFrame:
    """Fit a least-squares regression of column `y` on column `x` per group, and compute their correlation.

    Only rows where both values are non-null are used and counted in `n_pairs`. Slope, intercept and correlation
    are null if `x` is constant or its range is below `min_x_range`. A constant `y` has slope 0 and null correlation.
    """
    pairs_df = df.selectExpr(
        *by, "IF(y IS NULL, NULL, x) AS x", "IF(x IS NULL, NULL, y) AS y"
    )
    moments_df = pairs_df.groupBy(*by).agg(
        *named_exprs(
            n_pairs="count(x)",
            x_varies=f"min(x) < max(x) AND max(x) - min(x) >= {min_x_range}D",
            y_varies="min(y) < max(y)",
            x_mean="avg(x)",
            y_mean="avg(y)",
            xx="var_pop(x)",
            yy="var_pop(y)",
            xy="covar_pop(x, y)",
        )
    )
    return moments_df.selectExpr(
        *by,
        "n_pairs",
        "CASE WHEN x_varies THEN IF(y_varies, try_divide(xy, xx), 0D) END AS slope",
        "y_mean - slope * x_mean AS intercept",
        """CASE WHEN x_varies AND y_varies AND xx * yy > 0
                THEN least(greatest(xy / sqrt(xx * yy), -1D), 1D) END AS correlation""",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are non-null."""
    column_pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{index}, {x}, {y}" for index, (x, y) in enumerate(column_pairs)
    )
    upper_triangle_df = fit_linear_regression(
        df.selectExpr(*by, f"stack({len(column_pairs)}, {stack_args}) AS (cell, x, y)"),
        [*by, "cell"],
    )
    pair_names_sql = ", ".join(f"array('{x}', '{y}')" for x, y in column_pairs)
    labelled_df = upper_triangle_df.withColumn(
        "names", F.expr(f"array({pair_names_sql})[cell]")
    )
    symmetric_df = labelled_df.withColumn(
        "names", F.expr("explode(array_distinct(array(names, reverse(names))))")
    )
    return symmetric_df.selectExpr(
        *by,
        "names[0] AS variable_x",
        "names[1] AS variable_y",
        "n_pairs",
        "IF(names[0] = names[1], round(correlation), correlation) AS correlation",
    )
