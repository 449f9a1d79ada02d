"""Select the first, last or top N rows per group. Each operator reduces groups map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _select_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns_sql = ", ".join(
        f"`{name}`" for name in df.columns if name not in group_by
    )
    aggregated_df = df.groupBy(*group_by).agg(
        F.expr(
            f"{agg_function}(struct({value_columns_sql}), struct({', '.join(order_by)})) AS _row"
        )
    )
    return aggregated_df.selectExpr(
        *(name if name in group_by else f"_row.`{name}`" for name in df.columns)
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire first row of each group, ordered by `order_by`. Null keys form their own group."""
    return _select_row_per_group(df, group_by, order_by, "min_by")


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire last row of each group, ordered by `order_by`."""
    return _select_row_per_group(df, group_by, order_by, "max_by")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit in every
    map task, so the window receives at most `limit` rows per group from each task.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        f"{rank_column} <= {limit}"
    )
