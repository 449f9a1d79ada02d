"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of range slices per group. Each slice can be ranked by a separate task.
SLICES = 4096


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def rank_by_fraction(
    df: DataFrame, group_key: Column, fraction: Column, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add a consecutive zero-based `rank` within each group, and the group size as `total`.

    `group_key` must not be null. Rows are ordered by `fraction`, which should be uniform over [0, 1], and then by
    `tie_breakers`. A row's rank is its position within its slice of that interval plus the row count of all earlier
    slices, so only the per-slice counts of a group are processed in a single task.
    """
    sliced_df = df.withColumns(
        {
            "_group": group_key,
            "_fraction": fraction,
            "_slice": F.floor(fraction * SLICES),
        }
    )
    slice_keys = ["_group", "_slice"]
    group_window = Window.partitionBy("_group")
    offsets_df = (
        sliced_df.groupBy(slice_keys)
        .count()
        .select(
            *slice_keys,
            (
                F.sum("count").over(group_window.orderBy("_slice")) - F.col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(slice_keys).orderBy("_fraction", *tie_breakers)
        )
        - 1
    )
    return sliced_df.join(offsets_df, slice_keys).select(
        *df.columns, (F.col("_before") + local_rank).alias("rank"), "total"
    )
