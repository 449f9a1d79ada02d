"""Join per-group values or global aggregates onto rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 8


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using salting to handle skew.

    This is equivalent to a window over the whole group, without sending the group to one task. Rows are
    salted by a hash of `salt_columns`, and the lookup table is replicated once per salt. That also puts a plain
    shuffle under both sides, the only plan shape in which adaptive query execution (AQE) splits a partition that is
    still skewed. If the lookup table is too large to replicate, a single salt gives just that benefit. No broadcast
    is forced: the lookup table grows with the number of keys, so Spark decides based on its size.
    """
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(hash({', '.join(salt_columns)}), {salts})")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salts - 1}))")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_global_aggregates(df: DataFrame, aggregates_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery."""
    return df.withColumn(
        "_totals", aggregates_df.select(F.struct("*")).scalar()
    ).select(*df.columns, "_totals.*")
