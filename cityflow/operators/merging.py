"""Set-based insert-ignore and upsert operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.labels import first_matching_label


def new_rows(
    incoming_df: DataFrame, target_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the target, using null-safe equality.

    The target is first filtered to the incoming keys, so a small batch never shuffles a large target table.
    """
    key_struct = F.expr(f"struct({', '.join(key_columns)}) AS _key")
    existing_keys_df = (
        target_df.select(key_struct)
        .join(incoming_df.select(key_struct), "_key", "left_semi")
        .distinct()
    )
    return (
        incoming_df.select("*", key_struct)
        .join(existing_keys_df, "_key", "left_anti")
        .drop("_key")
    )


def is_set_flag_name(column: str) -> str:
    """Return the name of the flag that indicates whether a revision sets `column`, even to null."""
    return f"{column}_given"


def collapse_revisions(
    revisions_df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Collapse each key's revisions into one, applied in `order_by` order. Input and output have `<column>_given` flags."""
    with_order_df = revisions_df.withColumn("_order", F.struct(*order_by))
    return with_order_df.groupBy(*key_columns).agg(
        *(
            F.expr(
                f"max_by({name}, IF({is_set_flag_name(name)}, _order, NULL)) AS {name}"
            )
            for name in value_columns
        ),
        *(
            F.expr(f"bool_or({is_set_flag_name(name)}) AS {is_set_flag_name(name)}")
            for name in value_columns
        ),
    )


def upsert(
    target_df: DataFrame, revisions_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the target rows after upserting one revision per key, column by column. Keys must not be null.

    A revision sets every column it contains, even to null, unless its `<column>_given` flag is false. The
    added `change` column is `inserted`, `updated` or `unchanged`, or null for rows without a revision.
    """
    value_columns = [name for name in target_df.columns if name not in key_columns]

    def build_merge_expr(name: str) -> str:
        if name not in revisions_df.columns:
            return f"_old.{name}"
        is_set = (
            f"_new.{is_set_flag_name(name)}"
            if is_set_flag_name(name) in revisions_df.columns
            else "_new IS NOT NULL"
        )
        return f"IF({is_set}, _new.{name}, _old.{name})"

    old_df = target_df.select(*key_columns, F.struct(*value_columns).alias("_old"))
    new_df = revisions_df.select(
        *key_columns, F.struct(*revisions_df.drop(*key_columns).columns).alias("_new")
    )
    is_unchanged = " AND ".join(
        f"{build_merge_expr(name)} <=> _old.{name}" for name in value_columns
    )
    change_type = first_matching_label(
        {
            "inserted": "_old IS NULL",
            "updated": f"NOT ({is_unchanged})",
            "unchanged": "_new IS NOT NULL",
        }
    )
    merged_columns = (
        F.expr(f"{build_merge_expr(name)} AS {name}") for name in value_columns
    )
    return old_df.join(new_df, list(key_columns), "full").select(
        *key_columns, *merged_columns, change_type.alias("change")
    )
