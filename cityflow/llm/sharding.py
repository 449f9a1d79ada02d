"""Sharding by proportional stratified interleaving, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.documents import document_key
from cityflow.llm.ranks import hash_fraction, rank_by_fraction
from cityflow.storage.folders import checkpointed


def assign_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    stratify_by: str = "source",
    **extra_cols: Column,
) -> DataFrame:
    """Return `doc_id`, `shard` and `slot` for each document, preserving the source distribution in every shard.

    Rows are ranked within each source by a seeded hash. Sorting all rows by rank divided by source size interleaves
    the sources evenly, and this global order is split into shards. Shard row counts differ by at most one, slots
    are consecutive from 0, and any contiguous range of slots also preserves the source distribution. `extra_cols`
    defines additional output columns computed from the input row. The text itself is never shuffled.

    Rows with a null source form their own stratum. Text, null or not, is used only to break ties between equal ids.
    Duplicate texts and duplicate rows each get their own slot, possibly in different shards. With fewer rows than
    shards, some shards are empty. The result depends on the rows and the seed, not on input partitioning.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    extras = F.struct(
        *(
            value.alias(name)
            for name, value in {
                "doc_id": document_key()["doc_id"],
                **extra_cols,
            }.items()
        )
    )
    keyed_df = checkpointed(
        docs.select(
            document_key().alias("doc_key"),
            F.struct(stratify_by).alias("stratum"),
            extras.alias("extras"),
        )
    )
    ranked_df = rank_by_fraction(
        keyed_df, F.col("stratum"), hash_fraction(F.lit(seed), "doc_key"), ["doc_key"]
    )

    # Give each source its own random offset. Otherwise all single-row sources would cluster at the midpoint.
    relative_rank = (F.col("rank") + hash_fraction(F.lit(seed), "stratum")) / F.col(
        "total"
    )
    relative_ranks_df = checkpointed(
        ranked_df.select("stratum", "extras", relative_rank.alias("progress"))
    )
    interleaved_df = rank_by_fraction(
        relative_ranks_df, F.lit(0), F.col("progress"), ["stratum"]
    )

    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"rank * {shards} div total")
    )
    first_rank = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return sharded_df.select(
        "extras.*",
        F.col("shard").cast("int"),
        (F.col("rank") - first_rank).alias("slot"),
    )
