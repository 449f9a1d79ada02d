"""Temporary staging tables for multi-pass operators."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cityflow.storage.folders import get_shared_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, previous_value or "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to the cluster's shared storage and reads it back.

    Staging truncates the lineage, survives executor loss, and provides accurate size statistics for join planning.
    The tables are deleted on exit, so any result used outside the context must be checkpointed.
    """
    with get_shared_folder(spark).temporary_child() as folder:
        table_ids = itertools.count()

        def stage(df: DataFrame) -> DataFrame:
            path = f"{folder.path}/{next(table_ids)}"
            with _eager_shuffle_cleanup(spark):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield stage
