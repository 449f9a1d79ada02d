"""Training data stored as NumPy blocks within Spark partitions, for iterative learners."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.schema import FEATURES, TARGET
from cityflow.session import ship_package

# Approximate bounds on rows per task. Tasks much smaller than the minimum are not worth the launch overhead.
MAX_ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 50_000

# Arrow batches per block. A task processes one block at a time.
BATCHES_PER_BLOCK = 12

FAN_IN = 64

# Cache blocks in the form they are sent to Python. Serialized storage levels would decompress them on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_concurrent_learners = ContextVar("learners_at_once", default=1)


@dataclass(frozen=True)
class Block:
    """A batch of rows from `select_subset_rows`. `features` has shape (n_features, n_rows)."""

    draws: np.ndarray
    members: np.ndarray
    features: np.ndarray
    target: np.ndarray

    def take(self, chosen: np.ndarray) -> Block:
        """Return the rows at the given indices."""
        return Block(
            self.draws[chosen],
            self.members[chosen],
            self.features.take(chosen, 1),
            self.target[chosen],
        )

    def subset(self, index: int) -> Block:
        """Return the rows that match the subset condition at `index`."""
        return self.take(np.flatnonzero(self.members >> index & 1))


def _rehash_draws(draws: np.ndarray, seeds: tuple[int, ...]) -> np.ndarray:
    return draws * (
        np.random.SeedSequence(seeds).generate_state(1, np.uint64) | np.uint64(1)
    )


def uniform(draws: np.ndarray, *seeds: int) -> np.ndarray:
    """Map each row's `draw` hash to a deterministic value in [0, 1). Different seeds give independent values."""
    return (_rehash_draws(draws, seeds) >> np.uint64(11)).view(np.int64) * 2.0**-53


def sample_mask(draws: np.ndarray, fraction: float, *seeds: int) -> np.ndarray:
    """Flag rows whose `uniform` value is below `fraction`, using only the hash bits. Requires `fraction` < 1."""
    return _rehash_draws(draws, seeds) < np.uint64(math.ceil(fraction * 2**53) << 11)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(chunk)
        block = Block(
            table["draw"].to_numpy().view(np.uint64),
            table["members"].to_numpy(),
            np.stack([table[name].to_numpy() for name in FEATURES]),
            table[TARGET].to_numpy(),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def compute_task_count(row_count: int, cores: int) -> int:
    """Return the number of tasks per pass, using the fewest full waves because every pass relaunches all tasks."""
    waves = math.ceil(row_count / (MAX_ROWS_PER_TASK * cores))
    return min(
        waves * cores, math.ceil(row_count / min(MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK))
    )


@contextmanager
def sharing_cores(learners: int) -> Iterator[None]:
    """Temporarily set the concurrent learner count, so this thread partitions its data for its share of the cores.

    If every learner launched a task per core, the tasks would just queue and add launch overhead to every pass.
    """
    token = _concurrent_learners.set(max(learners, 1))
    try:
        yield
    finally:
        _concurrent_learners.reset(token)


def repartition_evenly(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the output of `select_subset_rows` evenly, in a deterministic pseudorandom order."""
    return df.repartition(num_partitions, "draw").sortWithinPartitions("draw")


def to_blocks(df: DataFrame, row_count: int) -> RDD[Block]:
    """Repartition the rows evenly and pack them into blocks.

    Returns an RDD because each pass applies one function to the same partitions and needs no query planning.
    """
    ship_package(df.sparkSession)
    num_tasks = compute_task_count(
        row_count,
        math.ceil(
            df.sparkSession.sparkContext.defaultParallelism / _concurrent_learners.get()
        ),
    )
    return (
        repartition_evenly(df, num_tasks)
        .mapInArrow(_pack_blocks, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _add(left: Any, right: Any) -> Any:
    return (
        [_add(*pair) for pair in zip(left, right)]
        if isinstance(left, list)
        else left + right
    )


def tree_sum(rdd: RDD) -> Any:
    """Sum the RDD with a tree reduction deep enough to limit fan-in to `FAN_IN`. Lists are summed element-wise."""
    depth = max(1, math.ceil(math.log(rdd.getNumPartitions(), FAN_IN)))
    return rdd.treeReduce(_add, depth)


def with_prediction(
    df: DataFrame, predict: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add `prediction` by calling `predict` on batches of shape (n_features, n_rows). Also supports streaming."""
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def predict_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            predict(
                np.stack(
                    [column.to_numpy(zero_copy_only=False) for column in columns],
                    dtype=float,
                )
            )
        )

    return df.withColumn("prediction", predict_udf(*FEATURES))
