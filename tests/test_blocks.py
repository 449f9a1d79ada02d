"""Tests for how training rows are partitioned across tasks."""

import math

import pytest
from cityflow.learning.blocks import MAX_ROWS_PER_TASK, compute_task_count, to_blocks


def test_partition_size_grows_before_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        to_blocks(spark.range(1).toDF("draw"), cores * 1_000_000).getNumPartitions()
        == cores
    )


@pytest.mark.parametrize(
    ("count", "tasks"), [(1, 1), (120_000, 3), (15_000_000, 12), (90_000_000, 48)]
)
def test_task_count_respects_row_limit_and_scales_in_multiples_of_cores(count, tasks):
    assert (
        compute_task_count(count, cores=12) == tasks
        and count / tasks <= MAX_ROWS_PER_TASK
    )
