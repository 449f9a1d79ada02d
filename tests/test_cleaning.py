"""Tests that cleaning never holds an entire input split in a single task's memory."""

import pytest
from pyspark.sql import functions as F

from cityflow.schema import READING_NUMBERS
from cityflow.sources.tables import read_table
from cityflow.traffic import cleaning


@pytest.mark.parametrize("step", [cleaning.cleaning_outcomes, cleaning.clean_readings])
def test_deduplicates_after_a_single_shuffle(spark, small_dir, capsys, step):
    step(read_table(spark, small_dir, "traffic_readings")).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in post_shuffle_plan and "Aggregate" not in pre_shuffle_plan


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(cleaning, "TASK_READINGS", 500, raising=False)
    constant_exprs = (
        "1L AS site_id",
        "timestamp_seconds(0) AS obs_ts",
        "'heavy' AS status",
    )
    numeric_exprs = (f"9D AS {name}" for name in READING_NUMBERS)
    duplicated_df = spark.range(2 * count).selectExpr(
        f"id % {count} AS reading_id", *constant_exprs, *numeric_exprs
    )
    partition_ids_df = cleaning.clean_readings(duplicated_df, ["avg_speed"]).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = partition_ids_df.toPandas().task.value_counts()
    assert partition_sizes.sum() == count and partition_sizes.max() <= 500
