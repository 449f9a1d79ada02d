"""Physical plan properties that determine whether a query scales to a large cluster."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from cityflow.operators.joins import salted_join
from cityflow.plans.catalog import get_all_queries, get_module_queries
from cityflow.risk import pressure
from cityflow.risk.pressure import scored_history
from cityflow.schema import MEASURES
from tests.support import at, make_df

QUERIES = get_all_queries()
DECLARATIVE = [
    *get_module_queries("traffic"),
    *get_module_queries("environment"),
    *get_module_queries("risk"),
    "model_time_folds",
    "model_feature_standardize",
    "scenario_default_inputs",
    "no2_site_ridge_models",
    "model_criteria_profile",
    "drift_alerts",
    "drift_daily_history",
]


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain(name):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.maxMetadataStringLength": 5000,
            },
        ):
            QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", DECLARATIVE)
def test_plan_avoids_cross_joins_broadcasts_and_single_partition_row_shuffles(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate(keys=[], functions=[partial_" in child_node


@pytest.mark.parametrize(
    "name", ["slowest_routes", "traffic_latest_readings", "network_worst_sites"]
)
def test_rankings_apply_group_limit_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["action_plan", "zone_scores", "situation_summary", "map_layer"]
)
def test_readings_are_filtered_to_latest_hours_before_cleaning(plan_of, name):
    stages = plan_of(name).split("Exchange")
    assert any(
        re.search(
            r"Aggregate\(keys=\[reading_id.*Join .*hour_ts.*LeftSemi", stage, re.DOTALL
        )
        for stage in stages
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = re.findall(r"FileScan.*", plan_of("traffic_status_counts"))
    assert "LessThanOrEqual(avg_speed,130.0)" in scan
    assert not re.search("route|road_class|latitude|ingested_at", scan)


def test_scored_history_scans_readings_once(spark, small_dir):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    hours_df, readings_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("env_hours", "traffic_readings")
    )
    assert scored_history(
        hours_df, readings_df.mapInArrow(count_rows, readings_df.schema)
    ).collect()
    assert rows_scanned.value == readings_df.count()


def test_cleaning_and_hourly_aggregation_share_one_shuffle(
    spark, small_dir, monkeypatch, capsys
):
    monkeypatch.setattr(pressure, "checkpointed", lambda df: df.explain() or df)
    scored_history(
        *(
            spark.read.parquet(f"{small_dir}/{name}.parquet")
            for name in ("env_hours", "traffic_readings")
        )
    )
    assert capsys.readouterr().out.count("Exchange") == 1


# These settings make Spark treat a small table like a large one.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def max_partition_share(spark, df):
    with settings(spark, LARGE_SCALE_CONFIG):
        return (
            df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .task.value_counts(normalize=True)
            .max()
        )


def make_skewed_df(spark):
    return spark.range(0, 200_000, 1, 32).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 5000) AS site_id"
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark)
    assert (
        max_partition_share(
            spark,
            salted_join(
                skewed_df, skewed_df.groupBy("site_id").count(), ["site_id"], ["id"]
            ),
        )
        < 0.02
    )


def test_scored_history_avoids_skew_when_hot_site_falls_back_to_one_traffic_hour(spark):
    hours_df = make_skewed_df(spark).selectExpr(
        "site_id",
        "timestamp_seconds(id * 60) AS obs_ts",
        *(f"double(id % 97) AS {name}" for name in MEASURES),
    )
    reading = {
        "reading_id": 1,
        "site_id": 0,
        "obs_ts": at(0),
        "avg_speed": 9.0,
        "travel_time": 9.0,
    }
    assert (
        max_partition_share(
            spark,
            scored_history(hours_df, make_df(spark, "traffic_readings", [reading])),
        )
        < 0.02
    )
