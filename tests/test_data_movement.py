"""Tests for which rows and columns the pipelines shuffle between the feeds and the dashboard."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from cityflow.jobs import end_to_end, environment, traffic
from cityflow.operators.merging import collapse_revisions, new_rows
from cityflow.plans import jobs
from cityflow.plans.catalog import render_sql
from cityflow.risk.pressure import scored_history
from cityflow.schema import HOUR_KEY, MEASURES
from cityflow.sources.tables import read_table
from cityflow.storage import tables
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_full_response,
    run_sql,
    collect_tuples,
)
from tests.test_scalability import settings


@pytest.fixture
def write_plans(monkeypatch, capsys):
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans, original_save = {}, DataFrameWriter.save

    def explain_and_save(writer, path):
        capsys.readouterr()
        writer._df.explain()
        plans[path.split("/")[-2]] = capsys.readouterr().out
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    return plans


def make_daily_df(spark, num_rows, day_expr):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "id % 5 AS site_id", f"timestamp_seconds(({day_expr}) * 86400) AS obs_ts"
    )


@pytest.mark.parametrize(
    ("count", "day", "shuffled", "files"),
    [
        (200_000, "id DIV 50000", False, 4),
        (200_000, "nullif(id % 3, 0)", False, 6),
        (2_000_000, "id % 20", True, 20),
        (600, "id % 3", True, 3),
    ],
)
def test_table_creation_shuffles_only_to_avoid_many_or_small_files(
    spark, warehouse, write_plans, count, day, shuffled, files
):
    df = make_daily_df(spark, count, day)
    table = warehouse.table("hours")
    table.create_if_missing(df)
    assert ("Exchange" in write_plans["hours"], len(table.read().inputFiles())) == (
        shuffled,
        files,
    )
    assert_same_rows(
        table.read().groupBy(*HOUR_KEY).count(), df.groupBy(*HOUR_KEY).count()
    )


def test_initial_publish_preserves_clean_layer_partitioning(
    spark, warehouse, write_plans
):
    clean_table = warehouse.table(traffic.CLEAN_TABLE)
    published_table = warehouse.table(traffic.PUBLISHED_TABLE)
    clean_table.replace(
        make_daily_df(spark, 400_000, "id % 2").replace(4, None, "site_id")
    )
    report_df = make_df(
        spark,
        "site_id bigint, verdict string",
        [(1, "pass"), (2, "null_speed"), (None, "pass")],
    )
    traffic.publish(clean_table, published_table, report_df)
    assert "REBALANCE" not in write_plans[traffic.PUBLISHED_TABLE]
    assert collect_tuples(published_table.read().groupBy("site_id").count()) == [
        (1, 80_000)
    ]


def test_site_ranges_are_excluded_from_the_hourly_aggregation(spark, small_dir, capsys):
    scored_history(
        *(
            read_table(spark, small_dir, name)
            for name in ("env_hours", "traffic_readings")
        )
    ).explain()
    hourly_aggregates = re.findall(
        r"Aggregate\(keys=\[site_id#\w+, hour_ts.*", capsys.readouterr().out
    )
    assert hourly_aggregates and not any(
        "min(" in aggregate for aggregate in hourly_aggregates
    )


def test_new_hours_are_detected_without_feature_columns_and_flagged_without_a_join(
    spark, warehouse, monkeypatch, capsys
):
    captured_dfs = []
    monkeypatch.setattr(
        environment,
        "new_rows",
        lambda df, *args: captured_dfs.append(df) or new_rows(df, *args),
    )
    responses_df = make_df(
        spark,
        "weather_responses",
        [
            make_full_response(1, 1, {0: 2.0, 1: 3.0}),
            make_full_response(2, None, {1: 4.0}),
        ],
    )
    hourly_rows = [
        (site, ts, *[1.0] * len(MEASURES))
        for site, ts in [(1, at(0)), (1, at(0)), (1, None), (None, at(0))]
    ]
    reading = {
        "reading_id": 1,
        "site_id": 1,
        "obs_ts": at(1),
        "avg_speed": 9.0,
        "travel_time": 9.0,
    }
    history_df = end_to_end.run_end_to_end(
        warehouse,
        make_df(spark, "sites", []),
        make_df(spark, "traffic_responses", []),
        make_df(spark, "traffic_readings", [reading, reading]),
        responses_df,
        responses_df,
        make_df(spark, "env_hours", hourly_rows),
    )
    assert collect_tuples(
        history_df.select(*HOUR_KEY, "is_new", "traffic_source"), *HOUR_KEY
    ) == [
        (None, at(0), False, "proxy"),
        (1, None, False, "proxy"),
        (1, at(0), False, "proxy"),
        (1, at(0), False, "proxy"),
        (1, at(1), True, "real"),
    ]
    history_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert [df.columns for df in captured_dfs] == [[*HOUR_KEY, *MEASURES]]


def test_ingest_shuffles_exploded_responses_once(
    spark, small_dir, warehouse, monkeypatch, capsys
):
    def collapse_and_explain(*args):
        revisions_df = collapse_revisions(*args)
        revisions_df.explain()
        return revisions_df

    monkeypatch.setattr(environment, "collapse_revisions", collapse_and_explain)
    jobs.env_ingest_job(spark, small_dir, warehouse.root.path)
    post_explode_plan = capsys.readouterr().out.split("Generate")[0]
    assert post_explode_plan.count("Exchange") == 1


def test_upserted_hours_are_written_without_another_shuffle(
    spark, medium_dir, warehouse, write_plans, monkeypatch
):
    monkeypatch.setattr(tables, "FILE_ROWS", 1, raising=False)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "48k",
    }
    with settings(spark, large_input_conf):
        store_df = jobs.env_ingest_job(spark, medium_dir, warehouse.root.path)
    assert "Exchange" not in write_plans[environment.STORE_TABLE]
    assert_same_rows(store_df, run_sql(render_sql("env_ingest_job"), medium_dir))
