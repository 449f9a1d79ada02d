"""Batch job outputs after interruptions, reruns and missing input."""

import csv
import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cityflow.jobs import dashboard, environment, traffic, traffic_files
from cityflow.plans import jobs
from cityflow.plans.catalog import render_sql
from cityflow.sources.tables import read_hours_with_fallback, read_table
from tests.support import (
    assert_same_rows,
    at,
    make_feed_response,
    make_df,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def odd(spark, odd_dir):
    return lambda *names: [read_table(spark, odd_dir, name) for name in names]


def read_csv_rows(output):
    for path in sorted(Path(output.path()).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            yield from csv.DictReader(file)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_ingest_inserts_each_new_key_once(spark, request, tables, warehouse, caplog):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(render_sql("new_traffic_records"), data_dir)
    with caplog.at_level(logging.INFO, "cityflow"):
        inserted_df = jobs.traffic_ingest_job(spark, data_dir, warehouse.root.path)
    assert_same_rows(inserted_df.drop("ingested_at"), expected)
    assert f"inserted {expected.num_rows} traffic readings" in caplog.text
    assert inserted_df.select("ingested_at").dropna().distinct().count() == 1
    assert jobs.traffic_ingest_job(spark, data_dir, warehouse.root.path).count() == 0


def test_hourly_pipeline_recovers_from_interruption_at_each_stage(
    spark, odd_dir, warehouse, stop_before_commit
):
    outputs = [
        traffic.STORE,
        traffic.CLEAN_TABLE,
        traffic.QUALITY_GATE_REPORT,
        traffic.PUBLISHED_TABLE,
    ]
    for stage_index, output in enumerate(outputs):
        stop_before_commit(output)
        with pytest.raises(InterruptedError):
            jobs.traffic_hourly_run(spark, odd_dir, warehouse.root.path)
        assert [name for name in outputs if warehouse.output(name).exists()] == outputs[
            :stage_index
        ]
    expected = run_sql(render_sql("traffic_hourly_run"), odd_dir).drop_columns(
        "inserted_rows"
    )
    for _ in range(2):
        assert_same_rows(
            jobs.traffic_hourly_run(spark, odd_dir, warehouse.root.path).drop(
                "inserted_rows"
            ),
            expected,
        )


def test_load_without_new_data_skips_parsing_and_writing(odd, warehouse):
    hours_df, readings_df = odd("env_hours", "traffic_readings")
    feeds = odd("weather_responses", "air_responses", "traffic_responses")

    def load(weather_df, air_df, traffic_df):
        environment.ingest(warehouse, weather_df, air_df, hours_df)
        environment.reload_sites(warehouse, weather_df, air_df, hours_df)
        traffic.ingest(warehouse, traffic_df, readings_df)
        return set(Path(warehouse.root.path).rglob("*"))

    raise_on_read = F.raise_error("a body was read").cast("string")
    assert load(*feeds) == load(
        *(feed_df.withColumn("body", raise_on_read) for feed_df in feeds)
    )


def test_late_arriving_run_preserves_newer_values_and_rewrites_only_changed_partitions(
    spark, warehouse
):
    def load(*runs):
        responses_df = make_df(spark, "weather_responses", runs)
        return collect_tuples(
            environment.ingest(
                warehouse, responses_df, responses_df, make_df(spark, "env_hours", [])
            )
        )

    late_run = make_feed_response(1, 0, {0: 1.0, 30: 1.0})
    on_time_run = make_feed_response(2, 24, {30: 2.0})
    store = warehouse.table(environment.STORE_TABLE)
    load(on_time_run)
    previous_version = store.version()
    assert load(on_time_run, late_run) == [(1, 1, 0)]
    assert collect_tuples(
        store.read().select("obs_ts", "temperature_2m"), "obs_ts"
    ) == [(at(0), 1), (at(30), 2)]
    assert store.read(since=previous_version).count() == 1
    assert [store.notes()[metric] for metric in ("inserted", "updated", "total")] == [
        1,
        0,
        2,
    ]


@pytest.mark.parametrize(
    "name",
    [
        "env_replace_job",
        "env_feature_job",
        "traffic_preprocess_job",
        "traffic_csv_export",
    ],
)
def test_job_is_idempotent(spark, odd_dir, warehouse, name):
    _, rerun_df = (
        getattr(jobs, name)(spark, odd_dir, warehouse.root.path) for _ in range(2)
    )
    assert_same_rows(rerun_df, run_sql(render_sql(name), odd_dir))


def test_load_documents_creates_feature_table_and_csv_copy(
    spark, odd, odd_dir, warehouse, tmp_path
):
    (documents_df,) = odd("env_documents")
    environment.load_documents(warehouse, documents_df)
    csv_df, _ = read_hours_with_fallback(
        spark, str(tmp_path), warehouse.output(environment.PREPROCESSED_LAYER).path()
    )
    features_df = environment.load_documents(warehouse, documents_df.limit(0)).read()
    assert_same_rows(
        features_df.drop("appended"), run_sql(render_sql("env_document_clean"), odd_dir)
    )
    assert_same_rows(csv_df, features_df.select(csv_df.columns))


def test_csv_layers_support_filter_and_limit_and_sort_newest_first(
    spark, odd_dir, warehouse
):
    jobs.traffic_preprocess_job(
        spark, odd_dir, warehouse.root.path, condition="site_id = 1", limit=40
    )
    assert [
        row["site_id"]
        for row in read_csv_rows(warehouse.output(traffic_files.PARSED_LAYER))
    ] == ["1"] * 40
    jobs.traffic_direct_refresh(spark, odd_dir, warehouse.root.path)
    for layer in (traffic_files.CLEANED_LAYER, traffic_files.LATEST_LAYER):
        timestamps = [row["obs_ts"] for row in read_csv_rows(warehouse.output(layer))]
        assert len(timestamps) > 5 and timestamps == sorted(timestamps, reverse=True)


def test_all_dropped_rows_are_quarantined(spark, odd_dir, warehouse):
    losses_df = (
        jobs.traffic_cleaning_losses(spark, odd_dir, warehouse.root.path)
        .filter("outcome != 'kept'")
        .drop("share")
    )
    quarantine_df = spark.read.parquet(
        warehouse.output(traffic_files.QUARANTINE).path()
    )
    assert_same_rows(
        quarantine_df.groupBy("site_id", "outcome")
        .sum("n_rows")
        .toDF(*losses_df.columns),
        losses_df,
    )
    assert (
        quarantine_df.filter("outcome = 'too_fast' AND NOT avg_speed > 130").count()
        == 0
    )


def test_dashboard_falls_back_to_proxy_without_traffic_data(spark, odd_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{odd_dir}/env_hours.parquet"), tmp_path / "env_hours.parquet"
    )
    situation_df = jobs.dashboard_refresh_job(
        spark, str(tmp_path), str(tmp_path / "warehouse")
    )
    assert set(
        collect_tuples(
            situation_df.select("traffic_source", "traffic_last_ts", "dates_differ")
        )
    ) == {("proxy", None, None)}


def test_date_range_filter_does_not_change_scores(spark, odd_dir, warehouse):
    day = date(2025, 4, 1)
    jobs.dashboard_refresh_job(spark, odd_dir, warehouse.root.path, day, day)
    expected = run_sql(
        f"{render_sql('pressure_score')} WHERE obs_ts::DATE = '{day}'", odd_dir
    )
    history_df = spark.read.parquet(warehouse.output(dashboard.HISTORY_TABLE).path())
    assert_same_rows(history_df.select(expected.column_names), expected)
    assert (
        jobs.env_period_export(
            spark, odd_dir, warehouse.root.path, date(2020, 1, 1), date(2020, 1, 2)
        ).count()
        == 0
    )
