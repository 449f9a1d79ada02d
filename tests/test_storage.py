from datetime import timedelta
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from cityflow.storage.folders import get_shared_folder, staged
from cityflow.storage.warehouse import Warehouse
from tests.support import at, make_df, collect_tuples

HOURS_SCHEMA = "site_id bigint, obs_ts timestamp, x double"


def test_csv_round_trip_is_lossless(spark, warehouse):
    fragments = ("", "a", " ", ",", '"', "\\", "\n", "\r", "é", "\t", "#", "\ufeff")
    texts = [
        None,
        "null",
        "x" * 100_000,
        *sorted({"".join(parts) for parts in product(fragments, repeat=3)}),
    ]
    microsecond = timedelta(microseconds=1)
    rows = [
        (text, i, at(0) + i * microsecond, None if i % 5 else i / 7, text)
        for i, text in enumerate(texts)
    ]
    df = make_df(
        spark, "first string, id int, ts timestamp, x double, last string", rows
    )
    assert (
        collect_tuples(warehouse.output("export").write_csv(df, bom=True), "id") == rows
    )


def test_every_exported_file_starts_with_bom_and_header(spark, warehouse):
    output = warehouse.output("export")
    output.write_csv(
        spark.range(0, 4, 1, 2).selectExpr("id", "id AS x"),
        {"x": "Fiabilité (%)"},
        bom=True,
    )
    first_lines = [
        file.read_bytes().split(b"\n")[0] for file in Path(output.path()).glob("*.csv")
    ]
    assert first_lines == ["id,Fiabilité (%)".encode("utf-8-sig")] * 2


def test_rerun_replaces_output_only_on_success(spark, warehouse):
    output = warehouse.output("export")
    output.write_csv(spark.range(3))
    with pytest.raises(PySparkException):
        output.write_csv(spark.range(0, 9, 1, 3).selectExpr("id DIV (8 - id) AS id"))
    assert output.read_csv("id bigint").count() == 3
    assert output.write_csv(spark.range(0)).count() == 0
    assert len(output.superseded()) == 2 and output.path() not in output.superseded()


def test_run_removes_only_its_own_outdated_versions(warehouse):
    folder = Path(warehouse.path("report"))
    (folder / "v00000001").mkdir(parents=True)
    for i in range(10):
        warehouse.output("report").write_document("report.json", i)
    assert sorted(int(version.name[1:]) for version in folder.iterdir()) == [
        1,
        9,
        10,
        11,
    ]
    assert warehouse.output("report").read_document("report.json") == 9


def test_publish_detects_concurrent_writer(warehouse):
    output = warehouse.output("report")

    def write_with_conflict(target):
        target.create("report.json", b"1")
        warehouse.output("report").write_document("report.json", 2)

    with pytest.raises(RuntimeError, match="another writer"):
        output.publish(write_with_conflict)
    assert output.read_document("report.json") == 2


def test_replace_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("hours")
    table.replace(
        make_df(
            spark,
            HOURS_SCHEMA,
            [(1, at(0), 1.0), (1, at(30), 2.0), (2, at(30), 3.0), (1, None, 4.0)],
        )
    )
    previous_version = table.version()
    previous_files = set(table.read().inputFiles())
    updates_df = make_df(
        spark, HOURS_SCHEMA, [(1, at(30), None), (2, at(30), 3.0), (1, at(50), 5.0)]
    )
    table.replace(updates_df, table.partitions_of(updates_df))
    assert [x for *_, x in collect_tuples(table.read(), "obs_ts", "site_id")] == [
        4,
        1,
        None,
        3,
        5,
    ]
    assert table.partitions_of(table.read(since=previous_version)) == {
        "2025-04-01",
        "2025-04-02",
    }
    assert len(previous_files & set(table.read().inputFiles())) == 2
    assert table.superseded() == [f"{table.path}/{previous_version}/part=2025-04-01"]


def test_table_preserves_partitioning_and_allows_emptying_a_partition(spark, warehouse):
    warehouse.table("hours").replace(
        make_df(spark, HOURS_SCHEMA, [(1, at(0), 1.0), (1, at(30), 2.0)]), run=1
    )
    table = Warehouse(spark, warehouse.root.path, partition_days=30).table("hours")
    table.replace(
        make_df(spark, HOURS_SCHEMA, []),
        table.partitions_of(make_df(spark, HOURS_SCHEMA, [(9, at(1), None)])),
    )
    assert (collect_tuples(table.read()), table.notes()) == (
        [(1, at(30), 2)],
        {"run": 1},
    )


def test_insert_new_is_idempotent(spark, warehouse):
    table = warehouse.table("hours")
    key_cols = ["site_id", "obs_ts"]
    assert (
        table.insert_new(
            make_df(spark, HOURS_SCHEMA, [(1, at(0), 1.0)]), key_cols
        ).count()
        == 1
    )
    batch_df = make_df(spark, HOURS_SCHEMA, [(1, at(0), 9.0), (1, None, 2.0)])
    assert [
        table.insert_new(df, key_cols).count()
        for df in (batch_df, batch_df, batch_df.limit(0))
    ] == [1, 0, 0]
    assert collect_tuples(table.read(), "obs_ts") == [(1, None, 2), (1, at(0), 1)]


def test_append_from_many_tasks_writes_one_file_per_small_partition(spark, warehouse):
    df = spark.range(0, 960, 1, 16).selectExpr(
        "id AS site_id", "timestamp_seconds(id % 3 * 86400) AS obs_ts"
    )
    written_df = warehouse.table("hours").append(df)
    assert (written_df.count(), len(written_df.inputFiles())) == (960, 3)


def test_compaction_preserves_rows_and_supersedes_old_folders(spark, warehouse):
    table = warehouse.table("hours")
    rows = [(1, at(0), 1.0), (2, at(0), 2.0), (3, at(30), 3.0)]
    for row in rows:
        table.append(make_df(spark, HOURS_SCHEMA, [row]))
    warehouse.table("hours").compact()
    assert collect_tuples(table.read(), "site_id") == rows
    assert len(table.read().inputFiles()) == len(table.superseded()) == 2


def test_staged_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with staged(spark.range(5)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 5
        assert file.is_relative_to(urlparse(get_shared_folder(spark).path).path)
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
