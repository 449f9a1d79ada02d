from datetime import date

import pytest

from cityflow import cli
from cityflow.plans.catalog import render_sql
from tests.support import assert_same_rows, run_sql, write_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_exposes_query_parameters_as_cli_options():
    args = cli.build_parser().parse_args(
        ["env_period_export", "landed", "--last-date", "2025-05-01"]
    )
    assert (args.first_date, args.last_date, args.warehouse_dir) == (
        date(2025, 3, 24),
        date(2025, 5, 1),
        None,
    )
    assert (
        cli.build_parser()
        .parse_args(["traffic_status_filtered_score", "landed", "--statuses"])
        .statuses
        == []
    )
    assert "pressure_score" in cli.build_parser().format_help()


def test_writes_result_to_output_path(spark, odd_dir, tmp_path):
    cli.main(["no2_health_bands", odd_dir, "--output", str(tmp_path / "bands")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bands")),
        run_sql(render_sql("no2_health_bands"), odd_dir),
    )


def test_exits_with_message_when_data_validation_fails(tmp_path):
    write_table(tmp_path, "env_hours", [])
    with pytest.raises(SystemExit, match="environment hours: no rows"):
        cli.main(["env_contract_checks", str(tmp_path)])
