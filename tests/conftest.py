import os
from pathlib import Path

import pytest

from cityflow.session import build_session
from cityflow.storage.folders import Folder
from cityflow.storage.outputs import COMMIT_FILE
from cityflow.storage.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), partition_days=1)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next write to a named table or output fail after writing its files but before committing."""
    original_create = Folder.create
    outputs_to_fail = set()

    def create_or_fail(folder, name, content):
        output = folder.path.split("/")[-2]
        if name == COMMIT_FILE and output in outputs_to_fail:
            outputs_to_fail.remove(output)
            raise InterruptedError(f"stopped while writing {output}")
        original_create(folder, name, content)

    monkeypatch.setattr(Folder, "create", create_or_fail)
    return outputs_to_fail.add
