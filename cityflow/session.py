"""SparkSession configuration and creation, plus helpers that work with any session."""

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cityflow.storage.folders import get_shared_folder

# Settings that only take effect when a session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One pipeline run generates more classes than the default cache size of 100, so reruns would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that spark-submit or the caller can override.
DEFAULT_CONFIG = {
    # Split large join partitions that exceed twice the median size, even if that adds a downstream shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These tables compress so well that the default minimum sizes leave most cores idle on an hour's data.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep the last value of a duplicate JSON key instead of rejecting the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this type has the statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Unix socket paths are limited to 104 bytes, and Spark uses 43 of them for the file name.
_MAX_SOCKET_DIR_LENGTH = 60

Item = TypeVar("Item")
Result = TypeVar("Result")

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def _worker_socket_config(master: str | None) -> dict[str, str]:
    """Return Unix socket settings for Python workers in local mode, which halve the overhead of a training pass."""
    if (master or "").split("[")[0] != "local" or os.name != "posix":
        return {}
    socket_dir = tempfile.gettempdir()
    config = {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }
    return config if len(os.fsencode(socket_dir)) <= _MAX_SOCKET_DIR_LENGTH else {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    config = {**STARTUP_CONFIG, **_worker_socket_config(master), **(settings or {})}
    builder = SparkSession.builder.appName("cityflow").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    This is a no-op when running from an archive, which `--py-files` has already distributed.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = get_shared_folder(spark)
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        folder.create(archive_name, buffer.getvalue())
        sc.addPyFile(folder.uri(archive_name))
        _shipped_app_ids.add(sc.applicationId)


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark jobs concurrently to improve cluster utilisation.

    `max_workers` limits the number of concurrent jobs.
    """
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
