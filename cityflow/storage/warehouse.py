"""Storage root for a deployment's tables, exports, reports, models and streaming checkpoints."""

import uuid

from pyspark.sql import SparkSession

from cityflow.storage.folders import Folder, get_shared_folder
from cityflow.storage.outputs import VersionedOutput
from cityflow.storage.tables import Table, period_partition_expr

PARTITION_DAYS = 7


class Warehouse:
    """Named tables and outputs under `root`, which defaults to a new folder in the shared checkpoint folder.

    `partition_days` is the time span of a partition in new tables, and thus the smallest unit a merge rewrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        partition_days: int = PARTITION_DAYS,
    ):
        self.spark = spark
        self.root = (
            Folder(spark, root)
            if root
            else get_shared_folder(spark) / f"warehouse-{uuid.uuid4().hex}"
        )
        self.partition_days = partition_days

    def table(self, name: str, timestamp_col: str = "obs_ts") -> Table:
        """Return a Parquet table partitioned into time periods on `timestamp_col`."""
        return Table(
            self.root / name, period_partition_expr(timestamp_col, self.partition_days)
        )

    def output(self, name: str) -> VersionedOutput:
        """Return a versioned output for an export, report or model that each run replaces."""
        return VersionedOutput(self.root / name)

    def path(self, name: str) -> str:
        """Return a path for data that Spark manages directly, such as a streaming checkpoint."""
        return f"{self.root.path}/{name}"
