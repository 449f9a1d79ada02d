"""Partitioned tables that jobs append to and merge into."""

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityflow.functions import named_exprs
from cityflow.functions.calendar import DAY_SECONDS
from cityflow.operators.frames import create_literal_df
from cityflow.operators.merging import new_rows
from cityflow.storage.folders import Folder, staged
from cityflow.storage.outputs import VersionedOutput

UNPARTITIONED = "'all'"
_PARTITION_COLUMN = "part"

# Writes skip the shuffle if no task exceeds MAX_OPEN_FILES and the files average at least FILE_ROWS rows.
MAX_OPEN_FILES = 16
FILE_ROWS = 20_000
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def period_partition_expr(timestamp_col: str, days: int) -> str:
    """Return a SQL expression that maps a timestamp to the start date of its `days`-day period."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {days * DAY_SECONDS}) * {days}))"


def _list_partitions(folder: Folder) -> list[str]:
    return [
        entry.removeprefix(f"{_PARTITION_COLUMN}=")
        for entry in folder.names()
        if entry.startswith(f"{_PARTITION_COLUMN}=")
    ]


def _get_max_open_files(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(_MAX_OPEN_FILES_KEY, str(MAX_OPEN_FILES)))


class Table:
    """A table of files written with `partitionBy`, plus a manifest of the active partition folders.

    Each write stores only the affected partitions, as a new version of a `VersionedOutput` whose commit metadata
    holds the manifest. Writes are therefore atomic and can read from the table itself. `notes` are custom metadata
    saved in the same commit, which jobs use to track progress. `partition_by` is a SQL expression that evaluates
    to a date or an integer; it is fixed when the table is created.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: str = UNPARTITIONED,
        file_format: str = "parquet",
    ):
        self.spark = folder.spark
        self.path = folder.path
        self._output = VersionedOutput(folder)
        self._blank = {
            "partition_by": partition_by,
            "format": file_format,
            "partitions": {},
            "notes": {},
        }

    def _state(self) -> dict[str, Any]:
        return self._output.record() or self._blank

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._output.exists()

    def version(self) -> str | None:
        """Return the current version name. Names sort in commit order."""
        return self._output.version()

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata committed so far, with the latest value for each key."""
        return self._state()["notes"]

    def partition(self) -> Column:
        """Return a column expression for each row's partition name."""
        return F.expr(
            f"coalesce(string({self._state()['partition_by']}), 'none') AS {_PARTITION_COLUMN}"
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition names for `rows`."""
        return {name for (name,) in rows.select(self.partition()).distinct().collect()}

    def is_arranged(self, rows: DataFrame) -> bool:
        """Return whether writing `rows` without a shuffle would avoid both too many files and small files.

        The check scans the partitioning column, so it is intended for file-backed DataFrames.
        """
        layout_df = rows.select(
            *named_exprs(
                task="spark_partition_id()", period=self._state()["partition_by"]
            )
        )
        file_stats_df = layout_df.groupBy("task", "period").count()
        task_stats_df = file_stats_df.groupBy("task").agg(
            *named_exprs(files="count(*)", n_rows="sum(count)")
        )
        max_task_files, n_files, n_rows = task_stats_df.agg(
            F.max("files"), F.sum("files"), F.sum("n_rows")
        ).first()
        return (
            bool(n_rows)
            and max_task_files <= _get_max_open_files(rows)
            and n_files <= max(max_task_files, n_rows / FILE_ROWS)
        )

    def read(
        self, partitions: Collection[str] | None = None, since: str | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `partitions` or to rows written after version `since`."""
        state = self._output.record()
        if not state:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(state["schema"])
        paths = [
            f"{self.path}/{version}/{_PARTITION_COLUMN}={name}"
            for name, versions in state["partitions"].items()
            if partitions is None or name in partitions
            for version in versions
            if version > (since or "")
        ]
        if not paths:
            return create_literal_df(self.spark, schema)
        return self.spark.read.schema(schema).format(state["format"]).load(paths)

    def superseded(self) -> list[str]:
        """Return unreferenced partition folders of older versions. They can be deleted once no job reads them."""
        active_partitions = self._state()["partitions"]
        return [
            f"{version_path}/{_PARTITION_COLUMN}={name}"
            for version_path in self._output.superseded()
            for name in _list_partitions(Folder(self.spark, version_path))
            if version_path.rpartition("/")[2] not in active_partitions.get(name, ())
        ]

    def _write(
        self,
        rows: DataFrame,
        replaced: Collection[str] | None,
        notes: dict[str, Any],
        arranged: bool = False,
    ) -> None:
        state = self._state()
        retained = (
            {}
            if replaced is None
            else {k: v for k, v in state["partitions"].items() if k not in replaced}
        )
        if replaced is not None and "schema" in state:
            rows = rows.to(StructType.fromJson(state["schema"]))
        if arranged:
            # One open file per partition lets a task skip the sort. The setting is never restored, because
            # that would break a write that another thread has already planned without the sort.
            rows.sparkSession.conf.set(_MAX_OPEN_FILES_KEY, _get_max_open_files(rows))
        output_df = rows.select("*", self.partition())
        writer = (
            output_df if arranged else output_df.hint("rebalance", _PARTITION_COLUMN)
        ).write.partitionBy(_PARTITION_COLUMN)

        def write_version(target: Folder) -> dict[str, Any]:
            writer.format(state["format"]).save(target.path)
            version = target.path.rpartition("/")[2]
            return state | {
                "schema": rows.schema.toNullable().jsonValue(),
                "partitions": retained
                | {
                    name: [*retained.get(name, []), version]
                    for name in _list_partitions(target)
                },
                "notes": state["notes"] | notes,
            }

        self._output.publish(write_version)

    def create_if_missing(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows, arranged=self.is_arranged(rows))

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        arranged: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the whole table, or only `partitions`, with `rows`. See `append` for `arranged`."""
        self._write(rows, partitions, notes, arranged)

    def append(
        self, rows: DataFrame, *, arranged: bool = False, **notes: Any
    ) -> DataFrame:
        """Append `rows`, creating the table if needed, and return a DataFrame that reads them back.

        Rows are shuffled by partition, unless `arranged` indicates that each task already holds only a few partitions.
        """
        previous_version = self.version()
        self._write(rows, (), notes, arranged)
        return self.read(since=previous_version)

    def insert_new(
        self,
        rows: DataFrame,
        key: Sequence[str],
        transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        arranged: bool = False,
        **notes: Any,
    ) -> DataFrame:
        """Apply `transform_fn` to the rows whose key is not yet in the table, then append and return them.

        Keys must be unique in `rows` and determine the partition, because only the matching partitions are scanned.
        `arranged` (see `append`) only applies to a new table, because the key lookup shuffles the rows.
        """
        if not self.exists():
            return self.append(transform_fn(rows), arranged=arranged, **notes)
        with staged(rows, self.spark) as staged_df:
            return self.append(
                transform_fn(
                    new_rows(staged_df, self.read(self.partitions_of(staged_df)), key)
                ),
                **notes,
            )

    def compact(
        self,
        max_folders: int = 1,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Rewrite partitions that span more than `max_folders` folders, applying `merge_fn` to their rows."""
        if fragmented := [
            name
            for name, versions in self._state()["partitions"].items()
            if len(versions) > max_folders
        ]:
            self.replace(merge_fn(self.read(fragmented)), fragmented)
