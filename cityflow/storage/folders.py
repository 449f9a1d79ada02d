"""Hadoop file system helpers and temporary storage in the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders created by this run. It may delete only these.
_own_folders: set[str] = set()


class Folder:
    """Wrapper around a Hadoop file system path, for listings and small files. Use Spark to write datasets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._locate(name)).toString()

    def has(self, name: str = "") -> bool:
        """Return whether the entry exists, or whether the folder itself exists if `name` is omitted."""
        return self._files.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._locate()) if self.has() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise `FileExistsError` rather than overwrite an existing one."""
        temp_path = self._locate(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def new_child(self, name: str) -> Iterator[Folder]:
        """Yield an unused subfolder path for the caller to create, and mark it as owned by this run on success."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        yield self / name
        _own_folders.add(f"{self.path}/{name}")

    def remove_if_own(self, name: str) -> None:
        """Delete a subfolder only if this run created it through `new_child`."""
        if (path := f"{self.path}/{name}") in _own_folders:
            self._files.delete(self._locate(name), True)
            _own_folders.remove(path)

    @contextmanager
    def temporary_child(self) -> Iterator[Folder]:
        """Create and yield a randomly named subfolder, deleting only that subfolder on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        try:
            yield self / name
        finally:
            self._files.delete(self._locate(name), True)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return this library's subfolder of the shared checkpoint folder, which must be set except in local mode.

    All executors must be able to access it. Also sets the SparkContext's checkpoint directory if it is unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="cityflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return Folder(spark, f"{root.rstrip('/')}/cityflow")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder to avoid recomputation when a plan reuses it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet in the shared folder and yield a DataFrame over the files, deleting them on exit.

    The data is computed once, survives executor loss, and has size statistics for join planning. Pass `spark`
    to read it back with a different session than the DataFrame's own, for example in a micro-batch.
    """
    spark = spark or rows.sparkSession
    with get_shared_folder(spark).temporary_child() as staging_folder:
        rows.write.parquet(f"{staging_folder.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_folder.path}/rows")
