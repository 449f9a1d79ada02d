"""Versioned outputs that are replaced atomically on each run.

Overwriting in place deletes the old files before the new ones exist, so a failure in between loses both. Instead,
each run writes a new numbered folder and commits it at the end. Readers use the latest committed version.
A run only deletes expired versions that it wrote itself. `superseded` lists the rest for separate cleanup.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cityflow.storage.folders import Folder

COMMIT_FILE = "_commit.json"
BYTE_ORDER_MARK = "\ufeff"

# Number of versions to retain for readers that started before the latest write.
RETAINED_VERSIONS = 3

# RFC 4180 quoting, with microsecond timestamps and no whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class VersionedOutput:
    """A folder of numbered versions, where the latest committed one is current. Supports one writer at a time."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def _versions(self) -> list[str]:
        return [name for name in self.folder.names() if re.fullmatch(r"v\d{8}", name)]

    def _complete(self) -> Iterator[str]:
        return (
            name
            for name in reversed(self._versions())
            if self.folder.has(f"{name}/{COMMIT_FILE}")
        )

    def version(self) -> str | None:
        """Return the name of the latest committed version, or None if there is none."""
        return next(self._complete(), None)

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self.version() is not None

    def path(self) -> str:
        """Return the path of the current version."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return f"{self.folder.path}/{version}"

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the current one, committed or not."""
        current_version = self.version() or ""
        return [
            f"{self.folder.path}/{name}"
            for name in self._versions()
            if name < current_version
        ]

    def record(self, version: str | None = None) -> dict[str, Any]:
        """Return the commit metadata of `version` (default: current), or an empty dict if nothing is committed."""
        version = version or self.version()
        return (
            json.loads(self.folder.read(f"{version}/{COMMIT_FILE}")) if version else {}
        )

    def publish(self, write_fn: Callable[[Folder], Mapping[str, Any] | None]) -> None:
        """Write the next version with `write_fn` and commit it, storing the return value as commit metadata.

        Older versions are not deleted while a retained commit references them under `partitions`.
        """
        existing_versions = self._versions()
        base_version = self.version()
        with self.folder.new_child(
            f"v{int(existing_versions[-1][1:]) + 1 if existing_versions else 1:08d}"
        ) as target:
            metadata = write_fn(target) or {}
            if self.version() != base_version:
                raise RuntimeError(
                    f"another writer changed {self.folder.path} meanwhile"
                )
            target.create(COMMIT_FILE, json.dumps(metadata).encode())
        retained = list(islice(self._complete(), RETAINED_VERSIONS))
        referenced = (
            names
            for version in retained
            for names in self.record(version).get("partitions", {}).values()
        )
        for name in set(existing_versions).difference(retained, *referenced):
            self.folder.remove_if_own(name)

    def write_parquet(self, df: DataFrame) -> DataFrame:
        """Write a new version as Parquet and return a DataFrame that reads it back."""
        self.publish(lambda target: df.write.parquet(target.path))
        return self.read_parquet(df.schema)

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read the current version as Parquet."""
        return self.spark.read.schema(schema).parquet(self.path())

    def write_json(self, df: DataFrame) -> DataFrame:
        """Write a new version as JSON Lines with explicit nulls and return a DataFrame that reads it back."""
        writer = df.write.options(
            ignoreNullFields=False, timeZone="UTC", timestampFormat=_TIMESTAMP_FORMAT
        )
        self.publish(lambda target: writer.json(target.path))
        return self.spark.read.schema(df.schema).json(self.path())

    def write_csv(
        self, df: DataFrame, headers: Mapping[str, str] | None = None, bom: bool = False
    ) -> DataFrame:
        """Write a new version as UTF-8 CSV and return a DataFrame that reads it back.

        `headers` renames columns in the files. With `bom`, each file starts with a byte-order mark so that
        spreadsheet applications detect UTF-8.
        """
        first_header, *other_headers = (
            (headers or {}).get(name, name) for name in df.columns
        )
        renamed_df = df.toDF(
            BYTE_ORDER_MARK + first_header if bom else first_header, *other_headers
        )
        writer = renamed_df.write.options(
            **_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT
        )
        self.publish(lambda target: writer.csv(target.path))
        return self.read_csv(df.schema)

    def read_csv(self, schema: StructType | str) -> DataFrame:
        """Read the current CSV files by column position. Empty fields are null, or empty strings if quoted."""
        # Spark reads an unquoted empty field as `nullValue`; a unique sentinel keeps "" distinct from null.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(schema).csv(self.path())

    def write_document(self, name: str, document: Any) -> None:
        """Write a new version containing a single small JSON file."""
        self.publish(lambda target: target.create(name, json.dumps(document).encode()))

    def read_document(self, name: str) -> Any:
        """Read and parse a JSON file from the current version."""
        return json.loads(Folder(self.spark, self.path()).read(name))
