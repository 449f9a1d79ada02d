"""Streaming sinks that write to a warehouse."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cityflow.operators.frames import create_literal_df
from cityflow.storage.tables import Table

# A partition's appended changes are compacted once it has more folders than this.
MAX_FOLDERS = 32

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a `read` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


def _create_stream_writer(
    stream_df: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every `interval` (e.g. "1 minute"), or stops once caught up if none is given."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{path}.checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_to_files(stream_df: DataFrame, path: str, interval: str | None) -> LiveTable:
    """Append a stream to Parquet files with exactly-once semantics."""
    query = _create_stream_writer(stream_df, path, interval).start(path, "parquet")
    return LiveTable(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def is_new(batch_id: int, table: Table) -> bool:
    """Return whether the batch is not yet committed to the table. Non-idempotent writes record its id as `batch`."""
    return batch_id > table.notes().get("batch", -math.inf)


def compact_changes(table: Table, merge_fn: Transformation) -> None:
    """Compact partitions with more than `MAX_FOLDERS` folders, merging their changes with `merge_fn`."""
    table.compact(MAX_FOLDERS, merge_fn)


def apply_batches(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
    merge_fn: Transformation | None = None,
) -> LiveTable:
    """Write each micro-batch to the table with `process_batch`. The last batch may be replayed after a restart.

    With `merge_fn`, the table is a changelog from which that function derives the current rows. It is applied on
    read and during periodic compaction, so each batch writes only the rows it changes.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if merge_fn:
            compact_changes(table, merge_fn)

    def read_table() -> DataFrame:
        if not table.exists() and not query.isActive:
            # No input files arrived, so no batch ran. Process an empty batch to create the table.
            process_batch(create_literal_df(table.spark, stream_df.schema), -1)
        return merge_fn(table.read()) if merge_fn else table.read()

    query = (
        _create_stream_writer(stream_df, table.path, interval)
        .foreachBatch(process_and_compact)
        .start()
    )
    return LiveTable(query, read_table)


def append_changes(
    stream_df: DataFrame,
    table: Table,
    transform_fn: Transformation,
    merge_fn: Transformation,
    interval: str | None,
) -> LiveTable:
    """Transform and append each batch exactly once, without reading the table. See `apply_batches` for `merge_fn`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new(batch_id, table):
            table.append(transform_fn(batch_df), batch=batch_id)

    return apply_batches(stream_df, table, process_batch, interval, merge_fn)
