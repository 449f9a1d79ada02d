"""Exact deduplication using collision-free block ids: two texts get the same id if and only if they are equal."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.components import relabel_nodes
from cityflow.llm.documents import (
    bind_once,
    explode_copies,
    document_key,
    select_keyed_text,
    select_canonical_documents,
    text_or_empty,
    with_canonical_keys,
)
from cityflow.llm.scratch import Stage, scratch_tables
from cityflow.session import ship_package
from cityflow.storage.folders import checkpointed

BLOCK_BYTES = 2048

# ASCII whitespace ignored when comparing texts: space, and tab through carriage return.
IGNORED_WHITESPACE = " \t\n\x0b\x0c\r"

# Bit offset of the partition id within a generated value id.
_TASK_SHIFT = 40


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), IGNORED_WHITESPACE, text
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks (`value`) with their document and position (`spot`). Empty text gives one empty block."""

    def split_bytes(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, F.lit(block_bytes))
        )

    split_docs = select_keyed_text(docs).select(
        "doc_key",
        bind_once(remove_whitespace(F.col("text")).cast("binary"), split_bytes).alias(
            "blocks"
        ),
    )
    blocks = split_docs.withColumn("parts", F.size("blocks")).select(
        "doc_key", "parts", F.posexplode_outer("blocks")
    )
    return blocks.select(
        F.struct("doc_key", "parts", "pos").alias("spot"), F.col("col").alias("value")
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Concatenate each pair of adjacent ids into one value. An unpaired last id becomes its own value."""
    pairs = value_ids.groupBy(
        "doc_key",
        F.shiftright(F.col("parts") + 1, 1).alias("parts"),
        F.shiftright("pos", 1).alias("half"),
    ).agg(
        *(
            F.max(F.when(F.col("pos") % 2 == side, F.col("name"))).alias(f"name{side}")
            for side in (0, 1)
        )
    )
    return pairs.select(
        F.struct("doc_key", "parts", F.col("half").alias("pos")).alias("spot"),
        F.concat_ws(",", "name0", "name1").cast("binary").alias("value"),
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a sequential id to each run of equal values in a sorted partition.

    Values with the partition's first or last hash (`lead`) may continue in an adjacent partition. They are emitted
    again at the end, in rows with `border` set and a null `spot`.
    """
    last_id = TaskContext.get().partitionId() << _TASK_SHIFT
    last_value = None
    boundaries: list[tuple[int, int, bytes]] = []
    for batch in batches:
        values, hashes = batch["value"], batch["lead"].to_numpy()
        changes = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.r_[values[0].as_py() != last_value, changes]
        ids = last_id + np.cumsum(is_run_start)
        last_id, last_value = ids[-1], values[-1].as_py()
        hash_bounds = (boundaries[0][0] if boundaries else hashes[0], hashes[-1])
        boundaries = [boundary for boundary in boundaries if boundary[0] in hash_bounds]
        boundaries += [
            (hashes[i], ids[i], values[i].as_py())
            for i in np.flatnonzero(is_run_start & np.isin(hashes, hash_bounds))
        ]
        output = pa.record_batch(
            {
                "spot": batch["spot"],
                "name": ids,
                "border": pa.nulls(len(ids), values.type),
            }
        )
        yield output
    if boundaries:
        yield pa.RecordBatch.from_pylist(
            [{"name": run_id, "border": value} for _, run_id, value in boundaries],
            output.schema,
        )


def _assign_value_ids(values: DataFrame, stage: Stage) -> DataFrame:
    """Replace each `value` with an integer id (`name`) that two rows share if and only if their values are equal.

    Sorting by hash first keeps range partitions balanced and their bounds small; equality is checked on the values.
    Partitioning by `spot` as well avoids skew by spreading a very frequent value over as many tasks as needed. Each
    task assigns it an id, and those ids are then remapped to the smallest one.
    """
    sorted_values = (
        values.withColumn("lead", F.xxhash64("value"))
        .repartitionByRange("lead", F.xxhash64("spot"))
        .sortWithinPartitions("lead", "value")
    )
    schema = f"spot {values.schema['spot'].dataType.simpleString()}, name long, border binary"
    runs = stage(sorted_values.mapInArrow(_assign_run_ids, schema))
    id_mapping = runs.filter("border IS NOT NULL").select(
        F.col("name").alias("node"),
        F.min("name").over(Window.partitionBy("border")).alias("component"),
    )
    # Small enough to broadcast: only values that span a partition boundary need remapping.
    id_mapping = F.broadcast(id_mapping.filter("node != component"))
    return relabel_nodes(
        runs.filter("border IS NULL").select("spot.*", "name"), "name", id_mapping
    )


def compute_text_identities(
    docs: DataFrame, stage: Stage, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_key` and `identity`: the round in which the document's blocks reduced to a single id, and that id."""
    ship_package(docs.sparkSession)
    values = _split_into_blocks(docs, block_bytes)
    results = []
    while True:
        value_ids = _assign_value_ids(values, stage)
        identity = F.struct(F.lit(len(results)).alias("round"), "name")
        results.append(
            value_ids.filter("parts = 1").select("doc_key", identity.alias("identity"))
        )
        remaining = value_ids.filter("parts > 1")
        if remaining.isEmpty():
            return reduce(DataFrame.union, results).distinct()
        values = _pair_adjacent_ids(remaining)


def _build_duplicate_groups(
    docs: DataFrame, block_bytes: int, extra_cols: dict[str, Column]
) -> DataFrame:
    extras = F.struct(
        F.length(text_or_empty()).alias("characters"),
        *(v.alias(name) for name, v in extra_cols.items()),
    )
    keyed = docs.select(document_key().alias("doc_key"), extras.alias("extras"))
    key_counts = keyed.groupBy("doc_key").agg(
        F.min("extras").alias("extras"), F.count("*").alias("copies")
    )
    with scratch_tables(docs.sparkSession) as stage:
        members = stage(
            key_counts.join(
                compute_text_identities(docs, stage, block_bytes), "doc_key"
            )
        )
        return checkpointed(
            with_canonical_keys(members, "identity", [-F.col("extras.characters")])
        )


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, **extra_cols: Column
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size` and `kept` for every document.

    Texts are duplicates if they are identical after removing ASCII whitespace. They are split into blocks, which are
    sorted and assigned integer ids. Adjacent ids are paired and assigned new ids until each document has one, so
    hash collisions cannot merge two texts and no shuffled row holds more than one block. `extra_cols` defines
    additional output columns, computed from the input row.

    Each group keeps the longest original text, with ties broken by smallest id. Null, empty and blank texts form one
    group. Duplicate rows all count towards `group_size`, and at most one of them is `kept`.
    """
    return explode_copies(
        _build_duplicate_groups(docs, block_bytes, extra_cols)
    ).select(
        "doc_key.doc_id",
        F.col("keep_key.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("doc_key") == F.col("keep_key")) & (F.col("copy") == 0)).alias("kept"),
        *(F.col("extras")[name].alias(name) for name in extra_cols),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as `kept`."""
    return select_canonical_documents(
        docs, _build_duplicate_groups(docs, block_bytes, {})
    )
