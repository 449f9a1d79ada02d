"""Exact substring deduplication of a corpus, using a depth-limited radix sort of its suffixes.

Only the first `window` bytes of a suffix determine whether it repeats, so the sort stops at that depth, and the
remaining ties are exactly the duplicate windows. To distribute the sort, suffixes are bucketed by anchor (minimizer):
the minimum hash of the short substrings inside the window. Identical windows have the same anchor, as do most
adjacent ones, so a run of consecutive suffixes can be shuffled as a single slice of text. Hashes are used only for
bucketing. Windows are compared by their bytes.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.documents import bind_once, select_keyed_text, make_row_udf
from cityflow.llm.scratch import Stage, scratch_tables
from cityflow.llm.sliding import window_hashes, window_minima
from cityflow.storage.folders import checkpointed

WINDOW_BYTES = 200
ANCHOR_BYTES = 32

# A bucket with more slices than this is split using a longer anchor.
SKEW_THRESHOLD = 1000

# Maximum number of suffixes per slice, per hashed chunk of text, and (approximately) per sort.
_SUFFIXES_PER_SLICE = 512
_HASH_SUFFIXES = 1 << 18
_SUFFIXES_PER_SORT = 1 << 16

# A radix digit and its group id are packed into one 64-bit sort key.
_DIGIT_BYTES = 5

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def stretches(data: bytes, window: int, anchor_bytes: int) -> tuple[np.ndarray, ...]:
    """Group the suffixes of at least `window` bytes into slices of consecutive suffixes that share an anchor.

    Return each slice's byte offset (`skip`), number of `suffixes`, `anchor`, and the number of distinct positions
    (`anchors`) at which the anchor first occurs in its windows. Identical windows never share such a position.
    """
    chunks = [np.zeros((4, 0), np.int64)]
    for offset in range(0, len(data) - window + 1, _HASH_SUFFIXES):
        chunk_bytes = np.frombuffer(data, np.uint8)[
            offset : offset + _HASH_SUFFIXES + window - 1
        ]
        hashes = window_hashes(chunk_bytes, anchor_bytes)
        anchors = window_minima(hashes, window - anchor_bytes + 1)
        is_slice_start = np.ones(len(anchors), bool)
        is_slice_start[1:] = anchors[1:] != anchors[:-1]
        # In periodic text the anchor never changes, so a slice also ends at the second sample point it reaches.
        sampled_anchors = anchors[:: _SUFFIXES_PER_SLICE // 2]
        is_slice_start[:: _SUFFIXES_PER_SLICE // 2][1:] |= (
            sampled_anchors[1:] == sampled_anchors[:-1]
        )
        is_new_anchor_position = is_slice_start.copy()
        is_new_anchor_position[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
        starts = np.flatnonzero(is_slice_start)
        suffix_counts = np.diff(starts, append=len(anchors))
        chunks.append(
            np.array(
                [
                    offset + starts,
                    suffix_counts,
                    anchors[starts],
                    np.add.reduceat(is_new_anchor_position, starts, dtype=np.int64),
                ]
            )
        )
    return tuple(np.concatenate(chunks, axis=1))


def distinct_stretches(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate `stretches` by content, returning each first occurrence's `skip`, `suffixes`, `anchor` and count.

    Periodic text therefore yields one slice per position in its period, regardless of its length.
    """
    offsets, suffix_counts, anchors, _ = stretches(data, window, anchor_bytes)
    seen: dict[bytes, int] = {}
    bounds = enumerate(
        zip(offsets.tolist(), (offsets + suffix_counts + window - 1).tolist())
    )
    first_indices = np.fromiter(
        (seen.setdefault(data[start:end], index) for index, (start, end) in bounds), int
    )
    unique_indices, occurrence_counts = np.unique(first_indices, return_counts=True)
    return (
        offsets[unique_indices],
        suffix_counts[unique_indices],
        anchors[unique_indices],
        occurrence_counts,
    )


def find_tied_suffixes(
    data: bytes, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `starts` of suffixes whose first `depth` bytes match another in their group, in suffix sort order.

    Each pass of the MSD radix sort orders the groups by their next digit and drops suffixes that are no longer tied.
    """
    words = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,)).astype(
        np.uint64
    )
    group_ids = group_ids.astype(np.uint64)
    for offset in range(0, depth, _DIGIT_BYTES):
        digit_bits = 8 * min(_DIGIT_BYTES, depth - offset)
        keys = group_ids << digit_bits | words[starts + offset] >> 64 - digit_bits
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        starts = starts[order[is_tied]]
        group_ids = np.cumsum(is_group_start[:-1][is_tied], dtype=np.uint64)
    return starts


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup slices sorted by anchor into small batches without splitting a bucket across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        bucket_starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        batch_ids = (
            np.cumsum(batch["suffixes"].to_numpy())[bucket_starts] // _SUFFIXES_PER_SORT
        )
        boundaries = bucket_starts[np.unique(batch_ids, return_index=True)[1]]
        yield from (batch[start:end] for start, end in pairwise(boundaries))
        pending = [batch[boundaries[-1] :]]
    yield from pending


def _find_unique_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes in each bucket and yield the runs of suffixes whose window occurs only once."""
    for batch in _rebatch_by_bucket(batches):
        data = b"".join(batch["data"].to_pylist())
        suffix_counts = batch["suffixes"].to_numpy()
        anchors = batch["anchor"].to_numpy()
        row_indices = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
        suffix_starts = np.arange(len(row_indices)) + row_indices * (window - 1)
        is_unique = np.zeros(len(data), bool)
        is_unique[suffix_starts] = (batch["copies"].to_numpy() == 1)[row_indices]
        is_unique[
            find_tied_suffixes(
                data,
                suffix_starts,
                np.unique(anchors, return_inverse=True)[1][row_indices],
                window,
            )
        ] = False

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        slice_offsets = suffix_starts[np.cumsum(suffix_counts) - suffix_counts]
        slice_indices = np.searchsorted(slice_offsets, run_starts, "right") - 1
        doc_offsets = (
            batch["start"].to_numpy()[slice_indices]
            + run_starts
            - slice_offsets[slice_indices]
        )
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(slice_indices),
                "start": doc_offsets,
                "suffixes": run_ends - run_starts,
            }
        )


def _cut(rows: DataFrame, cutter: Callable, count: str, *kept: str) -> DataFrame:
    """Return one row per slice that `cutter` finds in `data`. `count` is the column name for its last output."""
    field_names = ("skip", "suffixes", "anchor", count)
    slice_udf = make_row_udf(
        rows.sparkSession,
        cutter,
        f"struct<{', '.join(f'{name}: array<long>' for name in field_names)}>",
    )
    arrays_df = rows.withColumn("cut", slice_udf("data")).select(*kept, "cut.*")
    return arrays_df.select(*kept, F.inline(F.arrays_zip(*field_names)))


def _slice_bytes(window: int) -> Column:
    return F.expr(f"substring(data, skip + 1, suffixes + {window - 1})")


def _deduplicate_slices(slices_df: DataFrame) -> DataFrame:
    """Merge identical slices and sum `copies`. Position matters only for a single copy, as otherwise all windows repeat."""
    aggregates = F.sum("copies").alias("copies"), F.min(
        F.struct("doc_key", "start")
    ).alias("place")
    return (
        slices_df.groupBy("anchor", "data", "suffixes")
        .agg(*aggregates)
        .select("*", "place.*")
        .drop("place")
    )


def _split_skewed_buckets(
    slices_df: DataFrame, window: int, crowded: int, stage: Stage
) -> DataFrame:
    """Split buckets whose `load` exceeds `crowded` by re-slicing them with longer anchors, preserving all suffixes.

    The final anchor spans the whole window, so its buckets collapse to one row however often a passage is duplicated.
    """
    columns = ("anchor", "data", "suffixes", "copies", "doc_key", "start")
    balanced_dfs = []
    for anchor_bytes in (window - window // 6, window):
        balanced_dfs.append(slices_df.filter(F.col("load") <= crowded).select(*columns))
        skewed_df = slices_df.filter(F.col("load") > crowded)
        if skewed_df.isEmpty():
            return reduce(DataFrame.union, balanced_dfs)
        slice_fn = partial(distinct_stretches, window=window, anchor_bytes=anchor_bytes)
        resliced_df = _cut(
            _deduplicate_slices(skewed_df),
            slice_fn,
            "repeats",
            "data",
            "copies",
            "doc_key",
            "start",
        )
        resliced_df = resliced_df.withColumns(
            {"data": _slice_bytes(window), "start": F.expr("start + skip")}
        )
        resliced_df = stage(
            _deduplicate_slices(
                resliced_df.withColumn("copies", F.expr("copies * repeats"))
            )
        )
        if anchor_bytes == window:
            return reduce(DataFrame.union, balanced_dfs, resliced_df.select(*columns))
        slices_df = stage(
            resliced_df.join(
                stage(resliced_df.groupBy("anchor").agg(F.count("*").alias("load"))),
                "anchor",
            )
        )


def covered_spans(runs: list[dict], window: int) -> list[tuple[int, int]]:
    """Return the merged spans covered by windows that start in a run with `sign` 1 and in no run with `sign` -1."""
    deltas = Counter()
    for run in runs:
        deltas[run["start"]] += run["sign"]
        deltas[run["start"] + run["suffixes"]] -= run["sign"]
    positions, spans = sorted(deltas), []
    for (start, end), coverage in zip(
        pairwise(positions), accumulate(deltas[position] for position in positions)
    ):
        if coverage:
            spans.append(
                (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start,
                    end + window - 1,
                )
            )
    return spans


def _find_repeated_spans(texts_df: DataFrame, window: int, crowded: int) -> DataFrame:
    """Return `doc_key` and `spans` for each text (column `data`) that may contain a duplicate window."""
    spark = texts_df.sparkSession
    with scratch_tables(spark) as stage:
        # A slice whose anchor occurs nowhere else cannot have duplicates, so its bytes need not be shuffled.
        slice_fn = partial(
            stretches, window=window, anchor_bytes=min(ANCHOR_BYTES, window // 2)
        )
        all_slices_df = stage(_cut(texts_df, slice_fn, "anchors", "doc_key"))
        bucket_sizes_df = all_slices_df.groupBy("anchor").agg(
            F.count("*").alias("load"), F.sum("anchors").alias("anchors")
        )
        candidates_df = stage(
            all_slices_df.drop("anchors").join(
                stage(bucket_sizes_df.filter("anchors > 1").drop("anchors")), "anchor"
            )
        )

        doc_candidates_df = candidates_df.groupBy("doc_key").agg(
            F.collect_set(F.struct("skip", "suffixes", "anchor", "load")).alias("s")
        )
        slices_df = texts_df.join(doc_candidates_df, "doc_key").select(
            "doc_key", "data", F.inline("s")
        )
        slices_df = slices_df.withColumns(
            {"data": _slice_bytes(window), "copies": F.lit(1).cast("long")}
        )
        slices_df = _split_skewed_buckets(
            stage(slices_df.withColumnRenamed("skip", "start")), window, crowded, stage
        )

        sorted_df = _deduplicate_slices(
            slices_df.repartition("anchor")
        ).sortWithinPartitions("anchor")
        candidate_runs_df = candidates_df.select(
            "doc_key", F.col("skip").alias("start"), "suffixes"
        )
        unique_runs_df = stage(
            sorted_df.mapInArrow(
                partial(_find_unique_runs, window=window), candidate_runs_df.schema
            )
        )
        runs_df = candidate_runs_df.withColumn("sign", F.lit(1)).union(
            unique_runs_df.withColumn("sign", F.lit(-1))
        )
        doc_runs_df = runs_df.groupBy("doc_key").agg(
            F.collect_set(F.struct("start", "suffixes", "sign")).alias("runs")
        )
        spans = make_row_udf(
            spark, partial(covered_spans, window=window), _SPANS_SCHEMA
        )("runs")
        return checkpointed(doc_runs_df.select("doc_key", spans.alias("spans")))


def remove_repeats(
    docs_df: DataFrame, window: int = WINDOW_BYTES, crowded: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` (`start`, exclusive `end`) and the `kept` bytes per document.

    Text is treated as UTF-8 bytes. A byte is removed if it lies in a `window`-byte substring that also occurs elsewhere
    in the input, in the same document or another. All occurrences are removed, and `kept` is binary because a span
    may end mid-character. `crowded` is the skew threshold: it limits the work per task and does not affect the result.

    Nothing is removed from null, empty or short texts. Windows never cross document boundaries. Duplicate rows count
    as copies of each other, so all their text is removed if it is at least one window long.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    texts_df = select_keyed_text(docs_df).select(
        "doc_key", F.col("text").cast("binary").alias("data")
    )
    with_spans_df = texts_df.join(
        _find_repeated_spans(texts_df, window, crowded), "doc_key", "left"
    )
    with_spans_df = with_spans_df.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend("spans.end", F.lit(0).cast("long"))
        ends = F.array_append("spans.start", F.length(data).cast("long"))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    n_bytes = F.length("data").cast("long")
    kept_bytes = bind_once(F.col("data"), remove_spans)
    return with_spans_df.select(
        "doc_key.doc_id", n_bytes.alias("n_bytes"), "spans", kept_bytes.alias("kept")
    )
