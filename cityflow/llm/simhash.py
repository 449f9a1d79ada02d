"""Near-duplicate detection with SimHash, using single-wildcard variants of fingerprint segments as join keys."""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.components import connected_components, relabel_nodes
from cityflow.llm.documents import (
    explode_copies,
    select_keyed_text,
    select_canonical_documents,
    make_row_udf,
    with_canonical_keys,
)
from cityflow.llm.scratch import Stage, scratch_tables
from cityflow.storage.folders import checkpointed

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# When more than this many fingerprints share a segment value, they are re-indexed on their remaining bits.
SKEW_THRESHOLD = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of the text: the bits set in more than half of its word shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _extract_bits(value: Column, start: int, num_bits: int) -> Column:
    if num_bits == 0:
        return F.lit(0).cast("long")
    return F.shiftrightunsigned(
        F.shiftleft(value, BITS - start - num_bits), BITS - num_bits
    )


def _split_into_segments(
    members_df: DataFrame, num_bits: int, num_segments: int
) -> DataFrame:
    """Split the `num_bits` bits of `rest` into one row per segment, with its `value` and the remaining bits."""
    rest = F.col("rest")
    segment_bits = num_bits // num_segments

    def build_segment(index: int) -> Column:
        start = index * segment_bits
        end = (index + 1) * segment_bits
        return F.struct(
            F.xxhash64("bucket", F.lit(index)).alias("bucket"),
            _extract_bits(rest, start, segment_bits).alias("value"),
            F.shiftleft(_extract_bits(rest, end, num_bits - end), start)
            .bitwiseOR(_extract_bits(rest, 0, start))
            .alias("rest"),
        )

    return members_df.select(
        "fingerprint", F.inline(F.array(*map(build_segment, range(num_segments))))
    )


def _expand_wildcard_variants(
    segments_df: DataFrame, size: int, bit_value: int
) -> DataFrame:
    """Expand each segment into one wildcard variant per bit equal to `bit_value`, plus an exact one (`wildcard` -1).

    Spark's size estimate ignores the row explosion, so the merge hint stops it from broadcasting the result.
    """
    exploded_df = segments_df.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(-1), F.lit(size - 1)))
    )
    masked_value = F.expr("IF(wildcard < 0, value, value | shiftleft(1L, wildcard))")
    variants_df = exploded_df.filter(
        f"IF(wildcard < 0, true, bit_get(value, wildcard) = {bit_value})"
    )
    return variants_df.withColumn(
        "variant", F.xxhash64("bucket", "wildcard", masked_value)
    ).hint("merge")


def _join_close_fingerprints(
    left: DataFrame, right: DataFrame, size: int, max_distance: int
) -> DataFrame:
    """Return pairs within `max_distance` whose segments are equal or differ in one bit (0 on the left, 1 on the right)."""
    left_variants_df = _expand_wildcard_variants(left, size, 0).select(
        "variant", "wildcard", F.col("fingerprint").alias("a")
    )
    right_variants_df = _expand_wildcard_variants(right, size, 1).select(
        "variant", F.col("fingerprint").alias("b")
    )
    match_condition = f"(wildcard >= 0 OR a < b) AND bit_count(a ^ b) <= {max_distance}"
    return (
        left_variants_df.join(right_variants_df, "variant")
        .filter(match_condition)
        .select("a", "b")
    )


def find_close_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    stage: Stage,
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return all edges (`a`, `b`) between distinct `fingerprint` values within Hamming distance `max_distance`.

    With `max_distance // 2 + 1` segments, at least one differs by at most one bit, so every such pair shares a variant.
    Two segment values that both have more than `skew_threshold` fingerprints are not joined directly. Their
    fingerprints form a bucket that is searched the same way on the remaining bits, so no edges are missed.
    """
    num_segments = max_distance // 2 + 1
    remaining_bits = BITS
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    members_df = stage(
        distinct_df.withColumns({"bucket": F.lit(0), "rest": F.col("fingerprint")})
    )
    edge_dfs = []
    while True:
        segment_bits, segments_df = (
            remaining_bits // num_segments,
            _split_into_segments(members_df, remaining_bits, num_segments),
        )
        find_edges = partial(
            _join_close_fingerprints, size=segment_bits, max_distance=max_distance
        )
        hot_keys_df = stage(
            segments_df.groupBy("bucket", "value")
            .count()
            .filter(F.col("count") > skew_threshold)
        )
        if segment_bits == 0 or hot_keys_df.isEmpty():
            return reduce(
                DataFrame.union, edge_dfs, find_edges(segments_df, segments_df)
            )
        skewed_df, unskewed_df = (
            segments_df.join(hot_keys_df, ["bucket", "value"], how)
            for how in ("left_semi", "left_anti")
        )
        edge_dfs += [
            find_edges(unskewed_df, segments_df),
            find_edges(skewed_df, unskewed_df),
        ]
        shared_variants_df = _expand_wildcard_variants(
            hot_keys_df, segment_bits, 0
        ).join(
            _expand_wildcard_variants(hot_keys_df, segment_bits, 1),
            "variant",
            "left_semi",
        )
        next_level_df = (
            _expand_wildcard_variants(skewed_df, segment_bits, 0)
            .union(_expand_wildcard_variants(skewed_df, segment_bits, 1))
            .join(shared_variants_df, "variant", "left_semi")
        )
        members_df = stage(
            next_level_df.select(
                "fingerprint", F.col("variant").alias("bucket"), "rest"
            ).distinct()
        )
        remaining_bits -= segment_bits


def _build_duplicate_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_udf = make_row_udf(
        docs_df.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints_df = select_keyed_text(docs_df).select(
        "doc_key", fingerprint_udf(F.col("text").cast("binary")).alias("fingerprint")
    )
    with scratch_tables(docs_df.sparkSession) as stage:
        members_df = stage(
            fingerprints_df.groupBy("doc_key", "fingerprint").agg(
                F.count("*").alias("copies")
            )
        )
        labels = connected_components(
            find_close_fingerprints(members_df, max_distance, stage), stage
        )
        labelled_df = stage(
            relabel_nodes(
                members_df.withColumn("component", F.col("fingerprint")),
                "component",
                labels,
            )
        )
        return checkpointed(with_canonical_keys(labelled_df, "component"))


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (signed), `component_id`, `group_size` and `kept` for every document.

    Text is split on ASCII whitespace and A to Z are lowercased. Documents are linked if their fingerprints
    differ in at most `max_distance` bits. `component_id` is the smallest id in the connected component, and that
    document is kept.

    A text with too few words forms a single shingle. Null, empty and blank texts have fingerprint 0 and are linked
    like any other. Identical fingerprints are searched once. Among duplicate rows, at most one is `kept`.
    """
    return explode_copies(
        _build_duplicate_groups(docs_df, shingle_words, max_distance)
    ).select(
        "doc_key.doc_id",
        "fingerprint",
        F.col("keep_key.doc_id").alias("component_id"),
        "group_size",
        ((F.col("doc_key") == F.col("keep_key")) & (F.col("copy") == 0)).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one document per near-duplicate group: the one `find_near_duplicates` marks as `kept`."""
    return select_canonical_documents(
        docs_df, _build_duplicate_groups(docs_df, shingle_words, max_distance)
    )
