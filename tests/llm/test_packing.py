import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from cityflow.llm.packing import assemble_sequences, pack_documents
from cityflow.llm.packing_plan import (
    best_fit_decreasing,
    build_linear_groups,
    plan_sequences,
    sequences_in,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import records, collect_tuples


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    groups = build_linear_groups({90: 1, 80: 4, 70: 2, 60: 2}, 3)
    assert {size: list(chunks) for size, chunks in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        70: [(70, 1), (60, 2)],
    }


@pytest.mark.parametrize("scale", [1, 7, 10**9])
@pytest.mark.parametrize("capacity", [1, 10, 512])
def test_plan_packs_all_chunks_and_is_close_to_lower_bound(capacity, scale):
    rng = random.Random(capacity)
    lengths = Counter(
        min(int(rng.lognormvariate(-1.2, 0.9) * capacity) + 1, capacity)
        for _ in range(3000)
    )
    histogram = {length: count * scale for length, count in lengths.items()}
    patterns = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            0
            <= pattern.free
            == capacity - sum(length * repeats for length, repeats in pattern.runs)
        )
        for length, repeats in pattern.runs:
            packed_counts[length] += repeats * pattern.count
    assert packed_counts == histogram
    assert (
        sequences_in(patterns)
        <= 1.005 * sum(length * count for length, count in histogram.items()) / capacity
    )


def test_plan_is_near_optimal_where_best_fit_decreasing_is_not():
    histogram = {510: 600, 270: 600, 260: 600, 220: 1200}
    assert sequences_in(best_fit_decreasing([], histogram, 990)) == 1100
    assert sequences_in(plan_sequences(histogram, 990)) <= 903


def test_chunks_reconstruct_documents_and_are_packed_contiguously(spark, encode):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n)) for n in range(60)),
        (70, " a" * 63),
        (71, " a" * 64),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [*encode(text), 0]
        ends = range(len(token_ids), 0, -64)[::-1]
        chunks = [(max(end - 64, 0), token_ids[max(end - 64, 0) : end]) for end in ends]
        for chunk_index, (start, chunk) in enumerate(chunks):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )

    packed = pack_documents(documents(spark, rows), capacity=64)
    actual = records(packed, "sequence_id", "offset")
    assert Counter(tuple(row.values())[:5] for row in actual) == Counter(expected)
    sequences = defaultdict(list)
    for row in actual:
        assert row["offset"] == len(sequences[row["sequence_id"]]) <= 64 - row["length"]
        assert (
            zlib.crc32(struct.pack(f"<{row['length']}I", *row["ids"]))
            == row["ids_crc32"]
        )
        sequences[row["sequence_id"]] += row["ids"]
    assert len(sequences) <= sum(map(len, sequences.values())) / 64 + 3
    assert {
        row[0]: row[1] for row in collect_tuples(assemble_sequences(packed))
    } == sequences

    repacked = pack_documents(
        documents(spark, rows[::-1], partitions=1), capacity=64, with_ids=False
    )
    assert collect_tuples(repacked, "sequence_id", "offset") == [
        tuple(row.values())[:-1] for row in actual
    ]


def test_empty_input(spark):
    assert collect_tuples(pack_documents(documents(spark, []))) == []
