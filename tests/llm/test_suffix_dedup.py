import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from cityflow.llm import suffix_dedup
from cityflow.llm.suffix_dedup import remove_repeats, stretches, find_tied_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_every_nth_word,
)
from tests.support import collect_tuples


def brute_force_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[pos : pos + window]
        for data in texts
        for pos in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = True
        runs = [
            list(positions)
            for is_duplicate, positions in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), remaining_bytes


def run_suffix_dedup(spark, rows, **kwargs):
    results = collect_tuples(remove_repeats(documents(spark, rows), **kwargs))
    return Counter(
        (*row[:2], tuple((span["start"], span["end"]) for span in row[2]), row[3])
        for row in results
    )


def test_radix_sort_returns_only_repeated_windows_in_order():
    data = bytes(random.Random(1).choices(b"\x00\xff", k=3000))
    starts = np.arange(len(data) - 12)
    counts = Counter(data[pos : pos + 13] for pos in starts)
    windows = [
        data[pos : pos + 13]
        for pos in find_tied_suffixes(data, starts, np.zeros_like(starts), 13)
    ]
    assert windows == sorted(
        window for window in counts.elements() if counts[window] > 1
    )


def test_identical_windows_share_an_anchor_counted_for_each_occurrence(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_HASH_SUFFIXES", 700)
    data = (
        generate_text(1, 200)
        + "ab" * 101
        + generate_text(2, 100)
        + "x" * 1500
        + generate_text(1, 200)
    ).encode()
    anchors_by_window = defaultdict(list)
    anchor_counts = Counter()
    for offset, num_suffixes, anchor, num_anchors in zip(*stretches(data, 200, 32)):
        anchor_counts[anchor] += num_anchors
        for pos in range(offset, offset + num_suffixes):
            anchors_by_window[data[pos : pos + 200]].append(anchor)
    assert sum(map(len, anchors_by_window.values())) == len(data) - 199
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] >= len(anchors)
        for anchors in anchors_by_window.values()
    )


@pytest.mark.parametrize("crowded", [1000, 2])
def test_matches_brute_force_on_shared_passages_periodic_texts_and_edge_cases(
    spark, crowded
):
    passage = generate_text(1, 70)
    digits = "".join(map(str, range(1000)))
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 200),
        (2, "b" * 201),
        (3, "yes no " * 400),
        (4, f"{passage}|{generate_text(4, 40)}|{passage}"),
    ]
    rows += [
        (
            10 + seed,
            f"{generate_text(10 + seed, seed)}{passage}{generate_text(50 + seed, 30)}",
        )
        for seed in range(12)
    ]
    rows += [
        (30, generate_text(30, 300)),
        (31, replace_every_nth_word(generate_text(30, 300), 45)),
    ]
    rows += [
        (40, f"<{digits[:199]}>"),
        (41, f"[{digits[:199]}]"),
        (42, f"<{digits[500:700]}>"),
        (43, digits[500:700]),
    ]
    rows += [(44, digits[1000:1150]), (45, digits[1150:1300]), (46, digits[1000:1300])]
    rows += [(47, digits[2000:2199] + "é"), (48, digits[2000:2199] + "è")]
    assert run_suffix_dedup(spark, rows, crowded=crowded) == Counter(
        brute_force_dedup(rows, 200)
    )


def test_skewed_periodic_texts_are_not_split_into_one_row_per_byte(spark, monkeypatch):
    original_cut, row_counts = suffix_dedup._cut, []

    def cut_spy(*args):
        segments_df = original_cut(*args)
        row_counts.append(segments_df.count())
        return segments_df

    monkeypatch.setattr(suffix_dedup, "_cut", cut_spy)
    rows = [
        (doc_id, f"{doc_id}{'yes no ' * (60 + doc_id)}{doc_id}") for doc_id in range(30)
    ]
    assert run_suffix_dedup(spark, rows, crowded=2) == Counter(
        brute_force_dedup(rows, 200)
    )
    assert len(row_counts) == 3 and max(row_counts) < 30 * len(rows)


def test_matches_brute_force_with_short_windows_on_binary_alphabet(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(40)
    ]
    assert run_suffix_dedup(spark, rows, window=14, crowded=5) == Counter(
        brute_force_dedup(rows, 14)
    )


def test_handles_empty_input(spark):
    assert not run_suffix_dedup(spark, [])
