from collections import Counter
from functools import cache

import pytest

from cityflow.llm import line_dedup, line_similarity
from cityflow.llm.line_dedup import dedup_lines
from cityflow.llm.line_similarity import LineSimilarity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    id_sort_key,
    generate_text,
    replace_every_nth_word,
)
from tests.support import collect_tuples


@cache
def shingles(line, size):
    return {line[i : i + size] for i in range(max(len(line) - size + 1, 1))}


def alike(first, second):
    sizes = (12, 5) if max(len(first), len(second)) <= 256 else (12,)
    pairs = ((shingles(first, size), shingles(second, size)) for size in sizes)
    return any(len(a & b) * 9 >= 4 * (len(a) + len(b)) for a, b in pairs)


def brute_force_dedup(rows):
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    first_seen = {}
    for doc_id, lines in sorted(doc_lines, key=lambda row: id_sort_key(row[0])):
        for i, line in enumerate(lines):
            first_seen.setdefault(line, (id_sort_key(doc_id), i, line))
    clusters = brute_force_components(
        [line for line in first_seen if line.strip()], alike
    )
    canonical = {min(map(first_seen.get, cluster)) for cluster in clusters}
    for doc_id, lines in doc_lines:
        removed = [
            i
            for i, line in enumerate(lines)
            if line.strip() and (id_sort_key(doc_id), i, line) not in canonical
        ]
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, len(lines), len(removed), tuple(removed), deduped_text


def run_line_dedup(spark, rows, similarity=LineSimilarity()):
    return Counter(
        (*row[:3], tuple(row[3]), row[4])
        for row in collect_tuples(dedup_lines(documents(spark, rows), similarity))
    )


def test_lsh_band_collision_rate_matches_expected_probability():
    # Each pair has 160 of 200 shingles in common.
    lines = [generate_text(seed, 60)[:211] for seed in range(3000)]
    similarity = LineSimilarity()
    band_matches = similarity.buckets(lines) == similarity.buckets(
        [line[:171] for line in lines]
    )
    assert band_matches.mean() == pytest.approx(0.8**similarity.rows, abs=0.01)
    assert band_matches.any(axis=1).mean() > 0.995


@pytest.mark.parametrize("tile_lines", [512, 3])
def test_matches_brute_force_on_duplicates_chains_quotations_and_edge_cases(
    spark, monkeypatch, tile_lines
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", tile_lines)
    monkeypatch.setattr(line_dedup, "_PART_ENTRIES", 100)
    banner = generate_text(1, 40)
    long_line = generate_text(2, 120)
    quotation = generate_text(3, 50)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{banner}\n\nshort\n{banner}\n \nshort\nshorts\n"),
        (2, banner),
        (None, banner + "!"),
    ]
    rows += [
        (
            10 + start,
            f"{generate_text(10 + start, 9)}\n{replace_every_nth_word(banner, 40, start)}",
        )
        for start in range(20)
    ]
    # Each line is similar only to its neighbours, so comparing against bucket pivots alone cannot cluster them all.
    rows += [(100 + step, long_line[25 * step : 25 * step + 400]) for step in range(14)]
    rows += [
        (200 + n_words, f"{generate_text(200 + n_words, n_words)} {quotation}")
        for n_words in range(1, 40, 2)
    ]
    expected = Counter(brute_force_dedup(rows))
    assert [row[0] for row in expected if 100 <= (row[0] or 0) < 200 and row[4]] == [
        100
    ]
    assert run_line_dedup(spark, rows) == expected


def test_removes_edited_short_lines_and_keeps_unrelated_long_lines(spark):
    lines = [generate_text(seed, 16) for seed in range(20)]
    edited = [
        line.replace(line.split()[8], line.split()[8][:-1] + "x") for line in lines
    ]
    lines, edited = ([line[:100] for line in texts] for texts in (lines, edited))
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(edited)),
        (3, generate_text(30, 100_000)),
        (4, generate_text(40, 100_000)),
    ]
    assert sorted((row[0], row[2]) for row in run_line_dedup(spark, rows)) == [
        (1, 0),
        (2, 20),
        (3, 0),
        (4, 0),
    ]


@pytest.mark.parametrize(
    ("length", "enough"), [(104, 84), (511, 411)], ids=["short", "long"]
)
def test_similarity_threshold_is_exact_and_character_based(spark, length, enough):
    # One pair shares 80% of its shingles, the other one shingle fewer. Single-row bands make both pairs candidates.
    first, second = (
        "".join(chr(start + i) for i in range(length)) for start in (0x1F600, 0x4E00)
    )
    rows = [(1, first), (2, first[:enough]), (3, second), (4, second[: enough - 1])]
    assert sorted(
        row[0] for row in run_line_dedup(spark, rows, LineSimilarity(rows=1)) if row[4]
    ) == [1, 3, 4]


@pytest.mark.parametrize("hash_bits", [12, 6])
def test_sketches_have_no_false_negatives_despite_hash_collisions(
    monkeypatch, hash_bits
):
    monkeypatch.setattr(line_similarity, "_SKETCH_HASH_BITS", hash_bits)
    lines = [
        generate_text(1, 400)[:length]
        for length in (5, 6, 11, 12, 84, 83, 104, 256, 257, 410, 411, 511)
    ]
    lines += [
        "ab" * 10,
        "ab" * 200,
        "ba" * 3000,
        generate_text(2, 3000),
        replace_every_nth_word(generate_text(2, 3000), 40),
    ]
    left_lines = [line for line in lines for _ in lines]
    right_lines = lines * len(lines)
    assert LineSimilarity().each_alike(left_lines, right_lines).tolist() == list(
        map(alike, left_lines, right_lines)
    )


def test_rejects_partially_overlapping_lines_without_enumerating_shingles(monkeypatch):
    for name in ("_jaccard", "_shingle_hashes"):
        monkeypatch.setattr(
            line_similarity, name, lambda *_: pytest.fail("the shingles were listed")
        )
    lines = [
        f"{generate_text(1, 40)} {generate_text(seed, 20)}" for seed in range(2, 60)
    ]
    assert not LineSimilarity().bridges(
        [{"component": i, "line": line} for i, line in enumerate(lines)]
    )
    assert not LineSimilarity().each_alike(lines[1:], lines[:-1]).any()


def test_empty_input(spark):
    assert not run_line_dedup(spark, [])
