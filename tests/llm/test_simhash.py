import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from cityflow.llm.simhash import (
    find_close_fingerprints,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    id_sort_key,
    generate_text,
    replace_every_nth_word,
)
from tests.support import make_df, collect_tuples


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "A", "a\tB", "a b c d", "É é\N{NO-BREAK SPACE}x\x1cy z", "ab " * 300],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(3, 256), (3, 4), (1, 256), (4, 30)]
)
def test_finds_all_close_pairs_with_skewed_segments(
    spark, stage, max_distance, crowded
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = [
        rng.sample(range(*rng.choice([(0, 64), (0, 12), (50, 64)])), rng.randint(0, 4))
        for _ in range(300)
    ]
    fingerprints = {
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert (
        set(
            map(
                frozenset,
                collect_tuples(
                    find_close_fingerprints(
                        fingerprints_df, max_distance, stage, crowded
                    )
                ),
            )
        )
        == expected
    )


def test_variants_are_never_broadcast(spark, stage, capsys):
    find_close_fingerprints(
        spark.range(100).selectExpr("xxhash64(id) AS fingerprint"), 3, stage
    ).explain()
    plan = capsys.readouterr().out
    assert "Join [variant" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text(1, 1500)
    rows = [
        *EDGE_CASE_ROWS,
        (1, original.upper()),
        (2, generate_text(2, 1500)),
        (3, generate_text(904, 50)),
    ]
    rows += [
        (10 + start, replace_every_nth_word(original, 500, start))
        for start in range(12)
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = []
    for group in brute_force_components(
        fingerprints, lambda a, b: hamming_distance(a[1], b[1]) <= 3
    ):
        group.sort(key=lambda row: id_sort_key(row[0]))
        expected += [
            (*row, group[0][0], len(group), rank == 0) for rank, row in enumerate(group)
        ]
    assert len({row[1] for row in expected if row[2] == 10}) > 3

    docs_df = documents(spark, rows)
    assert Counter(collect_tuples(find_near_duplicates(docs_df))) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[0] for row in collect_tuples(deduplicated_df)) == Counter(
        row[0] for row in expected if row[-1]
    )


def test_handles_empty_input(spark):
    assert collect_tuples(find_near_duplicates(documents(spark, []))) == []
