import random

from cityflow.llm.decontamination import (
    MAX_CANDIDATES_PER_BATCH,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_every_nth_word,
)
from tests.support import make_df, records, collect_tuples

ITEM = generate_text(1, 40)
LONG_ITEM = generate_text(2, 400)
OTHER_ITEM = generate_text(3, 20)
BENCHMARK = [
    (1, ITEM),
    (7, ITEM),
    (2, LONG_ITEM),
    (None, OTHER_ITEM),
    (4, None),
    (5, ""),
    (6, generate_text(903, 2)),
]


def reference_alignment_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (2 if item_word == passage_word else -1)
            scores[i][j] = max(0, diagonal, scores[i - 1][j] - 1, scores[i][j - 1] - 1)
    return max(map(max, scores))


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def test_smith_waterman_matches_reference_implementation():
    rng = random.Random(1)
    for _ in range(200):
        item, passage = (rng.choices("abcd", k=rng.randrange(25)) for _ in range(2))
        score, start, end = smith_waterman(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_flags_only_verbatim_and_edited_benchmark_items(spark):
    words = ITEM.split()
    contaminated = {
        10: f"{generate_text(10, 30_000)} {ITEM}",
        11: ",\n".join(words).upper(),
        12: f"{generate_text(12, 50)} {replace_every_nth_word(ITEM, 4)} {generate_text(13, 50)}",
        13: " ".join(word for i, word in enumerate(words) if i % 5),
        14: " ".join(
            f"{word} well" if i % 4 == 0 else word for i, word in enumerate(words)
        ),
        15: f"{generate_text(15, 50)} {' '.join(LONG_ITEM.split()[100:120])} {generate_text(16, 50)}",
        16: f"{OTHER_ITEM} {ITEM}",
    }
    clean = [
        (20, " ".join(words[:6]) + " " + generate_text(20, 80)),
        (21, " ".join(words[::-1])),
    ]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *clean, *contaminated.items(), (11, contaminated[11])]
    )

    actual = records(
        find_contamination(docs, make_benchmark_df(spark, BENCHMARK)), "doc_id"
    )
    assert len(actual) == docs.count()
    flagged = [row for row in actual if row["contaminated"]]
    assert [(row["doc_id"], row["item_id"], row["n_items"]) for row in flagged] == [
        *((doc_id, 1, 1) for doc_id in (10, 11, 11, 12, 13, 14)),
        (15, 2, 1),
        (16, 1, 2),
    ]
    assert [flagged[0][name] for name in ("similarity", "first_word", "end_word")] == [
        1.0,
        30_000,
        30_040,
    ]
    assert (
        flagged[3]["similarity"]
        == reference_alignment_score(words, contaminated[12].split()) / 80
    )

    filtered = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK))
    assert collect_tuples(filtered, "doc_id", "text") == collect_tuples(
        documents(spark, [*EDGE_CASE_ROWS, *clean]), "doc_id", "text"
    )


def test_detects_all_minimum_length_excerpts_including_shared_passages(spark):
    shared_passage = generate_text(50, 30)
    items = [
        (i, f"{generate_text(i, 45)} {shared_passage} {generate_text(i + 10, 45)}")
        for i in (51, 52, 53)
    ]
    words = items[0][1].split()
    excerpts = [
        (start, " ".join(words[start : start + 13])) for start in range(len(words) - 12)
    ]
    too_short = [(1000 + start, text.rpartition(" ")[0]) for start, text in excerpts]
    filtered = drop_contaminated(
        documents(spark, [*excerpts, *too_short]), make_benchmark_df(spark, items)
    )
    assert collect_tuples(filtered.select("doc_id", "text"), "doc_id") == too_short


def test_document_can_match_more_items_than_batch_limit(spark):
    items = [
        (i, generate_text(1000 + i, 12))
        for i in range(2 * MAX_CANDIDATES_PER_BATCH + 1)
    ]
    docs = documents(
        spark,
        [
            (1, "\n".join(text for _, text in items)),
            (2, items[-1][1]),
            (3, generate_text(3, 50)),
        ],
    )
    actual = find_contamination(docs, make_benchmark_df(spark, items)).select(
        "doc_id", "n_items", "item_id", "similarity"
    )
    assert collect_tuples(actual, "doc_id") == [
        (1, len(items), 0, 1.0),
        (2, 1, len(items) - 1, 1.0),
        (3, 0, None, 0.0),
    ]


def test_empty_documents_or_benchmark(spark):
    assert (
        collect_tuples(
            find_contamination(
                documents(spark, []), make_benchmark_df(spark, BENCHMARK)
            )
        )
        == []
    )
    actual = find_contamination(
        documents(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
    )
    assert collect_tuples(actual) == [(1, False, 0, None, 0.0, None, None)]
