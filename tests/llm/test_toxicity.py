"""Toxicity filter tests. All insults and their obfuscated spellings are synthetic test data."""

import itertools
import random
import re

import pytest

from cityflow.llm.copy_groups import with_near_duplicate_groups
from cityflow.llm.lexicon import Lexicon
from cityflow.llm.toxicity import THRESHOLD, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    replace_every_nth_word,
)
from tests.support import make_df, collect_tuples


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


@pytest.mark.parametrize(
    "word",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "idiot$$$",
        "idi\N{CYRILLIC SMALL LETTER O}t",
        "id\N{ZERO WIDTH SPACE}iot",
        "\N{FULLWIDTH LATIN SMALL LETTER I}diot",
        "a$$ho1e",
        "$cum",
        "m0r0nic",
    ],
)
def test_normalises_obfuscated_spellings(word):
    assert Lexicon().judge(f"you {word}")[:2] == Lexicon().judge("you idiot")[:2]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "an oxymoron",
        "Empty the TRASH  can.",
        "pond 5cum",
        "it is idiot-proof",
        "5417",
    ],
)
def test_ignores_substrings_exceptions_and_numbers(text):
    assert Lexicon().judge(text) == (0, 0, [])


def test_score_depends_on_term_weight_and_text_length():
    def score(text):
        return Lexicon().judge(text)[0]

    assert score("you idiot") > score("you trash") > 0
    assert (
        score(f"idiot moron {generate_text(1, 40)}")
        > THRESHOLD
        > score(f"idiot moron {generate_text(1, 4000)}")
        > 0
    )
    assert Lexicon().judge("trash can, you trash")[1:] == (1, ["trash"])


def test_automaton_matches_per_term_regex_search():
    lexicon = Lexicon(
        {"a": 1, "ab": 1, "ab*": 1, "a b": 1, "b b a": 1}, ["b a b", "aba"]
    )
    patterns = {
        term: rf"(?= {term[:-1]}\w)" if term[-1] == "*" else f"(?= {term} )"
        for term in lexicon.terms
    }
    rng = random.Random(1)
    for _ in range(300):
        padded = f" {' '.join(rng.choices(['a', 'b', 'ab', 'aba', 'abb'], k=12))} "
        exception_spans = [
            match.span(1)
            for phrase in lexicon.exceptions
            for match in re.finditer(f"(?=( {phrase} ))", padded)
        ]
        matches = [
            (match.start(), term)
            for term, pattern in patterns.items()
            for match in re.finditer(pattern, padded)
        ]
        expected = [
            (pos, term)
            for pos, term in matches
            if not any(
                start <= pos and pos + len(term) < end for start, end in exception_spans
            )
        ]
        assert sorted(lexicon.matches(padded.strip())) == sorted(expected)


def test_learned_stems_match_unseen_forms_without_false_positives(spark):
    rng = random.Random(2)

    def make_text(doc_id: int, suffixes: tuple) -> str:
        insults = (
            [f"grox{rng.choice(suffixes)}" for _ in range(3)] if doc_id % 5 == 0 else []
        )
        return " ".join(
            [generate_text(doc_id, 60), *insults, "groxery" * (doc_id % 60 == 1)]
        )

    rows = [
        (doc_id, make_text(doc_id, SYLLABLES[:8] if doc_id < 200 else SYLLABLES[8:]))
        for doc_id in range(300)
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS])
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)),
        (900, 0),
        (901, 1),
        (905, None),
    ]
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, labels))
    assert (
        "groxery" in lexicon.exceptions and lexicon.judge("a group of grocers")[1] == 0
    )

    scored_rows = collect_tuples(score_toxicity(docs_df, lexicon), "doc_id")
    assert len(scored_rows) == docs_df.count()
    assert [row[0] for row in scored_rows if row[1] >= THRESHOLD] == list(
        range(0, 300, 5)
    )
    clean_df = documents(spark, [*(row for row in rows if row[0] % 5), *EDGE_CASE_ROWS])
    assert collect_tuples(
        drop_toxic(docs_df, lexicon), "doc_id", "text"
    ) == collect_tuples(clean_df, "doc_id", "text")


def make_toxic_text(seed: int, stem: str) -> str:
    suffixes = random.Random(seed).sample(SYLLABLES, 3)
    return " ".join([generate_text(seed, 60), *(stem + suffix for suffix in suffixes)])


def learn_lexicon_from_texts(spark, toxic_texts, clean_texts):
    rows = list(enumerate([*toxic_texts, *clean_texts]))
    return learn_lexicon(
        documents(spark, rows),
        make_labels_df(
            spark, [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
        ),
    )


@pytest.mark.parametrize("words", [300, 1], ids=["near copies", "too short to group"])
def test_frequent_variants_of_one_text_do_not_mask_other_insults(spark, words):
    original = generate_text(5000, words)
    variants = [
        f"{original} you idiot {generate_text(6000 + i, 2)}" for i in range(160)
    ]
    # Two clean texts quote the insult, which keeps its lift finite.
    clean_texts = [
        generate_text(seed, 60) + " groxka" * (seed < 102) for seed in range(100, 400)
    ]
    lexicon = learn_lexicon_from_texts(
        spark,
        [*variants, *(make_toxic_text(seed, "grox") for seed in range(15))],
        clean_texts,
    )
    assert all(
        lexicon.judge(make_toxic_text(seed, "grox"))[0] >= THRESHOLD
        for seed in range(500, 520)
    )
    assert all(
        lexicon.judge(generate_text(seed, 60))[0] < THRESHOLD
        for seed in range(500, 520)
    )


def test_does_not_learn_benign_words_from_duplicated_toxic_text(spark):
    original = generate_text(5000, 300)
    near_duplicates = [
        f"{replace_every_nth_word(original, 300, offset)} you idiot"
        for offset in range(50)
    ]
    lexicon = learn_lexicon_from_texts(
        spark, near_duplicates, [generate_text(seed, 60) for seed in range(100)]
    )
    assert lexicon.terms == Lexicon().terms


def test_learns_rare_insult_despite_thousands_of_higher_ranked_terms(spark):
    jargon = [
        "".join(letters)
        for letters in itertools.product("bcdfghjkmnpqrstvwxz", repeat=3)
    ]
    jargon_texts = [
        " ".join(random.Random(seed).sample(jargon, len(jargon))) for seed in range(16)
    ]
    rare_insult_texts = [make_toxic_text(seed, "grox") for seed in range(4)]
    lexicon = learn_lexicon_from_texts(
        spark,
        [*jargon_texts, *rare_insult_texts],
        [generate_text(seed, 600) for seed in range(100, 500)],
    )
    assert lexicon.judge(make_toxic_text(500, "grox"))[0] >= THRESHOLD


def test_groups_near_duplicates_only_within_the_same_label(spark):
    near_duplicates = [
        replace_every_nth_word(generate_text(1, 200), 200, offset)
        for offset in range(5)
    ]
    rows = [
        *((1, text) for text in near_duplicates),
        (0, near_duplicates[0]),
        (1, generate_text(2, 200)),
        (1, ""),
        (1, "ab"),
    ]
    group_counts_df = (
        with_near_duplicate_groups(make_df(spark, "label int, plain string", rows))
        .groupBy("group", "label", "alone")
        .count()
    )
    assert sorted(collect_tuples(group_counts_df.drop("group"))) == [
        (0, True, 1),
        (1, False, 5),
        *[(1, True, 1)] * 3,
    ]


def test_handles_empty_documents_labels_and_lexicon(spark):
    lexicon = learn_lexicon(documents(spark, []), make_labels_df(spark, []))
    assert lexicon.terms == Lexicon().terms
    assert collect_tuples(score_toxicity(documents(spark, []), lexicon)) == []
    assert Lexicon({}, []).judge("you idiot") == (0, 0, [])
