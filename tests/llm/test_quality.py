import numpy as np
import pytest

from cityflow.llm.boosted_trees import BoostingParams, fit_forest
from cityflow.llm.examples import sample_labelled_examples
from cityflow.llm.quality import (
    STATISTICS,
    score_quality,
    text_statistics,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, collect_tuples


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def test_text_statistics_for_short_text():
    actual = dict(zip(STATISTICS, text_statistics("Go go far.\n\n#1\n#1"), strict=True))
    expected = {
        "characters": 17,
        "words": 5,
        "lines": 3,
        "capital_share": 1 / 17,
        "symbol_share": 2 / 17,
        "distinct_word_share": 3 / 5,
        "doubled_word_share": 2 / 5,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_per_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > -0.2)).astype(int)
    forest = fit_forest(rows[:2000], labels[:2000])
    assert ((forest.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def predict_by_traversal(row):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.predict(rows[:50]) == pytest.approx(
        [predict_by_traversal(row) for row in rows[:50]]
    )


def test_root_split_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(1000, 1020, (400, 3)).astype(float)
    labels = (rng.random(400) < (rows[:, 2] - 1000) / 20).astype(int)
    forest = fit_forest(rows, labels, BoostingParams(trees=1, feature_share=1))
    base_prob = 1 / (1 + np.exp(-forest.prior))

    def compute_gain(split):
        right = rows[:, split[0]] > split[1]
        return sum(
            (base_prob - labels[s]).sum() ** 2
            / (base_prob * (1 - base_prob) * s.sum() + 1)
            for s in (right, ~right)
        )

    splits = [
        (feature, edge + 0.5) for feature in range(3) for edge in range(1000, 1019)
    ]
    assert (forest.features[0, 0], forest.thresholds[0, 0]) == max(
        splits, key=compute_gain
    )


def test_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(300)])
    invalid_labels = [
        (0, None),
        (1, 0),
        (1, 1),
        (None, 1),
        *((doc_id, 1) for doc_id in range(1000, 3000)),
    ]
    assert collect_tuples(
        sample_labelled_examples(
            docs, make_labels_df(spark, [*invalid_labels, (2, 1), (2, 1)]), 10
        )
    ) == [(2, "text", 1)]
    assert (
        sample_labelled_examples(
            docs, make_labels_df(spark, [(doc_id, 1) for doc_id in range(300)]), 10
        ).count()
        == 10
    )


def test_separates_low_quality_text_from_prose_and_scores_edge_cases(spark):
    # Simulate low-quality text by inserting symbols between words.
    rows = [
        (n, generate_text(n, 30 + n).replace(" ", " " if n % 2 else "### "))
        for n in range(120)
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    model = train_quality_model(
        docs,
        make_labels_df(spark, [*((n, n % 2) for n in range(80)), (900, 0), (905, 1)]),
    )
    actual = collect_tuples(score_quality(docs, model))
    assert len(actual) == docs.count() and all(0 < score < 1 for _, score in actual)
    scores = dict(actual)
    assert all(round(scores[doc_id]) == doc_id % 2 for doc_id in range(80, 120))
    assert scores[900] == scores[901] == scores[902]


def test_empty_documents_or_labels(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert collect_tuples(score_quality(documents(spark, []), model)) == []
    assert collect_tuples(score_quality(documents(spark, [(1, "text")]), model)) == [
        (1, 0.5)
    ]
