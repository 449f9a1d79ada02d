"""Compare the learners with brute-force reference implementations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from cityflow.learning.blocks import uniform
from cityflow.learning.dataset import select_subset_rows
from cityflow.learning.evaluation import measure
from cityflow.plans import learning
from cityflow.schema import FEATURES, MODEL_VARIABLES, TARGET
from tests.support import at, make_df, records, collect_tuples


@pytest.fixture(scope="module")
def sample(spark):
    """Return a DataFrame and matching arrays, with feature cardinality low enough that every split is a candidate."""
    rng = np.random.default_rng(3)
    x = rng.integers(-5, 15, (len(FEATURES), 600)).astype(float)
    x[4] = 1
    y = 30 + 2 * x[0] + x[1] * (x[2] > 4) - np.abs(x[5]) + rng.normal(size=600)
    schema = "site_id bigint, obs_ts timestamp, " + ", ".join(
        f"{name} double" for name in MODEL_VARIABLES
    )
    return (
        make_df(spark, schema, [(i % 3, at(i), *x[:, i], y[i]) for i in range(600)]),
        x,
        y,
    )


def _leaf_score(residuals, mask, l2):
    return residuals[mask].sum() ** 2 / (mask.sum() + l2) if mask.any() else 0


def _split_gain(residuals, mask, right_mask, l2):
    return (
        _leaf_score(residuals, mask & right_mask, l2)
        + _leaf_score(residuals, mask & ~right_mask, l2)
        - _leaf_score(residuals, mask, l2)
    )


def _all_splits(x):
    return [
        feature > threshold for feature in x for threshold in np.unique(feature)[:-1]
    ]


def _to_arrays(df):
    table = select_subset_rows(df, ["true"]).toArrow()
    x = np.stack([table[name].to_numpy() for name in FEATURES])
    return x, table[TARGET].to_numpy(), table["draw"].to_numpy().view(np.uint64)


def _best_first_leaves(x, residuals, sample_mask, booster):
    leaves = [(sample_mask, 0)]
    while len(leaves) < (booster.max_leaves or 2**booster.depth):
        candidates = [
            (
                _split_gain(residuals, mask, right_mask, booster.l2),
                leaf_index,
                right_mask,
            )
            for leaf_index, (mask, depth) in enumerate(leaves)
            for right_mask in _all_splits(x)
            if depth < booster.depth
            and min((mask & right_mask).sum(), (mask & ~right_mask).sum())
            >= booster.min_leaf_rows
        ]
        gain, leaf_index, right_mask = max(
            candidates, key=lambda candidate: candidate[0], default=(0, 0, 0)
        )
        if gain <= 0:
            break
        mask, depth = leaves.pop(leaf_index)
        leaves += [(mask & right_mask, depth + 1), (mask & ~right_mask, depth + 1)]
    return [mask for mask, _ in leaves]


def _fit_reference_ridge(train_pdf):
    """Fit ridge by least squares on a penalty-augmented matrix. Return standardised coefficients and a predictor."""
    x = train_pdf[list(FEATURES)].to_numpy(float)
    y = train_pdf[TARGET].to_numpy()
    stddevs = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    augmented_x = np.vstack([(x - x.mean(axis=0)) / stddevs, np.eye(len(FEATURES))])
    coefficients = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(len(FEATURES)))
    )[0]
    slopes = coefficients / stddevs
    return (
        coefficients,
        lambda pdf: y.mean()
        + (pdf[list(FEATURES)].to_numpy(float) - x.mean(axis=0)) @ slopes,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_ridge_matches_least_squares_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    input_pdf = pd.DataFrame(
        records(learning.model_input_rows(spark, data_dir), "obs_ts", "site_id")
    )

    expected = {
        (site, term, len(site_pdf)): value
        for site, site_pdf in input_pdf.groupby("site_id")
        for term, value in (
            *zip(FEATURES, _fit_reference_ridge(site_pdf)[0]),
            ("intercept", site_pdf[TARGET].mean()),
        )
    }
    models = collect_tuples(learning.no2_site_ridge_models(spark, data_dir))
    assert {
        (site, term, count): value for site, term, value, count in models
    } == pytest.approx(expected, abs=1e-8)

    folds = []
    for fold_number, test_index in enumerate(np.array_split(input_pdf.index, 5), 1):
        test_pdf = input_pdf.loc[test_index]
        errors = (
            _fit_reference_ridge(input_pdf.drop(test_index))[1](test_pdf)
            - test_pdf[TARGET]
        )
        r2 = 1 - (errors**2).mean() / test_pdf[TARGET].var(ddof=0)
        folds.append(
            (
                fold_number,
                len(input_pdf) - len(test_pdf),
                len(test_pdf),
                errors.abs().mean(),
                (errors**2).mean() ** 0.5,
                r2,
            )
        )
    scores = np.array([fold[-1] for fold in folds])
    assert collect_tuples(
        learning.no2_ridge_cross_validation(spark, data_dir), "fold"
    ) == [
        pytest.approx((*fold, scores.mean(), scores.std()), rel=1e-8) for fold in folds
    ]
