"""Compare the generic operators with plain Python references on series of heavily skewed sizes."""

import random
import statistics
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from cityflow.operators import merging, ranking, scaling, series
from cityflow.operators.statistics import correlation_matrix, profile_columns
from tests.support import at, make_df, records, collect_tuples

SERIES_SCHEMA = "site bigint, ts timestamp, x double"
PERIODS = pytest.mark.parametrize("period", [3600, 5 * 3600, 10**8])


def make_irregular_series(seed):
    rng = random.Random(seed)
    return [
        (
            site,
            at(step / 4),
            None if rng.random() < 0.3 else float(rng.randrange(-50, 50)),
        )
        for site, size in {1: 300, 2: 25, 3: 2, 4: 1}.items()
        for step in sorted(rng.sample(range(-400, 400), size))
    ]


def group_by_site(rows):
    return {
        site: list(site_rows) for site, site_rows in groupby(rows, lambda row: row[0])
    }


@PERIODS
@pytest.mark.parametrize("width", [1, 3, 6])
def test_rolling_mean_spans_period_boundaries(spark, period, width):
    rows = make_irregular_series(1)
    windows = [
        site_rows[max(0, end - width) : end]
        for site_rows in group_by_site(rows).values()
        for end in range(1, len(site_rows) + 1)
    ]
    values = [[x for _, _, x in window if x is not None] for window in windows]
    result_df = series.rolling_mean(
        make_df(spark, SERIES_SCHEMA, rows), "x", ["site"], "ts", width, "mean", period
    )
    assert [row["mean"] for row in records(result_df, "site", "ts")] == [
        sum(v) / len(v) if v else None for v in values
    ]


@PERIODS
def test_running_total(spark, period):
    rows = [row for row in make_irregular_series(2) if row[2] is not None]
    expected = [
        total
        for site_rows in group_by_site(rows).values()
        for total in accumulate(x for _, _, x in site_rows)
    ]
    result_df = series.running_total(
        make_df(spark, SERIES_SCHEMA, rows), "x", ["site"], ["ts"], "total", period
    )
    assert [row["total"] for row in records(result_df, "site", "ts")] == expected


@PERIODS
def test_asof_join_matches_latest_row_with_unbounded_lookback(spark, period):
    left = make_irregular_series(3)
    right = make_irregular_series(4)[::9] + [(9, at(0), 1.0), (2, None, 1.0)]

    def find_latest_match(site, ts):
        return max(
            ((t, x) for s, t, x in right if s == site and t and t <= ts),
            default=(None, None),
        )

    right_df = make_df(spark, "site bigint, since timestamp, y double", right)
    result_df = series.asof_join(
        make_df(spark, SERIES_SCHEMA, left), right_df, ["site"], "ts", "since", period
    )
    assert collect_tuples(result_df, "site", "ts") == [
        (site, ts, x, *find_latest_match(site, ts)) for site, ts, x in left
    ]


@PERIODS
def test_sessions_span_period_boundaries(spark, period):
    rows = [(site, ts, x or 0.0) for site, ts, x in make_irregular_series(5)]
    expected = []
    for site, ts, x in rows:
        if (
            expected
            and expected[-1][0] == site
            and ts - expected[-1][2] <= timedelta(hours=1)
        ):
            _, start, _, count, peak = expected.pop()
            expected.append((site, start, ts, count + 1, max(peak, x)))
        else:
            expected.append((site, ts, ts, 1, x))
    result_df = series.sessionize(
        make_df(spark, SERIES_SCHEMA, rows), ["site"], "ts", 3600, {"peak": "x"}, period
    )
    assert collect_tuples(result_df, "site", "start_ts") == expected


def test_first_last_and_top_per_group_return_whole_rows(spark):
    df = make_df(
        spark,
        "key string, id int, x double",
        [("a", 2, 5.0), ("a", 1, None), ("a", 3, 1.0), (None, 4, 2.0)],
    )
    assert collect_tuples(ranking.first_per_group(df, ["key"], ["id"]), "id") == [
        ("a", 1, None),
        (None, 4, 2),
    ]
    assert collect_tuples(ranking.last_per_group(df, ["key"], ["id"]), "id") == [
        ("a", 3, 1),
        (None, 4, 2),
    ]
    top_df = ranking.top_per_group(df, ["key"], [F.desc("id")], 2, "rank")
    assert collect_tuples(top_df.select("id", "rank"), "id") == [(2, 2), (3, 1), (4, 1)]


def test_scaling_returns_zero_for_constant_or_all_null_groups(spark):
    values = [
        (1, 2.0),
        (1, 6.0),
        (1, None),
        (2, 0.1),
        (2, 0.1),
        (2, 0.1),
        (2, None),
        (3, None),
    ]
    df = make_df(
        spark,
        "id int, site int, x double",
        [(row_id, *row) for row_id, row in enumerate(values)],
    )
    for scale, expected in (
        (scaling.min_max_scale, [0, 1, None]),
        (scaling.standardize, [-1, 1, None]),
    ):
        assert [
            row["x"] for row in records(scale(df, ["x"], ["site"]), "id")
        ] == expected + [0] * 5


def test_profile_handles_constant_single_and_missing_values(spark):
    df = make_df(
        spark,
        "a double, b double, c double",
        [(0.1, 4.0, None)] + [(0.1, None, None)] * 6,
    ).repartition(3)
    stats_df = profile_columns(df, ["a", "b", "c"]).select(
        "variable", "std_value", "max_value", "null_count"
    )
    assert collect_tuples(stats_df, "variable") == [
        ("a", 0, 0.1, 0),
        ("b", None, 4, 6),
        ("c", None, None, 7),
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    values = [
        (1.0, 6.0, 0.3),
        (2.0, 4.0, 0.3),
        (3.0, 2.0, 0.3),
        (9.0, None, None),
        (None, 1.0, 8.0),
    ]
    matrix_df = correlation_matrix(
        make_df(spark, "a double, b double, c double", values), ["a", "b", "c"]
    )
    cells = {x + y: (count, r) for x, y, count, r in collect_tuples(matrix_df)}
    assert len(cells) == 9
    assert cells["ab"] == cells["ba"] == (3, pytest.approx(-1))
    assert (cells["ac"], cells["cc"]) == ((3, None), (4, 1))


def test_new_rows_uses_null_safe_key_comparison(spark):
    existing_df = make_df(
        spark, "id int, route string", [(1, None), (1, None), (2, "a")]
    )
    incoming_df = make_df(
        spark, "id int, route string", [(1, None), (2, None), (2, "A"), (2, "a")]
    )
    assert collect_tuples(
        merging.new_rows(incoming_df, existing_df, ["id", "route"]), "route"
    ) == [(2, None), (2, "A")]


def test_upsert_sets_only_provided_columns(spark):
    existing_df = make_df(
        spark,
        "id int, a double, b double, c double",
        [(key, 1.0, 2.0, 3.0) for key in range(4)],
    )
    revisions_df = make_df(
        spark,
        "id int, a double, b double, b_given boolean",
        [
            (1, 1.0, 9.0, False),
            (2, None, 2.0, True),
            (3, 1.0, None, True),
            (4, 5.0, 9.0, False),
        ],
    )
    assert collect_tuples(merging.upsert(existing_df, revisions_df, ["id"]), "id") == [
        (0, 1, 2, 3, None),
        (1, 1, 2, 3, "unchanged"),
        (2, None, 2, 3, "updated"),
        (3, 1, None, 3, "updated"),
        (4, 5, None, None, "inserted"),
    ]


def test_collapse_revisions_keeps_latest_provided_value(spark):
    history = [
        (1, 1, 5.0, True),
        (1, 2, None, True),
        (1, 3, 7.0, False),
        (2, 1, 4.0, True),
        (2, 2, None, False),
    ]
    revisions_df = make_df(spark, "id int, run int, a double, a_given boolean", history)
    collapsed_df = merging.collapse_revisions(revisions_df, ["id"], ["run"], ["a"])
    assert collect_tuples(collapsed_df, "id") == [(1, None, True), (2, 4, True)]
