"""Check scores against hand-computed values and approximations against exact results."""

import pytest

from cityflow.plans import traffic
from cityflow.plans.catalog import render_sql
from cityflow.risk.pressure import current_situation, scored_history
from cityflow.schema import MEASURES
from cityflow.traffic.cleaning import clean_readings
from cityflow.traffic.scores import reading_scores
from cityflow.traffic.summaries import approx_distinct_routes
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_df,
    records,
    run_sql,
    collect_tuples,
)


def reading(reading_id, site, hour, **overrides):
    defaults = {
        "route": "Ring",
        "avg_speed": 50.0,
        "max_speed": 50.0,
        "travel_time": 10.0,
        "status": "freeFlow",
    }
    return (
        {
            "reading_id": reading_id,
            "site_id": site,
            "obs_ts": at(hour),
            "ingested_at": at(hour),
        }
        | defaults
        | overrides
    )


def make_env_hour(site, hour, level):
    return dict.fromkeys(MEASURES, float(level)) | {
        "site_id": site,
        "obs_ts": at(hour),
        "precipitation": 0.0,
    }


def test_reading_scores(spark):
    rows = [
        reading(1, 1, 0, avg_speed=80.0),
        reading(2, 1, 0, avg_speed=-5.0, status=" CONGESTED", travel_time=50.0),
        reading(3, 1, 0, avg_speed=25.0, status="heavy", travel_time=NAN),
        reading(4, 2, 0, max_speed=0.0, status="closed", travel_time=None),
        reading(5, 1, 0, obs_ts=None, travel_time=900.0),
    ]
    scores_df = reading_scores(make_df(spark, "traffic_readings", rows + rows[:1] * 5))
    assert collect_tuples(scores_df.select("reading_id", "score"), "reading_id") == [
        (1, 0),
        (2, 100),
        (3, 57.5),
        (4, 17.5),
    ]


def test_scoring_selects_real_recent_or_proxy_traffic_source(spark):
    hours_df = make_df(
        spark,
        "env_hours",
        [
            make_env_hour(s, h, level)
            for s in (1, 2, 3)
            for h, level in ((6.5, 10), (7, 20))
        ],
    )
    readings_df = make_df(
        spark,
        "traffic_readings",
        [
            reading(1, 1, 6.2, status="congested"),
            reading(2, 2, 40),
            reading(3, 2, 50, status="heavy"),
        ],
    )
    history_df = scored_history(hours_df, readings_df)
    rows = records(history_df, "site_id", "obs_ts")
    assert [
        (row["traffic_source"], row["traffic_score"], row["pollution_score"])
        for row in rows
    ] == [
        ("real", 50, 0),
        ("proxy", 70, 100),
        ("recent", 32.5, 0),
        ("recent", 32.5, 100),
        ("proxy", 8, 0),
        ("proxy", 70, 100),
    ]
    assert [row["pressure_score"] for row in rows[:2]] == pytest.approx([19, 88.6])
    assert_same_rows(
        current_situation(hours_df, readings_df),
        history_df.where("pollution_score = 100"),
    )


def test_cleaning_is_idempotent(spark, odd_dir):
    clean_df = traffic.traffic_clean(spark, odd_dir)
    assert_same_rows(clean_readings(clean_df), clean_df)


def test_empty_status_filter_keeps_all_readings(spark, odd_dir):
    scored_df = traffic.traffic_status_filtered_score(spark, odd_dir, statuses=[])
    expected_df = traffic.traffic_kpis(spark, odd_dir).selectExpr(
        "site_id", "readings AS selected_readings"
    )
    assert_same_rows(scored_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approximate_aggregates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clean_pdf = run_sql(render_sql("traffic_clean"), data_dir).to_pandas()

    with_route_pdf = clean_pdf[clean_pdf.route.notna()]
    by_day = dict(list(with_route_pdf.groupby(with_route_pdf.obs_ts.dt.date))) | {
        None: with_route_pdf
    }
    estimates = collect_tuples(traffic.approx_routes_observed(spark, data_dir))
    assert {day: reading_count for day, reading_count, _ in estimates} == {
        day: len(day_pdf) for day, day_pdf in by_day.items()
    }
    for day, _, route_count in estimates:
        assert route_count == pytest.approx(
            len(set(zip(by_day[day].site_id, by_day[day].route))), rel=0.05, abs=3
        )

    by_site = dict(list(clean_pdf.groupby("site_id"))) | {None: clean_pdf}
    medians = collect_tuples(traffic.approx_traffic_medians(spark, data_dir))
    assert len(medians) == 2 * len(by_site)
    for site, measure, count, median in medians:
        values = by_site[site][measure]
        assert count == len(values)
        assert max((values < median).mean(), (values > median).mean()) <= 0.51


def test_high_cardinality_route_estimates_ignore_order_and_duplicates(spark):
    routes_df = spark.range(300_000).selectExpr(
        "id % 50 AS site_id", "string(id) AS route", "timestamp_seconds(0) AS obs_ts"
    )
    duplicated_df = routes_df.union(routes_df.where("site_id < 9")).repartition(3)
    baseline, with_duplicates = (
        collect_tuples(approx_distinct_routes(df).drop("readings"), "obs_date")
        for df in (routes_df, duplicated_df)
    )
    assert baseline == with_duplicates
    assert baseline[0][1] == pytest.approx(300_000, rel=0.05)
