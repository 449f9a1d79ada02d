"""Tests that compare query results on small inputs with hand-calculated values."""

import json
from datetime import date

import pytest

from cityflow.plans import environment, jobs, learning, risk, streams, traffic
from cityflow.risk import decisions, history, maps
from cityflow.schema import MEASURES, TABLE_SCHEMAS
from tests.support import (
    NAN,
    at,
    make_feed_response,
    make_df,
    collect_tuples,
    write_table,
)

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)


def reading(reading_id, site_id, obs_hour, route, speed, status, **overrides):
    defaults = {
        "max_speed": 100.0,
        "travel_time": 60.0,
        "road_class": "Réseau national",
        "ingested_at": at(20),
    }
    fields = {
        "reading_id": reading_id,
        "site_id": site_id,
        "obs_ts": at(obs_hour),
        "route": route,
        "avg_speed": speed,
    }
    return defaults | fields | {"status": status} | overrides


def hour(site_id, obs_hour, **measures):
    return (
        {"site_id": site_id, "obs_ts": at(obs_hour)}
        | dict.fromkeys(MEASURES, 0.0)
        | measures
    )


READINGS = [
    reading(1, 1, 8, "A", 20.0, " Congested", latitude=1.0, longitude=2.0),
    reading(1, 1, 8, "A", 20.0, " Congested", latitude=1.0, longitude=2.0),
    reading(2, 1, 12, "A", 80.0, "freeflow"),
    reading(3, 1, 12, "B", 50.0, "heavy", road_class="lane"),
    reading(4, 1, 19, None, 45.0, "heavy"),
    reading(5, 1, 13, "B", 131.0, "freeflow"),
    reading(6, 1, 13, "B", NAN, "freeflow"),
    reading(7, 2, 9, "C", -5.0, "jam"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns sorted rows. Tables default to empty, or READINGS for traffic_readings."""

    def run_query(query, columns="*", options=None, **tables):
        for name in TABLE_SCHEMAS:
            write_table(
                tmp_path,
                name,
                tables.get(name, READINGS if name == "traffic_readings" else []),
            )
        result_df = query(spark, str(tmp_path), **(options or {})).select(
            columns.split()
        )
        rows = collect_tuples(result_df, *result_df.columns)
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def test_traffic_metrics(run):
    assert run(traffic.traffic_kpis) == [
        (1, 4, 2, 48.75, 1, 1, at(8), at(19)),
        (2, 1, 1, -5, 1, 0, at(9), at(9)),
    ]
    assert run(traffic.slowest_routes) == [
        (1, "A", 1, 50, 100, 2),
        (1, "B", 2, 50, 100, 1),
        (2, "C", 1, -5, 100, 1),
    ]
    assert run(traffic.traffic_status_counts, "site_id status_rank status share") == [
        (1, 1, "heavy", 0.5),
        (1, 2, "congested", 0.25),
        (1, 3, "freeflow", 0.25),
        (2, 1, "jam", 1),
    ]
    assert run(traffic.route_rush_hour_slowdown) == [
        (1, "A", 1, 1, 20, 80, 0.25),
        (1, "B", 0, 1, None, 50, None),
        (2, "C", 1, 0, -5, None, None),
    ]


def test_status_filter(run):
    status_filter = {"statuses": ["HEAVY", "congested"]}
    assert run(traffic.traffic_kpis, "site_id readings mean_speed", status_filter) == [
        (1, 3, 38.333333)
    ]
    assert run(traffic.slowest_routes, "route mean_speed", status_filter) == [
        ("A", 20),
        ("B", 50),
    ]
    assert run(traffic.traffic_status_counts, "status share", status_filter) == [
        ("congested", 0.333333),
        ("heavy", 0.666667),
    ]


def test_approx_route_counts_include_total_even_without_routes(run):
    assert run(traffic.approx_routes_observed) == [(None, 4, 3), (MONDAY, 4, 3)]
    assert run(traffic.approx_routes_observed, traffic_readings=[READINGS[4]]) == [
        (None, 0, 0)
    ]


def test_traffic_quality(run):
    invalid = [row[:2] for row in run(traffic.traffic_category_values) if not row[-1]]
    assert invalid == [("road_class", "lane"), ("status", "jam")]
    assert [
        row
        for row in run(traffic.traffic_contract_checks, "site_id rule violations")
        if row[-1]
    ] == [
        (1, "road_class_valid", 1),
        (1, "route_present", 1),
        (2, "speed_range", 1),
        (2, "status_valid", 1),
    ]
    assert run(
        jobs.traffic_quality_report, sites=[{"site_id": site} for site in (1, 2, 3)]
    ) == [
        (1, "clean", 4, 1, 0, 0, 0, [], 0, "pass"),
        (1, "raw", 7, 1, 1, 0, 1, [], 1, "null_speed"),
        *(
            (2, stage, 1, 0, 0, 0, 1, ["jam"], 0, "speed_out_of_range")
            for stage in ("clean", "raw")
        ),
        *((3, stage, 0, 0, 0, 0, 0, [], 0, "no_rows") for stage in ("clean", "raw")),
    ]


def test_traffic_streams(run):
    assert run(streams.stream_traffic_dedup, "reading_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (7,),
    ]
    assert run(streams.stream_route_status, "route reading_id") == [
        ("A", 2),
        ("B", 3),
        ("C", 7),
    ]
    quality_rows = run(
        streams.stream_quality_monitor, "site_id total_rows late_rows verdict"
    )
    assert quality_rows == [(1, 7, 6, "null_speed"), (2, 1, 1, "speed_out_of_range")]


def test_map_falls_back_to_zones_when_no_matching_reading_has_coordinates(run):
    zones = [{"zone_id": site, "site_id": site, "weight": 1.0} for site in (1, 2)]
    tables = {"zones": zones, "env_hours": [hour(1, 8), hour(2, 9)]}
    columns = "site_id layer category"
    assert run(risk.map_layer, columns, **tables) == [
        (1, "traffic", "congested"),
        (2, "zone", "normal"),
    ]
    assert run(risk.map_layer, columns, {"statuses": ["heavy"]}, **tables) == [
        (2, "zone", "normal")
    ]


@pytest.fixture
def scored(spark):
    """Return hourly rows with a score at each risk threshold, one below both, and one null score."""
    schema = (
        "site_id bigint, obs_ts timestamp, pressure_score double, risk_level string, risk_label string, "
        "pollution_score double, traffic_score double, traffic_proxy_score double, traffic_source string, "
        "nitrogen_dioxide double, precipitation double, wind_speed_10m double"
    )
    rows = [
        (1, at(8), 65.0, "watch", "critical", 65.0, 65.0, 45.0, "real", 40.5, 0.1, 0.0),
        (2, at(10), 35.0, "normal", "watch", 16.0, 66.0, 66.0, "proxy", 40.0, 0.0, 9.0),
        (3, at(10), 34.0, "normal", "normal", 34.0, 34.0, 0.0, "recent", 1.0, 0.0, 3.0),
        (4, at(17), None, None, None, None, 50.0, 50.0, "proxy", 1.0, 0.0, 0.0),
    ]
    return make_df(spark, schema, rows)


def test_decisions(scored):
    assert collect_tuples(
        decisions.with_context(scored).select("site_id", "dominant_factor", "facts"),
        "site_id",
    ) == [
        (1, "pollution", ["no2_above_limit", "rush_hour", "rain"]),
        (2, "traffic", []),
        (3, "pollution", []),
        (4, None, ["rush_hour"]),
    ]
    actions = {
        (site, position): code
        for site, _, _, position, code in collect_tuples(
            decisions.recommend_actions(scored)
        )
    }
    assert len(actions) == 4 + 3 + 3
    assert (actions[1, 1], actions[2, 2], actions[3, 3]) == (
        "reduce_traffic",
        "keep_slow_zones",
        "dispersion_weak",
    )
    summaries = [
        row[-1] for row in collect_tuples(decisions.build_summaries(scored), "site_id")
    ]
    assert (
        summaries[1]
        == "Risk is watch at 35/100, mainly from traffic (pollution 16, proxy traffic 66)."
    )
    assert summaries[3] == "The risk score is unavailable. It is rush hour."


def test_zone_scores_daily_risk_and_proxy_accuracy(spark, scored):
    weights = [
        (1, 1.0),
        (1, 0.999),
        (1, 2.0),
        (2, 1.0),
        (2, 0.99),
        (2, None),
        (4, 1.0),
        (9, 1.0),
    ]
    zones = make_df(
        spark,
        "zones",
        [{"zone_id": n, "site_id": s, "weight": w} for n, (s, w) in enumerate(weights)],
    )
    assert [
        row[-3:-1] for row in collect_tuples(maps.zone_scores(zones, scored), "zone_id")
    ] == [
        *((65, "critical"), (64.9, "watch"), (100, "critical")),
        *((35, "watch"), (34.7, "normal"), (None, None), (None, None)),
    ]
    daily_rows = collect_tuples(
        history.daily_risk(scored.selectExpr("* EXCEPT (site_id)", "1 AS site_id"))
    )
    assert daily_rows == [(1, MONDAY, 4, 2, 1, 0, 1, 1, pytest.approx(134 / 3), 65)]
    assert collect_tuples(history.proxy_accuracy(scored)) == [(1, 1, -20, 20, 20)]


HOURS = [
    hour(1, 8, nitrogen_dioxide=50.0, temperature_2m=50.0),
    hour(1, 12, nitrogen_dioxide=10.0, temperature_2m=-10.0),
    hour(1, 24, nitrogen_dioxide=30.0, temperature_2m=None),
    hour(2, 8, nitrogen_dioxide=30.0),
]


def test_environment_quality(run):
    check_results = run(
        environment.env_contract_checks,
        "site_id rule checked_rows violations",
        env_hours=HOURS,
    )
    assert [row for row in check_results if row[-1]] == [(1, "temperature_2m", 2, 2)]
    assert run(environment.env_coverage_gaps, env_hours=HOURS) == [
        (1, at(9), at(11), 3),
        (1, at(13), at(23), 11),
    ]
    tables = {"env_hours": HOURS, "sites": [{"site_id": site} for site in (1, 2, 3)]}
    columns = "site_id env_rows gap_days state"
    other_site_rows = [(2, 1, 0, "aligned"), (3, 0, None, "no_data")]
    assert run(environment.site_data_freshness, columns, **tables) == [
        (1, 3, -1, "apart"),
        *other_site_rows,
    ]
    assert run(
        environment.site_data_freshness, columns, {"last_date": MONDAY}, **tables
    )[0] == (1, 2, 0, "aligned")


def test_pollution_patterns(run):
    assert run(environment.no2_weekly_pattern, env_hours=HOURS) == [
        (0, 8, 2, 2, 40, 10, 1),
        (0, 12, 1, 1, 10, -20, 0),
        (1, 0, 1, 1, 30, 0, 0),
    ]
    worst_sites = run(
        environment.network_worst_sites,
        "obs_date site_rank site_id mean_score",
        env_hours=HOURS,
    )
    assert worst_sites == [(MONDAY, 1, 1, 19), (MONDAY, 2, 2, 19), (TUESDAY, 1, 1, 19)]
    # Site 1 has traffic scores of 78 at 8:00 and 28.5 at 12:00. Site 2's traffic and pollution hours do not overlap.
    slopes = run(
        risk.traffic_pollution_correlation, "site_id pollutant slope", env_hours=HOURS
    )
    assert [row for row in slopes if row[1] == "nitrogen_dioxide"] == [
        (1, "nitrogen_dioxide", round(40 / 49.5, 6))
    ]


def test_date_range_filter(run):
    through_monday = {"last_date": MONDAY}
    from_tuesday = {"first_date": TUESDAY}
    assert run(
        environment.no2_rolling_trend, "no2_smoothed", from_tuesday, env_hours=HOURS[1:]
    ) == [(30,)]
    assert set(
        run(environment.pollutants_long, "obs_ts", from_tuesday, env_hours=HOURS)
    ) == {(at(24),)}
    matrix = run(
        environment.env_correlation_matrix,
        options=through_monday,
        env_hours=[*HOURS, hour(1, 30)],
    )
    assert [
        row[3:]
        for row in matrix
        if row[:3] == (1, "nitrogen_dioxide", "temperature_2m")
    ] == [(2, 1)]


def test_forecast_runs_update_stored_rows(run):
    forecasts = [(1, 0, {0: 1.0, 30: 5.0}), (2, 48, {0: 1.0, 30: 3.0, 31: 0.0})]
    tables = {
        "weather_responses": [make_feed_response(*forecast) for forecast in forecasts],
        "air_responses": [
            make_feed_response(run_id, fetch_hour, values, "other")
            for run_id, fetch_hour, values in forecasts
        ],
        "env_hours": [hour(1, 0, temperature_2m=1.0), hour(1, 1), hour(2, 0)],
    }
    assert run(environment.env_upsert_counts, **tables) == [
        (1, 1, 1, 0, 1, 3),
        (2, 1, 1, 1, 1, 4),
    ]
    assert run(environment.env_forecast_errors, **tables) == [
        ("temperature_2m", 1, 1, 2, 2)
    ]
    reloaded = run(
        jobs.env_replace_job, "site_id obs_ts temperature_2m run_id", **tables
    )
    assert reloaded == [
        (1, at(0), 1, 2),
        (1, at(30), 3, 2),
        (1, at(31), 0, 2),
        (2, at(0), 0, None),
    ]


def test_drift_requires_mean_shift_above_20_percent(run):
    levels = [(1, 0, 10.0), (1, 48, 14.0), (2, 0, 10.0), (2, 48, 15.0)]
    env_rows = [hour(site, obs_hour, ozone=ozone) for site, obs_hour, ozone in levels]
    assert run(learning.drift_alerts, env_hours=env_rows) == [
        (2, "ozone", "mean_shift", 10, 12.5, 25)
    ]
    statuses = [
        row[-1]
        for row in run(
            learning.drift_daily_history, "site_id run_date status", env_hours=env_rows
        )
    ]
    assert statuses == [
        "REFERENCE_CREATED",
        "OK",
        "REFERENCE_CREATED",
        "DRIFT_DETECTED",
    ]


def test_model_metrics_are_normalized_against_worst_in_report(run):
    ridge = {"MAE": 1, "RMSE": 2, "R2": 0.5, "CV_Mean": -0.2, "training_time_sec": 1}
    forest = {"MAE": 4, "RMSE": 4, "R2": 0.5, "CV_Mean": 0.3, "training_time_sec": 10}
    body = json.dumps(
        {
            "ridge": {"metrics": ridge},
            "random_forest": {"metrics": forest},
            "boosted_trees": None,
        }
    )
    assert run(
        learning.model_criteria_profile, model_reports=[(1, 1, at(0), body)]
    ) == [
        (1, "random_forest", 0.5, 0, 0, 0.3, 0),
        (1, "ridge", 0.5, 0.75, 0.5, 0, 0.9),
    ]
