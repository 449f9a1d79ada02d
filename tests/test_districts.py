"""Tests for assigning each reading to the nearest district within its site."""

import math

import pytest

from cityflow.functions.geography import EARTH_RADIUS_METRES, great_circle_metres
from cityflow.traffic.districts import hourly_zone_traffic, find_nearest_zones
from tests.support import NAN, at, make_df, collect_tuples

POINTS_SCHEMA = "site_id bigint, latitude double, longitude double"
MILLIMETRE = math.degrees(0.001 / EARTH_RADIUS_METRES)


def zones(spark, *centres):
    return make_df(
        spark,
        "zones",
        [
            (zone, site, f"zone {zone}", *coords, None)
            for zone, site, *coords in centres
        ],
    )


def test_distances_are_accurate_for_millimetre_and_antipodal_pairs(spark):
    pairs_df = make_df(
        spark,
        "a double, b double, c double, d double",
        [(0, 0, MILLIMETRE, 0), (10, 20, -10, -160)],
    )
    distances = collect_tuples(
        pairs_df.select(great_circle_metres(*"abcd").alias("metres")), "metres"
    )
    assert [metres for (metres,) in distances] == pytest.approx(
        [0.001, math.pi * EARTH_RADIUS_METRES], abs=1e-6
    )


def test_nearest_zone_handles_ties_antimeridian_and_invalid_coordinates(spark):
    tied_zones = [(1, 1, 1 + 0.9 * MILLIMETRE, 0), (2, 1, -1, 0)]
    untied_zones = [(3, 2, 1 + 1.1 * MILLIMETRE, 0), (4, 2, -1, 0)]
    antimeridian_zones = [(5, 3, 0, 170), (6, 3, 0, -179)]
    invalid_zones = [(7, 4, 91, 0), (8, 4, NAN, 0), (9, 4, 0, None)]
    points_df = make_df(
        spark,
        POINTS_SCHEMA,
        [
            (1, 0, 0),
            (1, 0, 0),
            (2, 0, 0),
            (3, 0, 179),
            (3, 0, 181),
            (3, NAN, 0),
            (4, 0, 0),
        ],
    )
    nearest_df = find_nearest_zones(
        points_df,
        zones(spark, *tied_zones, *untied_zones, *antimeridian_zones, *invalid_zones),
    )
    assert collect_tuples(nearest_df.select("site_id", "zone_id"), "site_id") == [
        (1, 1),
        (2, 4),
        (3, 6),
    ]


def test_readings_without_coordinates_only_affect_bounds_and_duplicates_count_once(
    spark,
):
    base_row = {
        "site_id": 1,
        "obs_ts": at(8.5),
        "avg_speed": 50.0,
        "max_speed": 100.0,
        "status": " Congested",
    }
    located_row = base_row | {
        "reading_id": 1,
        "route": "A",
        "travel_time": 20.0,
        "latitude": 0.0,
        "longitude": 0.0,
    }
    unlocated_rows = [
        base_row | {"reading_id": seconds, "travel_time": float(seconds)}
        for seconds in (10, 30)
    ]
    readings_df = make_df(
        spark, "traffic_readings", [located_row, located_row, *unlocated_rows]
    )
    zone_traffic_df = hourly_zone_traffic(readings_df, zones(spark, (7, 1, 40, 40)))
    assert collect_tuples(zone_traffic_df) == [
        (7, 1, "zone 7", at(8), 1, 50 + 17.5 + 7.5, 50.0, 1)
    ]
