from datetime import UTC, date, datetime, timedelta

from cityflow.functions import calendar, labels, literal, numbers, parsing
from tests.support import INF, NAN, at, make_df, collect_tuples


def evaluate(spark, dtype, values, *columns):
    df = make_df(spark, f"place int, x {dtype}", enumerate(values))
    aliased_cols = (column.alias(f"result_{i}") for i, column in enumerate(columns))
    results = [
        row[1:] for row in collect_tuples(df.select("place", *aliased_cols), "place")
    ]
    return results if len(columns) > 1 else [value for (value,) in results]


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        "12": 12,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5,
        "9.5000e+01": 95,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "-",
        ".",
        "12,5",
        "45 km/h",
        "1.0d",
        "2f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1 2",
        "١",
    ]
    results = evaluate(
        spark, "string", [*valid_cases, *invalid_inputs], parsing.parse_number("x")
    )
    assert results == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_timestamp_accepts_iso_formats_and_defaults_to_utc(spark):
    iso_strings = [
        "2025-03-31T10:00",
        "2025-03-31 10:00:00",
        "2025-03-31T10:00Z",
        "2025-03-31T12:00+02:00",
        "2025-03-31T12:00:00+0200",
        "2025-03-31 12:00:00.000+02",
        "2025-03-31T04:30:00-05:30",
    ]
    assert evaluate(spark, "string", iso_strings, parsing.parse_timestamp("x")) == [
        at(10)
    ] * len(iso_strings)


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-03-31",
        "2025-02-30T10:00",
        "2025-03-31T24:00",
        "2025-03-31T10:00 CET",
        "now",
    ]
    assert evaluate(spark, "string", invalid_inputs, parsing.parse_timestamp("x")) == [
        None
    ] * len(invalid_inputs)


def test_categories_are_lowercased_and_trimmed(spark):
    texts = [
        "freeFlow",
        "\xa0Heavy\t",
        "FERMÉ\u3000",
        " free flow\n",
        " ",
        "",
        "~x ",
        None,
    ]
    expected = ["freeflow", "heavy", "fermé", "free flow", "", "", "~x", None]
    assert evaluate(spark, "string", texts, parsing.category("x")) == expected


def test_nan_and_infinities_become_null(spark):
    assert evaluate(
        spark, "double", [-2.0, NAN, INF, -INF, None], numbers.finite_or_null("x")
    ) == [-2, None, None, None, None]


def test_clip_preserves_nulls_and_exceeds_is_strict(spark):
    results = evaluate(
        spark,
        "double",
        [-1.0, 25.0, 101.0, None],
        numbers.clip("x", 0, 100),
        numbers.exceeds("x", 25),
    )
    assert results == [(0, False), (25, False), (100, True), (None, False)]


def test_calendar_functions_use_utc(spark):
    timestamps = [at(step * 7.3) for step in range(-30, 30)] + [
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    ]
    extractors = (
        calendar.floor_hour,
        calendar.utc_date,
        calendar.hour_of_day,
        calendar.day_of_week,
        calendar.month_of_year,
    )
    assert evaluate(
        spark,
        "timestamp",
        timestamps,
        *(extract("x") for extract in (*extractors, calendar.day_name)),
    ) == [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date(),
            ts.hour,
            ts.weekday(),
            ts.month,
            f"{ts:%A}",
        )
        for ts in timestamps
    ]


def test_date_range_includes_full_start_and_end_days(spark):
    one_microsecond = timedelta(microseconds=1)
    in_range = calendar.within_dates("x", date(2025, 3, 31), date(2025, 4, 1))
    timestamps = [at(0) - one_microsecond, at(0), at(48) - one_microsecond, at(48)]
    assert evaluate(spark, "timestamp", timestamps, in_range) == [
        False,
        True,
        True,
        False,
    ]


def test_risk_level_and_label_differ_only_at_thresholds(spark):
    scores = [0.0, 35.0, 35.1, 65.0, 65.1, None]
    assert evaluate(
        spark, "double", scores, labels.risk_level("x"), labels.risk_label("x")
    ) == [
        ("normal", "normal"),
        ("normal", "watch"),
        ("watch", "watch"),
        ("watch", "critical"),
        ("critical", "critical"),
        (None, None),
    ]


def test_no2_health_bands(spark):
    bands = evaluate(
        spark, "double", [-1.0, 10.0, 25.0, 40.0, 40.1, None], labels.no2_band("x")
    )
    assert bands == ["good", "moderate", "high", "high", "very_high", None]


def test_sql_literals_round_trip(spark):
    values = ("d'appui \\ \n\"", 0.1, -1e-300, 7)
    assert (
        tuple(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
