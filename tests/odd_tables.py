"""Generate small landing tables full of data quality issues. All data, including the corrupted text, is synthetic.

Site 1 holds about half of the rows. Site 2's traffic starts long after its environment data ends, site 3 has
stuck and dead sensors, site 4 has no traffic, site 5 has no hourly environment data, site 6 has no data at all,
and site 7 is missing from the sites table.
"""

import csv
import io
import json
import random
from datetime import timedelta, timezone
from pathlib import Path

from cityflow.schema import AIR_MEASURES, MEASURES, READING_NUMBERS, WEATHER_MEASURES
from cityflow.sources.traffic_fields import (
    DISPLAY_NAMES,
    FEED_NAMES,
    MOJIBAKE_NAMES,
    LOADER_NAMES,
)
from tests.support import INF, NAN, at, write_table

SITES = (1, 1, 1, 1, 2, 3, 5, 7)
ROUTES = (
    None,
    "",
    " ",
    "Ring",
    "Ring",
    "Ring",
    "ring",
    " Ring",
    'A, "B" \\',
    "Up\ndown",
    "Cr\r\nlf",
    "É",
    "E\u0301",
)
STATUSES = (
    "freeFlow",
    "freeflow",
    "HEAVY",
    "\u00a0heavy\t",
    "congested\n",
    "Unknown",
    None,
)
BAD_STATUSES = ("FERMÉ", " ", "3")
CLASSES = ("Réseau national", "Réseau d'appui", "réseau national", "", None)
BAD_NUMBERS = (None, "", "12,5", "45 km/h", "1.0d", "NaN", "inf", "1e999", "0x10")
BAD_TIMES = (None, "", "soon", "2025-02-30T10:00:00", "2025-04-01", "2025-04-01T25:00")
BAD_BODIES = (
    None,
    "",
    "<html></html>",
    "[]",
    "null",
    '{"error": true}',
    '{"records": 3, "hourly": []}',
    "{} x",
)
MODELS = (
    "boosted_trees",
    "leafwise_boosting",
    "ordered_boosting",
    "random_forest",
    "ridge",
    "neural_network",
)


class _FaultInjector(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def double(self, value, fault_rate=0.06):
        return (
            self.choice((None, NAN, INF, -INF))
            if self.chance(fault_rate)
            else float(value)
        )

    def number_text(self, value):
        return self.choice(
            BAD_NUMBERS
            if self.chance(0.06)
            else (str(value), f" {value} ", f"{value:e}")
        )

    def json_number(self, value):
        return self.number_text(value) if self.chance(0.5) else value

    def time_text(self, ts):
        local_ts = ts.astimezone(timezone(timedelta(hours=self.choice((2, -5.5)))))
        utc_strings = [
            f"{ts:%Y-%m-%d}{time_part}"
            for time_part in (f"T{ts:%H:%M}", f" {ts:%H:%M:%S}.000Z")
        ]
        valid_strings = (
            *utc_strings,
            local_ts.isoformat(),
            local_ts.isoformat(timespec="minutes"),
        )
        return self.choice(BAD_TIMES if self.chance(0.04) else valid_strings)

    def body(self, document):
        text = json.dumps(document, ensure_ascii=self.chance(0.5))
        return (
            self.choice((*BAD_BODIES, text[:-1], text[: len(text) // 2]))
            if self.chance(0.15)
            else text
        )

    def with_copies(self, rows):
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 8)
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_reading(rng, site):
    first_hour = 300 if site == 2 else 0
    return {
        "obs_ts": at(first_hour + rng.randrange(0, 90, 3) + rng.choice((0, 0.5))),
        "route": (
            rng.choice(ROUTES) if rng.chance(0.6) else f"Street {rng.randrange(20)}"
        ),
        "avg_speed": rng.choice(
            (-3, 0, 9, 130, 131, 40) if site == 1 else (0, 9, 22.5, 50, 130, 131)
        ),
        "max_speed": rng.choice((-1, 0, 30, 50, 50, 90)),
        "travel_time": 20 if site == 3 else rng.randrange(-1, 300),
        "reliability": rng.choice((-1, 0, 80, 100, 255)),
        "status": rng.choice(STATUSES + BAD_STATUSES if site in (1, 5) else STATUSES),
        "road_class": rng.choice(CLASSES),
        "latitude": 48.25,
        "longitude": -1.5,
    }


def _generate_stored_readings(rng):
    for reading_id in range(-5, 600):
        site = rng.choice(SITES)
        row = _generate_reading(rng, site)
        row |= {name: rng.double(row[name]) for name in READING_NUMBERS}
        row |= {"reading_id": reading_id, "site_id": site}
        row["ingested_at"] = row["obs_ts"] + timedelta(
            hours=rng.choice((0, 0.1, 2, 2.01, 70))
        )
        yield row | ({"obs_ts": None} if rng.chance(0.04) else {}) | (
            {"latitude": None} if site == 3 else {}
        )


def _generate_fields(rng, site, *field_mappings):
    row = _generate_reading(rng, site)
    row |= {name: rng.json_number(row[name]) for name in READING_NUMBERS} | {
        "obs_ts": rng.time_text(row["obs_ts"])
    }
    fields = {
        field: row[name]
        for mapping in field_mappings
        for name, field in mapping.items()
        if rng.chance(0.95)
    }
    latitude = row["latitude"]
    longitude = row["longitude"]
    shape = {
        "type": "LineString",
        "coordinates": [[-1.5, 48.25], [rng.choice((2, 2.0)), 48.5]],
    }
    return fields | {
        "geo_point_2d": rng.choice(
            (
                [latitude, longitude],
                {"lon": longitude, "lat": latitude},
                [],
                None,
                "here",
            )
        ),
        "geo_shape": rng.choice((shape, dict(reversed(shape.items())), None)),
    }


def _generate_traffic_responses(rng):
    for response_id in range(40):
        site = rng.choice(SITES)
        records = [
            {"fields": _generate_fields(rng, site, FEED_NAMES)}
            for _ in range(rng.randrange(12))
        ]
        if records:
            near_duplicate = records[0]["fields"] | {"trafficstatus": "Heavy"}
            records += [
                records[0],
                {"fields": near_duplicate},
                rng.choice(({}, None, 7, {"fields": None})),
            ]
        yield response_id, site, at(rng.randrange(4)), rng.body(
            {"nhits": 1, "records": records}
        )


def _generate_traffic_documents(rng):
    field_mappings = (FEED_NAMES, LOADER_NAMES, DISPLAY_NAMES, MOJIBAKE_NAMES)
    for doc_id in range(120):
        site = rng.choice(SITES)
        flat = _generate_fields(
            rng, site, rng.choice(field_mappings)
        ) | _generate_fields(rng, site, rng.choice(field_mappings))
        nested = rng.choice(
            (
                {},
                None,
                "text",
                [1],
                {"other": None},
                _generate_fields(rng, site, FEED_NAMES),
            )
        )
        yield doc_id, site, rng.body(
            flat | {"fields": nested} if rng.chance(0.6) else flat
        ) or "{}"


def _generate_traffic_files(rng):
    yield from (
        (0, 1, ""),
        (1, 1, "\ufeff"),
        (2, 1, "Date/Heure,Route"),
        (3, 1, "Route,_id\nRing,4\n"),
    )
    row_suffixes = (',5" pipe', "", ',"",', ",")
    yield 4, 1, '\n"Date/Heure",Route\n\n' + "\n".join(
        f"2025-04-01T10:00{suffix}" for suffix in row_suffixes
    )
    for file_id in range(5, 20):
        field_mapping = DISPLAY_NAMES | (MOJIBAKE_NAMES if rng.chance(0.4) else {})
        header = rng.sample([*field_mapping.values(), "_id", "Geo Shape"], 11)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            lineterminator=rng.choice(("\n", "\r\n")),
        )
        writer.writeheader()
        for row_id in range(rng.randrange(15)):
            fields = _generate_fields(rng, 1, field_mapping) | {
                "_id": row_id,
                "Geo Shape": json.dumps({"line": ["a"] * 3000}),
            }
            writer.writerows([fields] * rng.choice((1, 1, 2)))
        yield file_id, rng.choice(SITES), rng.choice(("\ufeff", "")) + buffer.getvalue()


def _generate_run_responses(rng, measures):
    for run_id in range(60):
        hours = [
            60 + run_id % 7 * 4 + rng.randrange(10)
            for _ in range(rng.choice((0, 8, 8, 8, 8, 8)))
        ]
        hourly = {"time": [rng.time_text(at(hour)) for hour in hours]}
        hourly |= {
            name: [rng.json_number(26) if rng.chance(0.1) else 26 for _ in hours]
            for name in measures
        }
        if rng.chance(0.4):
            hourly[rng.choice(list(hourly))] = rng.choice((None, None, "none", [1]))
        if rng.chance(0.92):
            yield run_id, SITES[run_id % len(SITES)], at(
                rng.randrange(0, 96, 12)
            ), rng.body({"hourly": hourly})


def _generate_measures(rng, hour):
    traffic = rng.randrange(60) + (60 if hour % 24 in (7, 8, 9, 17, 18, 19) else 0)
    return {
        "temperature_2m": rng.choice((-10, 50, *range(30))),
        "precipitation": rng.choice((0, 0, 0, 1.5, -1)),
        "wind_speed_10m": rng.randrange(7),
        "pm10": rng.choice((50, traffic / 2, traffic / 2)),
        "pm2_5": rng.choice((25, traffic / 4, traffic / 4)),
        "carbon_monoxide": 100 + traffic,
        "nitrogen_dioxide": 5 * (traffic // 12),
        "ozone": rng.randrange(-1, 90),
        "sulphur_dioxide": 1.1,
    }


def _generate_env_hours(rng):
    hours_by_site = {
        1: [step / 2 for step in range(-200, 160) if rng.chance(0.85)],
        3: range(80),
        7: [70],
    }
    hours_by_site |= {2: [*range(0, 40), 100, 130, 170, 171], 4: range(50, 90)}
    for site, site_hours in hours_by_site.items():
        for hour in site_hours:
            row = {
                name: rng.double(value, 0.02)
                for name, value in _generate_measures(rng, int(hour)).items()
            }
            sensor_faults = (
                {"pm10": None, "ozone": 0.1, "carbon_monoxide": 140.3}
                if site == 3
                else {}
            )
            yield row | sensor_faults | {"site_id": site, "obs_ts": at(hour)}


def _generate_env_documents(rng):
    for doc_id in rng.sample(range(200), 200):
        hour = rng.randrange(65, 95)
        raw_measures = {
            name: rng.number_text(value)
            for name, value in _generate_measures(rng, hour).items()
        }
        yield raw_measures | {
            "doc_id": doc_id,
            "site_id": rng.choice(SITES),
            "time_text": rng.time_text(at(hour)),
        }


def _generate_model_reports(rng):
    metric_names = ("MAE", "RMSE", "R2", "training_time_sec", "CV_Mean", "CV_Std")
    for report_id in range(40):
        values = (0,) if rng.chance(0.2) else (0, 0.5, 0.5, 2)
        report = {
            model: {
                "metrics": {
                    name: rng.json_number(rng.choice(values)) for name in metric_names
                }
                | {"CV_Std": -0.5}
            }
            for model in (*MODELS, "other")
        }
        report[rng.choice(MODELS)] = rng.choice(
            (None, {}, {"metrics": {"R2": -1, "CV_Mean": -2}})
        )
        yield report_id, rng.choice(SITES), at(report_id), rng.body(report) or "{}"


def _generate_scenario_requests(rng):
    for request_id in range(80):
        inputs = {
            name: rng.double(rng.randrange(150), 0.5)
            for name in (*MEASURES, "wind_kmh")
        }
        value_ranges = {
            "hour_of_day": range(24),
            "day_of_week": range(7),
            "month_of_year": range(1, 13),
            "rain_flag": (0, 1),
        }
        inputs |= {
            name: rng.choice(values)
            for name, values in value_ranges.items()
            if rng.chance(0.5)
        }
        yield inputs | {
            "request_id": request_id,
            "site_id": rng.choice(SITES),
            "requested_at": at(0),
        }


def write_edge_case_tables(data_dir: Path, seed: int = 11) -> None:
    rng = _FaultInjector(seed)
    weights = (None, NAN, INF, -1.0, 0.83, 1.0, 1.27, 9.0)
    tables = {
        "sites": [
            (site, rng.choice(("Twin", None)), 48.0, -1.0) for site in range(1, 7)
        ],
        "zones": [
            (
                zone,
                zone % 7 + 1,
                f"Zone {zone}",
                48.0,
                (None, -1.0, -1.5, NAN, 181.0)[zone % 5],
                rng.choice(weights),
            )
            for zone in range(50)
        ],
        "traffic_readings": rng.with_copies(list(_generate_stored_readings(rng))),
        "traffic_responses": rng.with_copies(list(_generate_traffic_responses(rng))),
        "traffic_documents": _generate_traffic_documents(rng),
        "traffic_files": _generate_traffic_files(rng),
        "weather_responses": rng.with_copies(
            list(_generate_run_responses(rng, WEATHER_MEASURES))
        ),
        "air_responses": rng.with_copies(
            list(_generate_run_responses(rng, AIR_MEASURES))
        ),
        "env_hours": _generate_env_hours(rng),
        "env_documents": _generate_env_documents(rng),
        "model_reports": _generate_model_reports(rng),
        "scenario_requests": _generate_scenario_requests(rng),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
