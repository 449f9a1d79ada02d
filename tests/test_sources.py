"""Source parsing tests. All payloads and files, including the malformed ones, are synthetic."""

import csv
import io
import json
import math
import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from cityflow.plans import learning, traffic
from cityflow.schema import READING_NUMBERS
from cityflow.sources.bodies import parse_json_body
from cityflow.sources.tables import read_hours_with_fallback, read_table
from cityflow.sources.traffic_csv import parse_csv_readings, read_files
from cityflow.sources.traffic_fields import DISPLAY_NAMES, MOJIBAKE_NAMES
from cityflow.sources.traffic_json import (
    parse_document_readings,
    parse_response_records,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    write_table,
)


def _parse_number(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def _parse_timestamp(text):
    try:
        parsed = (
            datetime.fromisoformat(text) if re.search(r"\d[T ]\d", text or "") else None
        )
    except ValueError:
        return None
    return parsed and (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def _read_with_csv_module(file):
    header, *lines = [
        *filter(
            None, csv.reader(io.StringIO(file["csv_text"].lstrip("\ufeff"), newline=""))
        ),
        [],
    ]
    for line in lines:
        fields = dict(zip(header, line)) if len(line) == len(header) else {}
        header_labels = DISPLAY_NAMES | {"source_id": "_id"}
        row = {
            name: fields.get(label) or fields.get(MOJIBAKE_NAMES.get(name)) or None
            for name, label in header_labels.items()
        }
        if obs_ts := _parse_timestamp(row["obs_ts"]):
            yield file | row | {"obs_ts": obs_ts} | {
                name: _parse_number(row[name]) for name in READING_NUMBERS
            }


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_csv_import_matches_stdlib_csv_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = pq.read_table(f"{data_dir}/traffic_files.parquet").to_pylist()
    expected = make_arrow_table(
        "file_id bigint, site_id bigint, obs_ts timestamp, route string, avg_speed double, max_speed double, "
        "travel_time double, reliability double, status string, road_class string, latitude double, "
        "longitude double, source_id string",
        [row for file in files for row in _read_with_csv_module(file)],
    )
    assert_same_rows(traffic.traffic_csv_import(spark, data_dir), expected)


def test_reads_csv_file_with_large_quoted_field(spark, tmp_path):
    route = 'a "b",\n' * 50_000
    text = 'Route,Date/Heure\r\n"' + route.replace('"', '""') + '",2025-03-31T01:00\r\n'
    (tmp_path / "hand-off.csv").write_bytes(text.encode("utf-8-sig"))
    assert collect_tuples(
        parse_csv_readings(read_files(spark, str(tmp_path))).select("obs_ts", "route")
    ) == [(at(1), route)]


def test_parses_one_record_per_response_element(spark):
    elements = [
        {
            "fields": {
                "geo_point_2d": [48.5, "-1"],
                "traveltime": " 7 ",
                "geo_shape": {"b": 1, "a": [2]},
            }
        },
        {},
        {"fields": {"geo_point_2d": {"lon": 2}, "TravelTime": 7, "geo_shape": None}},
    ]
    body = json.dumps({"records": elements})
    responses_df = make_df(
        spark, "traffic_responses", [(1, 1, at(0), body), (2, 1, at(0), body[:-1])]
    )
    parsed_df = parse_response_records(responses_df).select(
        "position", "latitude", "longitude", "travel_time", "geo_shape"
    )
    assert collect_tuples(parsed_df, "position") == [
        (0, 48.5, -1, 7, '{"a":[2],"b":1}'),
        (1, None, None, None, None),
        (2, None, 2, None, None),
    ]


def test_document_parser_uses_one_nesting_level_and_first_non_null_alias(spark):
    flat = {
        "denomination": None,
        "route": "flat",
        "traveltime": "n/a",
        "travel_time_s": 5,
        "latitude": 3,
    }
    bodies = [
        flat,
        flat | {"fields": {}},
        flat | {"fields": {"Route": "nested"}},
        [flat],
    ]
    documents_df = make_df(
        spark,
        "traffic_documents",
        [(doc_id, 1, json.dumps(body)) for doc_id, body in enumerate(bodies)],
    )
    assert collect_tuples(
        parse_document_readings(documents_df).select(
            "doc_id", "route", "travel_time", "latitude"
        ),
        "doc_id",
    ) == [
        (0, "flat", None, 3),
        (1, "flat", None, 3),
        (2, "nested", None, None),
        (3, None, None, None),
    ]


def test_csv_fallback_produces_same_model_input(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "env_hours").write.csv(
        str(tmp_path / "env_hours.csv"), header=True
    )
    assert [
        read_hours_with_fallback(spark, data_dir)[1]
        for data_dir in (odd_dir, str(tmp_path))
    ] == ["table", "csv"]
    assert_same_rows(
        learning.model_input_rows(spark, str(tmp_path)),
        learning.model_input_rows(spark, odd_dir),
    )


def test_corrupt_table_falls_back_to_csv(spark, odd_dir, tmp_path):
    hours_df = read_table(spark, odd_dir, "env_hours")
    hours_df.write.csv(str(tmp_path / "env_hours.csv"), header=True)
    # Simulate a corrupt Parquet file.
    (tmp_path / "env_hours.parquet").write_bytes(b"not a Parquet file")
    fallback_df, source = read_hours_with_fallback(spark, str(tmp_path))
    assert (source, fallback_df.count()) == ("csv", hours_df.count())


@pytest.mark.parametrize(
    "schema", ["struct<a: array<string>>", "struct<a: struct<b: string>>", "variant"]
)
def test_rejects_json_body_with_trailing_content(spark, schema):
    # The malformed bodies are synthetic. The second schema does not match them, which triggers the fallback parser.
    suffixes = [
        ",{}",
        "]}",
        "]} <html>",
        "}",
        " x",
        '],"end":0}',
        '],"more":[{}',
        '],"bodies":[{}',
    ]
    bodies = [(f' {{"a": ["]"]}}{suffix}',) for suffix in ("", "\n", *suffixes)]
    parsed_df = parse_json_body(
        make_df(spark, "body string", [*bodies, ("",), (None,)]), schema
    )
    assert (
        collect_tuples(parsed_df.filter("document IS NOT NULL").select("body"), "body")
        == bodies[:2]
    )


def test_parsing_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert traffic.traffic_document_parse(session, odd_dir).count() > 0
    assert session.conf.getAll == original_conf
