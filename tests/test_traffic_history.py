"""Tests for consolidating four sources of traffic readings into one history table."""

import json
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from cityflow.jobs.traffic import HISTORY_TABLE
from cityflow.plans import jobs, traffic
from cityflow.schema import READING_KEY
from cityflow.sources.tables import read_table
from cityflow.sources.traffic_json import parse_document_readings
from cityflow.traffic.cleaning import filter_usable_readings
from cityflow.traffic.history import consolidate_readings
from tests.support import assert_same_rows, at, make_df, records, collect_tuples


def test_selects_entire_row_from_first_usable_candidate(spark):
    timestamp = at(8).isoformat()
    too_fast = {
        "reading_id": 1,
        "site_id": 1,
        "obs_ts": at(8),
        "avg_speed": 131.0,
        "travel_time": 1.0,
    }
    fields = [
        {"datetime": timestamp, "averagevehiclespeed": speed, "traveltime": 1}
        for speed in (40, 30, 30)
    ]
    response = (
        9,
        1,
        at(9),
        json.dumps({"records": [{"fields": record} for record in fields]}),
    )
    document = (2, 1, json.dumps(fields[1] | {"trafficstatus": "heavy"}))
    lines = [
        "Date/Heure,Route,Vitesse Moyenne (km/h),Temps de Trajet (s)",
        f"{timestamp},a,60,1",
        f"{timestamp},a,50,1",
    ]
    history = consolidate_readings(
        make_df(spark, "traffic_readings", [too_fast]),
        make_df(spark, "traffic_responses", [response, response]),
        make_df(spark, "traffic_documents", [document]),
        make_df(
            spark, "traffic_files", [(3, 1, "\n".join([*lines, f"{timestamp},A,70,1"]))]
        ),
    )
    assert collect_tuples(
        history.select(
            "route", "avg_speed", "status", "origin_id", "candidates", "sources"
        ),
        "route",
    ) == [
        (None, 40, None, 9, 4, ["feed", "document"]),
        ("A", 70, None, 3, 1, ["file"]),
        ("a", 60, None, 3, 2, ["file"]),
    ]


def test_history_follows_source_priority_after_interrupted_run(
    spark, small_dir, warehouse, stop_before_commit
):
    sources = {
        "store": (traffic.traffic_clean, "reading_id"),
        "feed": (traffic.traffic_response_records, "response_id", "position"),
        "document": (traffic.traffic_document_parse, "doc_id"),
        "file": (traffic.traffic_csv_import, "file_id"),
    }
    candidates_by_key = defaultdict(list)
    for source, (query, id_col, *tiebreak_cols) in sources.items():
        for row in records(
            filter_usable_readings(query(spark, small_dir)), id_col, *tiebreak_cols
        ):
            candidates_by_key[tuple(row[name] for name in READING_KEY)].append(
                row | {"source": source, "origin_id": row[id_col]}
            )
    expected = [
        rows[0]
        | {
            "candidates": len(rows),
            "sources": list(dict.fromkeys(row["source"] for row in rows)),
        }
        for rows in candidates_by_key.values()
    ]
    assert {row["source"] for row in expected} == set(sources)

    stop_before_commit(HISTORY_TABLE)
    with pytest.raises(InterruptedError):
        jobs.traffic_history_job(spark, small_dir, warehouse.root.path)
    history = jobs.traffic_history_job(spark, small_dir, warehouse.root.path).toArrow()
    assert_same_rows(history, pa.Table.from_pylist(expected, history.schema))


def test_cleaning_does_not_reparse_documents(spark, small_dir, capsys):
    filter_usable_readings(
        parse_document_readings(read_table(spark, small_dir, "traffic_documents"))
    ).explain()
    assert capsys.readouterr().out.count("MapType(StringType,VariantType") == 1


def test_deduplication_and_candidate_selection_share_one_shuffle_and_sort(
    spark, small_dir, capsys
):
    table_names = (
        "traffic_readings",
        "traffic_responses",
        "traffic_documents",
        "traffic_files",
    )
    consolidate_readings(
        *(read_table(spark, small_dir, name) for name in table_names)
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("other_keys", [0, 500], ids=["crowded", "ordinary"])
def test_candidate_count_deduplicates_only_identical_stored_rows_and_responses(
    spark, other_keys, capsys
):
    reading = {"reading_id": 1, "obs_ts": at(8), "avg_speed": -0.0, "travel_time": 1.0}
    same_id_rows = [
        reading | {"reading_id": 2, "avg_speed": speed} for speed in (5.0, 5.0, 6.0)
    ]
    other_key_rows = [reading | {"site_id": site} for site in range(other_keys)]
    fields = {"datetime": at(8).isoformat(), "averagevehiclespeed": 30, "traveltime": 1}
    csv_text = f"Date/Heure,Vitesse Moyenne (km/h),Temps de Trajet (s)\n{at(8).isoformat()},60,1"
    history = consolidate_readings(
        make_df(
            spark,
            "traffic_readings",
            [reading, reading, *same_id_rows, *other_key_rows],
        ),
        make_df(
            spark,
            "traffic_responses",
            [(9, None, at(9), json.dumps({"records": [{"fields": fields}]}))] * 2,
        ),
        make_df(
            spark,
            "traffic_documents",
            [(2, None, json.dumps(fields))] * 2 + [(3, None, None)],
        ),
        make_df(spark, "traffic_files", [(3, None, csv_text)] * 2 + [(4, None, "")]),
    )
    (row,) = records(history.filter("site_id IS NULL"))
    assert (
        str(row["avg_speed"]),
        row["hour_ts"],
        row["origin_id"],
        row["candidates"],
    ) == ("0.0", at(8), 1, 8)
    assert row["sources"] == ["store", "feed", "document", "file"]
    assert history.count() == 1 + other_keys
    history.explain()
    partial_agg_match = re.search(
        r"Exchange.*\n.*partial_min_by", capsys.readouterr().out
    )
    assert partial_agg_match or other_keys


def test_empty_sources_produce_empty_history(spark):
    table_names = (
        "traffic_readings",
        "traffic_responses",
        "traffic_documents",
        "traffic_files",
    )
    assert (
        consolidate_readings(
            *(make_df(spark, name, []) for name in table_names)
        ).count()
        == 0
    )
