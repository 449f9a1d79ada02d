"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cityflow.schema import MEASURES, TABLE_SCHEMAS

MONDAY = datetime(2025, 3, 31, tzinfo=UTC)
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after MONDAY (midnight UTC)."""
    return MONDAY + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table using a DDL schema or a landing table name. Mapping rows may omit null columns."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")]
    column_names = [name for name, _ in fields]
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_feed_response(
    run_id: int,
    fetched_hour: float,
    values: Mapping[float, float],
    measure: str = "temperature_2m",
) -> tuple:
    """Build a weather or air-quality response row for site 1 with hourly values for one measure."""
    hourly = {
        "time": [at(hour).isoformat() for hour in values],
        measure: list(values.values()),
    }
    return run_id, 1, at(fetched_hour), json.dumps({"hourly": hourly})


def make_full_response(
    run_id: int | None, site_id: int | None, values: Mapping[float, float | None]
) -> tuple:
    """Build a response row valid for either feed, with the same hourly values for every measure."""
    hourly = {"time": [at(hour).isoformat() for hour in values]} | dict.fromkeys(
        MEASURES, list(values.values())
    )
    return run_id, site_id, at(0), json.dumps({"hourly": hourly})


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping | tuple]) -> None:
    pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")


def append_table_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Atomically add a Parquet file to a table directory, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns with nulls first."""
    table = df.toArrow()
    return sorted(
        table.to_pylist(),
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_cols],
    )


def collect_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [tuple(row.values()) for row in records(df, *sort_cols)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def _normalise_rows(table: pa.Table) -> list[list]:
    def normalise_value(value):
        return (
            value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
        )

    def sort_key(row):
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            (value is None, round(value or 0, 6))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    return sorted(
        (
            [normalise_value(value) for value in row.values()]
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _base_type_name(arrow_type: pa.DataType) -> str:
    return str(arrow_type).removeprefix("large_").split("[")[0].split("<")[0]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a floating-point tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schemas = [
        [(field.name, _base_type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _normalise_rows(actual), _normalise_rows(expected)
    ):
        for left, right in zip(actual_row, expected_row):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else left == right
            )
            assert is_equal, f"{actual_row} != {expected_row}"
