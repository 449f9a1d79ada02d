"""Parse traffic readings from JSON feed responses and raw documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.operators.ranking import last_per_group
from cityflow.schema import READING_VALUES
from cityflow.sources.bodies import parse_json_body
from cityflow.sources.traffic_fields import (
    DISPLAY_NAMES,
    FEED_NAMES,
    MOJIBAKE_NAMES,
    LOADER_NAMES,
    POINT_FIELD,
    POINT_PATHS,
    cast_reading_values,
)

_FIELDS_SCHEMA = (
    ", ".join(f"{name}: string" for name in FEED_NAMES.values())
    + f", {POINT_FIELD}: variant, geo_shape: variant"
)
RESPONSE_SCHEMA = f"struct<records: array<struct<fields: struct<{_FIELDS_SCHEMA}>>>>"

# All (column, source field alias) pairs, in order of precedence.
_FIELD_ALIASES = [
    pair
    for names in (FEED_NAMES, LOADER_NAMES, DISPLAY_NAMES, MOJIBAKE_NAMES)
    for pair in names.items()
]


def _coordinate_exprs(point_sql: str, column: str) -> list[str]:
    return [
        f"try_variant_get({point_sql}, '${path}', 'string')"
        for path in POINT_PATHS.get(column, ())
    ]


def parse_response_records(responses: DataFrame) -> DataFrame:
    """Explode each response's `records` into typed, uncleaned readings with a zero-based `position`.

    `geo_shape` is serialised as compact JSON with sorted keys, so identical shapes produce identical strings.
    """
    metadata_columns = ("response_id", "site_id", "fetched_at")
    records_df = parse_json_body(responses, RESPONSE_SCHEMA).selectExpr(
        *metadata_columns, "posexplode(document.records.fields) AS (position, fields)"
    )
    raw_readings = records_df.selectExpr(
        *metadata_columns,
        "position",
        *(f"fields.{field} AS {name}" for name, field in FEED_NAMES.items()),
        *(
            f"coalesce({', '.join(_coordinate_exprs(f'fields.{POINT_FIELD}', name))}) AS {name}"
            for name in POINT_PATHS
        ),
        "IF(is_variant_null(fields.geo_shape), NULL, to_json(fields.geo_shape)) AS geo_shape",
    )
    return cast_reading_values(raw_readings)


def filter_non_empty_responses(responses: DataFrame) -> DataFrame:
    """Keep responses that contain at least one record."""
    parsed_df = parse_json_body(responses, "struct<records: array<variant>>")
    return parsed_df.filter("array_size(document.records) > 0").drop("document")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest non-empty response for each site."""
    return last_per_group(
        filter_non_empty_responses(responses),
        ["site_id"],
        ["fetched_at", "response_id"],
    )


def _coalesce_aliases(column: str) -> str:
    candidates = [
        f"holder.text_{index}"
        for index, (name, _) in enumerate(_FIELD_ALIASES)
        if name == column
    ]
    return f"coalesce({', '.join([*_coordinate_exprs('holder.point', column), *candidates])})"


def parse_document_readings(documents: DataFrame) -> DataFrame:
    """Parse each document into one typed, uncleaned reading.

    Values come from `fields` if it is a non-empty object, otherwise from the top level. Each column uses its
    first non-null alias, even if that value then fails to parse.
    """
    source_fields = f"{POINT_FIELD}: variant, " + ", ".join(
        f"`{alias}`: string" for _, alias in _FIELD_ALIASES
    )
    # Rename fields by index: some aliases differ only in case, and column names, unlike JSON keys, ignore case.
    indexed_fields = "point: variant, " + ", ".join(
        f"text_{index}: string" for index in range(len(_FIELD_ALIASES))
    )
    is_nested = (
        "cardinality(try_variant_get(document, '$.fields', 'map<string, variant>')) > 0"
    )
    payload_sql = f"IF({is_nested}, try_variant_get(document, '$.fields'), document)"
    payload = F.expr(
        f"try_variant_get({payload_sql}, '$', 'struct<{source_fields}>')"
    ).cast(f"struct<{indexed_fields}>")
    # Use a generator so that the expression is evaluated once, rather than inlined into downstream filters.
    parsed_df = parse_json_body(documents, "variant").withColumn(
        "holder", F.explode(F.array(payload))
    )
    value_exprs = (f"{_coalesce_aliases(name)} AS {name}" for name in READING_VALUES)
    return cast_reading_values(parsed_df.selectExpr("doc_id", "site_id", *value_exprs))
