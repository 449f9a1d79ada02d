"""Parse traffic readings from CSV files whose headers may differ.

Spark's CSV reader matches columns by position across all files, and cannot read file contents stored in a table.
Records and fields are therefore extracted with regular expressions and mapped using each file's own header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions import literal
from cityflow.sources.traffic_fields import (
    DISPLAY_NAMES,
    MOJIBAKE_NAMES,
    cast_reading_values,
)
from cityflow.storage.outputs import BYTE_ORDER_MARK

_HEADERS = DISPLAY_NAMES | {"source_id": "_id"}

# Quoting applies only at the start of a field. Possessive quantifiers prevent backtracking, so matching is linear.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _split_fields_expr(record_sql: str) -> str:
    unquote_sql = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform(
        regexp_extract_all(concat(',', {record_sql}), r',({_FIELD_PATTERN})'),
        field -> IF(field LIKE '"%"', {unquote_sql}, field)
    )"""


def _column_index_expr(column: str) -> str:
    aliases = [names[column] for names in (_HEADERS, MOJIBAKE_NAMES) if column in names]
    candidates = ", ".join(
        f"nullif(array_position(header, {literal(alias)}), 0)" for alias in aliases
    )
    return f"int(coalesce({candidates}))"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file in a folder as one row of `file_path` and `csv_text`, for `parse_csv_readings`."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path", "value AS csv_text"
    )


def parse_csv_readings(files: DataFrame) -> DataFrame:
    """Parse each record in `csv_text` into a typed reading, with its `position` and the file's other columns.

    Empty lines, records without a valid timestamp and records whose field count differs from the header's are
    skipped. Empty fields and missing columns are null.
    """
    metadata_columns = files.drop("csv_text").columns
    strip_bom_sql = (
        f"substr(csv_text, IF(startswith(csv_text, '{BYTE_ORDER_MARK}'), 2, 1))"
    )
    # Use generators so that each expression is evaluated once, rather than inlined into downstream filters.
    split_df = files.selectExpr(
        *metadata_columns,
        f"explode(array(regexp_extract_all({strip_bom_sql}, r'{_RECORD_PATTERN}', 0))) AS records",
    )
    header_df = split_df.withColumn(
        "header", F.expr(f"explode(array({_split_fields_expr('get(records, 0)')}))")
    )
    indexed_df = header_df.selectExpr(
        *metadata_columns,
        "records",
        "size(header) AS width",
        *(f"{_column_index_expr(name)} AS {name}" for name in _HEADERS),
    )
    records_df = indexed_df.selectExpr(
        "*", "posexplode(slice(records, 2, size(records))) AS (position, record)"
    )
    fields_df = records_df.withColumn(
        "fields", F.expr(f"explode(array({_split_fields_expr('record')}))")
    )
    raw_readings = fields_df.filter("size(fields) = width").selectExpr(
        *metadata_columns,
        "position",
        *(f"nullif(try_element_at(fields, {name}), '') AS {name}" for name in _HEADERS),
    )
    return cast_reading_values(raw_readings).filter("obs_ts IS NOT NULL")
