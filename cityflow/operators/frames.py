"""Create DataFrames from fixed-size local data, such as model metrics."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Mapping | Sequence] = (),
) -> DataFrame:
    """Create a DataFrame with `rows` (default: none) embedded in the query plan, so reading it starts no Python worker.

    Rows given as mappings may omit null columns.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
