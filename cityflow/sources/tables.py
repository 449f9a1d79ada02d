"""Batch and streaming readers for the Parquet landing tables. `NAME.parquet` may be a file or a folder."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.parsing import parse_number, parse_timestamp
from cityflow.operators.frames import create_literal_df
from cityflow.schema import MEASURES, TABLE_SCHEMAS
from cityflow.storage.folders import Folder

log = logging.getLogger(__name__)

# Micro-batch size limit, which bounds reprocessing after a restart. It does not affect results.
BATCH_BYTES = 256 << 30

# Spark error conditions for a table that is missing, has no files, or is not valid Parquet.
_UNAVAILABLE_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, so that validation can detect missing columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_available(read_fn: Callable[[], object]) -> bool:
    """Call `read_fn` and return whether its table exists and is readable. Re-raise unrelated errors."""
    try:
        read_fn()
    except (PySparkException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in _UNAVAILABLE_ERRORS):
            return False
        raise
    return True


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional table, returning an empty DataFrame if it does not exist."""
    if Folder(spark, data_dir).has(f"{name}.parquet"):
        return read_table(spark, data_dir, name)
    return create_literal_df(spark, TABLE_SCHEMAS[name])


def read_hours_with_fallback(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> tuple[DataFrame, str]:
    """Return the environment hours and their source: `table`, or the `csv` fallback if the table is unavailable.

    The fallback defaults to `env_hours.csv` in `data_dir`. Set `csv_path` to use another copy, such as the
    feature job's CSV output. CSV columns are matched by header name.
    """
    if is_available(lambda: read_with_inferred_schema(spark, data_dir, "env_hours")):
        log.info("reading environment hours from the table in %s", data_dir)
        return read_table(spark, data_dir, "env_hours"), "table"
    csv_path = csv_path or f"{data_dir}/env_hours.csv"
    log.warning(
        "the table of environment hours is unavailable; reading its copy %s", csv_path
    )
    csv_df = spark.read.csv(csv_path, header=True).select(
        F.col("site_id").cast("bigint"),
        parse_timestamp("obs_ts").alias("obs_ts"),
        *(parse_number(name).alias(name) for name in MEASURES),
    )
    return csv_df, "csv"


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's files, oldest first, processing any backlog in micro-batches of about `batch_bytes`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The braces make the path a glob, which is the only way a streaming source accepts a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
