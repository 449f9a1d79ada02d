"""Parse environment documents whose values are stored as strings."""

from pyspark.sql import DataFrame

from cityflow.functions.parsing import parse_number, parse_timestamp
from cityflow.operators.ranking import first_per_group
from cityflow.schema import HOUR_KEY, MEASURES


def parse_env_documents(documents: DataFrame) -> DataFrame:
    """Parse documents into typed rows, dropping those without a valid timestamp. Supports streaming input."""
    parsed_df = documents.withColumns(
        {"obs_ts": parse_timestamp("time_text")}
        | {name: parse_number(name) for name in MEASURES}
    )
    return parsed_df.filter("obs_ts IS NOT NULL").select("doc_id", *HOUR_KEY, *MEASURES)


def parse_deduplicated_hours(documents: DataFrame) -> DataFrame:
    """Parse documents and deduplicate by site and timestamp, keeping the first stored (lowest `doc_id`)."""
    return first_per_group(parse_env_documents(documents), HOUR_KEY, ["doc_id"]).drop(
        "doc_id"
    )
