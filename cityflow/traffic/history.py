"""One clean history from every place in which traffic readings arrive."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions import named_exprs
from cityflow.functions.calendar import floor_hour
from cityflow.schema import READING_KEY, READING_NUMBERS, READING_VALUES
from cityflow.sources.traffic_csv import parse_csv_readings
from cityflow.sources.traffic_json import (
    parse_document_readings,
    parse_response_records,
)
from cityflow.storage.folders import checkpointed
from cityflow.traffic.cleaning import filter_usable_readings

# Sources in priority order, highest first.
SOURCES = ("store", "feed", "document", "file")

_VALUE_COLUMNS = tuple(name for name in READING_VALUES if name not in READING_KEY)
_DEDUP_CONDITION = f"trust IN ({SOURCES.index('store')}, {SOURCES.index('feed')})"

# Number of hash buckets used to detect skewed keys, regardless of input size.
KEY_BUCKETS = 8192


def _prepare_candidates(
    readings: DataFrame, source: str, origin_id_col: str, position_expr: str = "0"
) -> DataFrame:
    provenance = named_exprs(
        trust=str(SOURCES.index(source)),
        origin_id=origin_id_col,
        position=position_expr,
    )
    return filter_usable_readings(readings).select(
        *READING_KEY, *_VALUE_COLUMNS, *provenance
    )


def _normalise_negative_zeros(readings: DataFrame) -> DataFrame:
    """Convert -0.0 to 0.0 so that the result does not depend on which duplicate is kept."""
    return readings.withColumns({name: F.col(name) + 0.0 for name in READING_NUMBERS})


def _is_skewed_key(candidates_df: DataFrame) -> Column:
    """Return a predicate for keys whose hash bucket exceeds the mean size by over half an average shuffle partition."""
    bucket = F.pmod(F.hash(*READING_KEY), F.lit(KEY_BUCKETS))
    bucket_sizes = dict(candidates_df.groupBy(bucket).count().collect())
    num_partitions = int(
        candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = sum(bucket_sizes.values()) * (
        1 / KEY_BUCKETS + 1 / (2 * num_partitions)
    )
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def _deduplicate_partitioned_by_key(candidates_df: DataFrame) -> DataFrame:
    """Deduplicate store and feed rows with a shuffle and sort that a downstream aggregation by key can reuse."""
    row_number = F.row_number().over(
        Window.partitionBy(*candidates_df.columns).orderBy("trust")
    )
    numbered_df = candidates_df.repartition(*READING_KEY).withColumn("copy", row_number)
    return numbered_df.filter(f"copy = 1 OR NOT {_DEDUP_CONDITION}").drop("copy")


def _deduplicate_skewed(candidates_df: DataFrame) -> DataFrame:
    """Deduplicate store and feed rows while keeping each key's rows distributed across partitions."""
    return (
        candidates_df.filter(_DEDUP_CONDITION)
        .distinct()
        .unionByName(candidates_df.filter(f"NOT {_DEDUP_CONDITION}"))
    )


def consolidate_readings(
    stored_readings: DataFrame,
    responses: DataFrame,
    documents: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Return one clean reading per site, time and route, with its `source` and its `origin_id` in that source.

    Candidates are cleaned first, so an unusable one never displaces a usable one. They are ranked by source priority,
    then smallest id, then position in the response or file. `candidates` counts them and `sources` lists their
    sources; duplicates of a stored row or of a whole response count once. A null route is treated as its own route.

    Candidates are shuffled once. Only rows with skewed keys need a second shuffle.
    """
    parsed_dfs = (
        _normalise_negative_zeros(
            _prepare_candidates(
                parse_response_records(responses), "feed", "response_id", "position"
            )
        ),
        _prepare_candidates(parse_document_readings(documents), "document", "doc_id"),
        _prepare_candidates(parse_csv_readings(files), "file", "file_id", "position"),
    )
    stored_df = _normalise_negative_zeros(
        _prepare_candidates(stored_readings, "store", "reading_id")
    )
    candidates_df = stored_df.unionByName(
        checkpointed(reduce(DataFrame.unionByName, parsed_dfs))
    )
    is_skewed = _is_skewed_key(candidates_df)
    deduplicated_dfs = (
        _deduplicate_partitioned_by_key(candidates_df.filter(~is_skewed)),
        _deduplicate_skewed(candidates_df.filter(is_skewed)),
    )
    best_candidate_expr = f"min_by(struct({', '.join(_VALUE_COLUMNS)}, origin_id), struct(trust, origin_id, position))"
    agg_exprs = named_exprs(
        winner=best_candidate_expr,
        candidates="count(*)",
        offered="bit_or(shiftleft(1, trust))",
    )
    aggregated_df = reduce(
        DataFrame.unionByName,
        (df.groupBy(*READING_KEY).agg(*agg_exprs) for df in deduplicated_dfs),
    )
    source_exprs = (
        F.when(F.getbit("offered", F.lit(priority)) == 1, name)
        for priority, name in enumerate(SOURCES)
    )
    derived_columns = {
        "hour_ts": floor_hour("obs_ts"),
        "sources": F.array_compact(F.array(*source_exprs)),
    }
    return aggregated_df.withColumns(derived_columns).selectExpr(
        *READING_KEY,
        *(f"winner.{name}" for name in _VALUE_COLUMNS),
        "hour_ts",
        "sources[0] AS source",
        "winner.origin_id",
        "candidates",
        "sources",
    )
