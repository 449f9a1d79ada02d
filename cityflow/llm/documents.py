"""Shared helpers for corpus operators: document keys, Arrow UDFs, filtering and canonical document selection."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cityflow.operators.joins import salted_join
from cityflow.session import ship_package

# Number of rows of an Arrow batch converted to Python objects at a time.
_ROWS_PER_BATCH = 256

# Maximum length of the array exploded to replicate a row.
_COPIES_PER_CHUNK = 1 << 16


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that distinguishes different texts with the same id. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_key` and `text` for every row."""
    return docs.select(document_key().alias("doc_key"), text_or_empty().alias("text"))


def id_order() -> list[Column]:
    """Return sort columns that order documents by id, nulls last."""
    return [F.col("doc_key.doc_id").isNull().alias("unnamed"), F.col("doc_key")]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda references it for each array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def make_row_udf(
    spark: SparkSession, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Wrap a function of one row's values as a UDF that transfers data in Arrow batches."""
    return make_batch_udf(spark, lambda *values: list(map(func, *values)), result_type)


def make_batch_udf(
    spark: SparkSession, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Like `make_row_udf`, but `func` takes a list of values per column and returns one result per row."""
    ship_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
            values = (
                column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns
            )
            chunks.append(pa.array(func(*values), arrow_type))
        return pa.concat_arrays(chunks)

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and evaluating it twice.
    return F.arrow_udf(apply_in_chunks, spark_type).asNondeterministic()


def with_canonical_keys(
    members: DataFrame, group_col: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add `keep_key`, the key of each group's canonical document, and `group_size`.

    `members` has one row per `doc_key`, with its row count in `copies`. The canonical document is the first by
    `order_by`, then by id. It is aggregated and joined back with a salted join, so groups may be of any size.
    The aggregate is never broadcast: it grows with the corpus, and Spark's size estimate ignores per-salt replication.
    """
    canonical_keys = members.groupBy(group_col).agg(
        F.min(F.struct(*order_by, *id_order()))["doc_key"].alias("keep_key"),
        F.sum("copies").alias("group_size"),
    )
    joined = salted_join(
        members,
        canonical_keys.where("group_size > 1").hint("merge"),
        [group_col],
        ["doc_key"],
    )
    return joined.withColumns(
        {
            "keep_key": F.coalesce("keep_key", "doc_key"),
            "group_size": F.coalesce("group_size", "copies"),
        }
    )


def explode_copies(members: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, with a zero-based index in `copy`.

    A row's first chunk of copies is generated in its current partition. The rest are repartitioned across all cores.
    """
    last = F.col("copies") - 1
    step = F.lit(_COPIES_PER_CHUNK)
    extra_chunks = members.where(last >= step).withColumn(
        "copy", F.explode(F.sequence(step, last, step))
    )
    repartitioned = extra_chunks.repartition(
        members.sparkSession.sparkContext.defaultParallelism, "doc_key", "copy"
    )
    chunks = members.withColumn("copy", F.lit(0)).union(repartitioned)
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence("copy", F.least(last, F.col("copy") + _COPIES_PER_CHUNK - 1))
        ),
    )


def _pack_as_struct(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("doc_key"), F.struct("*").alias("document"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_key` is not in `excluded`, preserving all columns."""
    return (
        _pack_as_struct(docs)
        .join(excluded.select("doc_key"), "doc_key", "left_anti")
        .select("document.*")
    )


def select_canonical_documents(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per group, as selected by `with_canonical_keys`, preserving all columns."""
    is_canonical = F.col("doc_key") == F.col("keep_key")
    unique_docs = exclude_documents(
        docs, members.where(~is_canonical | (F.col("copies") > 1))
    )
    duplicate_keys = members.where(is_canonical & (F.col("copies") > 1))
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_rows = _pack_as_struct(docs).join(duplicate_keys, "doc_key", "left_semi")
    deduped = duplicate_rows.groupBy("doc_key").agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    return unique_docs.union(deduped.select("document.*"))
