"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains `documents` (doc_id, text, source), `benchmark` (item_id, text) and `labels` (doc_id, quality,
toxic), each stored as `NAME.parquet`. Where an operator returns long texts, its query returns their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.decontamination import find_contamination
from cityflow.llm.documents import text_or_empty
from cityflow.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from cityflow.llm.lexicon import Lexicon
from cityflow.llm.line_dedup import dedup_lines
from cityflow.llm.packing import pack_documents
from cityflow.llm.quality import score_quality, train_quality_model
from cityflow.llm.sharding import assign_shards
from cityflow.llm.simhash import find_near_duplicates
from cityflow.llm.suffix_dedup import remove_repeats
from cityflow.llm.toxicity import THRESHOLD, learn_lexicon, score_toxicity

SHARDS = 8
QUALITY_THRESHOLD = 0.3

# Maps each label to (number of folds, index of the fold held out from training).
HOLDOUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(label: str) -> Column:
    num_folds, holdout_fold = HOLDOUT_FOLDS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        holdout_fold
    )


def _read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label)).select(
        "doc_id", F.col(label).alias("label")
    )


def _select_predictions(
    scores_df: DataFrame, label: str, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id",
        _is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def learn_corpus_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn the toxicity lexicon from the labelled documents, excluding the holdout fold."""
    return learn_lexicon(
        docs, _read_training_labels(docs.sparkSession, data_dir, "toxic")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited copy of a benchmark item, and report the best match."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    return pack_documents(read_corpus_table(spark, data_dir), with_ids=False)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_corpus_table(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir),
        text_sha256=F.sha2(remove_whitespace(text_or_empty()), 256),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality. One of five folds is held out from training."""
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), "quality", QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One of four folds is held out from training."""
    docs = read_corpus_table(spark, data_dir)
    return _select_predictions(
        score_toxicity(docs, learn_corpus_lexicon(docs, data_dir)),
        "toxic",
        THRESHOLD,
        "n_hits",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count and stratified by source.

    `law` names the balancing criterion. `grown_shard` is null because adding a shard would move every boundary.
    """
    size = F.octet_length(text_or_empty()).cast("long") + 1
    checksum = F.crc32(text_or_empty())
    assigned_df = assign_shards(
        read_corpus_table(spark, data_dir), SHARDS, size=size, text_crc32=checksum
    )
    balance_criterion = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned_df.select(
        "doc_id", "size", "text_crc32", balance_criterion, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document lies in duplicated 200-byte passages, and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Two documents are linked if the Hamming distance between their fingerprints is at most 3.
    """
    groups_df = find_near_duplicates(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
