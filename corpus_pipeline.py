"""Filter toxic content from raw documents, then deduplicate, decontaminate and pack them into training sequences.

Each stage takes the Spark session, the previous stage's output and the directory containing the corpus tables.
Every stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from cityflow.llm.decontamination import drop_contaminated
from cityflow.llm.exact_dedup import drop_exact_duplicates
from cityflow.llm.packing import pack_documents
from cityflow.llm.queries import learn_corpus_lexicon, read_corpus_table
from cityflow.llm.scratch import scratch_tables
from cityflow.llm.simhash import drop_near_duplicates
from cityflow.llm.toxicity import drop_toxic
from cityflow.storage.folders import checkpointed


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon extended from the `labels` table. Null and empty texts are kept."""
    return drop_toxic(docs, learn_corpus_lexicon(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Null, empty and blank texts are duplicates of each other."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a verbatim or edited `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized document chunks into 2048-token sequences. A null or empty text produces one token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet in the shared folder."""
    df = read_corpus_table(spark, sf_dir)
    with scratch_tables(spark) as materialise:
        for _, stage in STAGES:
            df = materialise(stage(spark, df, sf_dir))
        return checkpointed(df)
