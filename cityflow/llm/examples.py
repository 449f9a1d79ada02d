"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.documents import text_or_empty
from cityflow.llm.ranks import hash_fraction
from cityflow.storage.folders import checkpointed

MAX_EXAMPLES = 50_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for the documents in a random sample of at most `max_examples` labelled ids.

    `labels` has `doc_id` and `label` (0 or 1). Null labels, labels without a document and conflicting labels for the
    same id are ignored. The sample depends only on the ids, and is broadcast to avoid shuffling the text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).filter("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible = checkpointed(
        label_ranges.filter("label = highest").join(
            texts.select("doc_id").distinct(), "doc_id"
        )
    )

    # Prefilter with a safety margin so that each task does not send `max_examples` rows to the global limit.
    sample_key = hash_fraction("doc_id")
    candidates = eligible.filter(sample_key * eligible.count() < 2 * max_examples + 100)
    sample = checkpointed(
        candidates.orderBy(sample_key, "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    return texts.join(F.broadcast(sample), "doc_id")
