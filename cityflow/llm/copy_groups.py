"""Group near-duplicates in a sample of labelled texts so that training can count each group once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.documents import make_row_udf
from cityflow.llm.line_similarity import LineSimilarity

# With one row per band, the fraction of matching bands estimates the Jaccard similarity of two texts.
_MINHASH = LineSimilarity(bands=64, rows=1)

# Number of consecutive signature values that form an LSH bucket key.
_VALUES_PER_BUCKET = 2


def _minhash_signature(plain: str) -> np.ndarray:
    return (_MINHASH.buckets([plain.ljust(_MINHASH.shingle_chars)])[0] >> 32).astype(
        np.int32
    )


def _assign_groups(labels: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's group, using union-find on similar same-label bucket neighbours."""
    parents = list(range(len(labels)))

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    for bucket_keys in np.hsplit(signatures, _MINHASH.bands // _VALUES_PER_BUCKET):
        order = np.lexsort((*bucket_keys.T, labels))
        left, right = order[:-1], order[1:]
        similarity = (signatures[left] == signatures[right]).mean(axis=1)
        is_match = (labels[left] == labels[right]) & (similarity >= _MINHASH.threshold)
        for pair in zip(left[is_match].tolist(), right[is_match].tolist()):
            min_root, max_root = sorted(map(find_root, pair))
            parents[max_root] = min_root
    return np.fromiter(map(find_root, range(len(labels))), np.int64)


def with_near_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add `group`, an id shared by near-duplicates with the same label, and `alone`, true for single-row groups.

    `examples` has distinct rows of `label` and `plain`. It must be a bounded sample, because a 256-byte signature per
    row is collected to the driver. No rows are dropped, no text is shuffled, and partitioning does not affect results.
    """
    spark = examples.sparkSession
    keyed = examples.withColumn("key", F.xxhash64("label", "plain"))
    signature = make_row_udf(spark, _minhash_signature, "array<int>")("plain").alias(
        "signature"
    )
    table = keyed.select("key", "label", signature).toArrow().sort_by("key")
    signatures = (
        pc.list_flatten(table["signature"]).to_numpy().reshape(-1, _MINHASH.bands)
    )
    groups = _assign_groups(table["label"].to_numpy(), signatures)
    members = pa.table(
        {
            "key": table["key"].to_numpy(),
            "group": groups,
            "alone": np.bincount(groups)[groups] == 1,
        }
    )
    return keyed.join(F.broadcast(spark.createDataFrame(members)), "key").drop("key")
