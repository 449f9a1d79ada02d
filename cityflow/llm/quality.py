"""Document quality scoring with boosted trees trained on text statistics."""

import unicodedata
import zlib
from collections import Counter
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.boosted_trees import BoostingParams, FlatForest, fit_forest
from cityflow.llm.documents import make_row_udf, text_or_empty
from cityflow.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from cityflow.session import ship_package

CHARACTER_KINDS = (
    "letter",
    "capital",
    "digit",
    "space",
    "stop",
    "comma",
    "exclamation",
    "symbol",
)

STATISTICS = (
    "characters",
    "words",
    "lines",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "mean_word_length",
    "word_length_deviation",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "mean_line_words",
    "repeated_line_share",
    "finished_line_share",
    "compression_ratio",
)

# Full stops, clause separators, and exclamation or question marks, including their CJK forms.
_PUNCTUATION = {"stop": ".。", "comma": ",;:，、", "exclamation": "!?！？"}
_LINE_ENDS = tuple(_PUNCTUATION["stop"] + _PUNCTUATION["exclamation"] + '"”')

# Number of documents per prediction batch.
_ROWS_PER_BATCH = 1024


@cache
def _classify_character(code: int) -> int:
    character = chr(code)
    category = unicodedata.category(character)
    if category[0] in "LMN":
        kind = (
            "digit"
            if category[0] == "N"
            else "capital" if category == "Lu" else "letter"
        )
    else:
        matching_kinds = (
            kind for kind, characters in _PUNCTUATION.items() if character in characters
        )
        kind = next(matching_kinds, "space" if character.isspace() else "symbol")
    return CHARACTER_KINDS.index(kind)


def text_statistics(text: str) -> np.ndarray:
    """Compute the `STATISTICS` feature vector over the full text, or all zeros if it has no words.

    No feature depends on a language-specific word list.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(len(STATISTICS))
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    char_counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    codes = np.flatnonzero(char_counts)
    kind_counts = np.bincount(
        list(map(_classify_character, codes.tolist())),
        char_counts[codes],
        len(CHARACTER_KINDS),
    )
    word_lengths = np.fromiter(map(len, words), np.int64)
    word_counts = Counter(words)
    text_bytes = text.encode()
    word_stats = (
        np.count_nonzero(word_lengths <= 3),
        np.count_nonzero(word_lengths >= 15),
        len(word_counts),
        max(word_counts.values()),
        sum(map(eq, words, words[1:])),
    )
    line_stats = (
        len(words),
        len(lines) - len(set(lines)),
        sum(line.endswith(_LINE_ENDS) for line in lines),
    )
    return np.concatenate(
        [
            (len(text), len(words), len(lines)),
            kind_counts / len(text),
            (word_lengths.mean(), word_lengths.std()),
            np.divide(word_stats, len(words)),
            np.divide(line_stats, len(lines)),
            (len(zlib.compress(text_bytes, 1)) / len(text_bytes),),
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_examples: int = MAX_EXAMPLES,
) -> FlatForest:
    """Train the quality classifier on `labels`, which has columns `doc_id` and `label` (1 for good quality).

    Features are computed on the executors, and only those of a random sample of at most `max_examples` labelled
    documents are collected to the driver. Examples are deduplicated. Without usable labels, every score is 0.5.
    """
    features_udf = make_row_udf(docs.sparkSession, text_statistics, "array<double>")
    examples_df = sample_labelled_examples(docs, labels, max_examples).select(
        "doc_id", "label", features_udf("text").alias("x")
    )
    sample = (
        examples_df.distinct()
        .orderBy(F.xxhash64("doc_id", "x"))
        .limit(max_examples)
        .toArrow()
    )
    features = (
        sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, sample["label"].to_numpy(), params)


def score_quality(docs: DataFrame, model: FlatForest) -> DataFrame:
    """Return each document's `doc_id` and `score`, the probability of good quality based only on its full text.

    No shuffle is required. Null, empty and blank texts get the same score, and duplicate rows get equal scores.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for start in range(0, len(texts), _ROWS_PER_BATCH):
            features = np.array(
                [
                    text_statistics(text.as_py())
                    for text in texts.slice(start, _ROWS_PER_BATCH)
                ]
            )
            scores[start : start + len(features)] = model.predict(features)
        return pa.array(scores)

    return docs.select(
        F.col("doc_id").cast("long"), score(text_or_empty()).alias("score")
    )
