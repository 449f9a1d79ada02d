"""Detect benchmark contamination: find candidates by rare n-gram seeds and verify them by Smith-Waterman alignment."""

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.documents import (
    select_keyed_text,
    make_row_udf,
    text_or_empty,
    exclude_documents,
)
from cityflow.llm.scratch import Stage, scratch_tables
from cityflow.llm.sliding import window_hashes
from cityflow.operators.joins import salted_join
from cityflow.storage.folders import checkpointed

# Alignment scoring: the reward for a matching word, and the penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

# Size of the bitmap that filters corpus n-grams before the shuffle. It is independent of the benchmark size.
FILTER_BITS = 1 << 27

# A document is sent to Python and tokenized once per batch of candidate items.
MAX_CANDIDATES_PER_BATCH = 256

_WORD = re.compile(r"[^\W_]+")
_MATCHES_SCHEMA = "array<struct<item_no: long, item_id: long, similarity: double, first_word: int, end_word: int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection settings and alignment thresholds.

    An item's seeds are the rarest `seed_share` of its n-grams of `seed_words` words, with a minimum of `min_seeds`.
    The rarest n-gram of every excerpt long enough to match is also a seed.
    A passage matches an item if it reaches `min_similarity` of a verbatim copy's score (by default allowing a third of
    the words to change), or the score of `excerpt_words` verbatim words, which catches excerpts of long items.
    """

    seed_words: int = 3
    seed_share: float = 2 / 3
    min_seeds: int = 16
    min_similarity: float = 0.5
    excerpt_words: int = 13

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score to match an item of `item_length` words."""
        return MATCH * min(self.min_similarity * item_length, self.excerpt_words)


def tokenize_words(text: str) -> list[str]:
    """Split text into alphanumeric tokens after NFKC normalization and case folding."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


def _ngram_hashes(words: list[str], size: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    return window_hashes(hashes, size)


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the highest Smith-Waterman score and the first cell with it, holding only one matrix row in memory."""
    gap_costs = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, -MISMATCH), row[1:] - GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        if row.max() > best[0]:
            best = int(row.max()), row_index, int(row.argmax())
    return best


def smith_waterman(item: list[str], passage: list[str]) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end word offsets in the passage."""
    word_ids = {word: word_id for word_id, word in enumerate(item)}
    left, right = (
        np.array([word_ids.get(word, -1) for word in words], np.int64)
        for words in (item, passage)
    )
    score, item_end, end = _best_cell(left, right)
    _, _, length = _best_cell(left[:item_end][::-1], right[:end][::-1])
    return score, end - length, end


def _find_best_match(
    words: list[str], item: list[str], offsets: list[int], matching: MatchConfig
) -> tuple | None:
    """Return the best alignment that meets the threshold near the start `offsets` implied by seed hits, or None."""
    min_score = matching.needed_score(len(item))
    item_counts = Counter(item)
    # Upper bound on the number of inserted words in an alignment with a positive score.
    max_insertions = len(item) * MATCH // GAP
    passages = []
    for offset in sorted(offsets):
        start = max(offset - max_insertions, 0)
        end = offset + len(item) + max_insertions
        passages.append(
            (passages.pop()[0] if passages and start <= passages[-1][1] else start, end)
        )
    matches = []
    for start, end in passages:
        if MATCH * (item_counts & Counter(words[start:end])).total() >= min_score:
            score, match_start, match_end = smith_waterman(item, words[start:end])
            if score >= min_score:
                matches.append((score, start + match_start, start + match_end))
    return max(matches, key=lambda match: match[0], default=None)


def _match_candidates(
    text: str, candidates: list[dict], matching: MatchConfig
) -> list[tuple]:
    """Return the candidate items found in the text, each with its similarity and aligned word span."""
    words, matches = tokenize_words(text), []
    for item in candidates:
        if best_match := _find_best_match(
            words, item["words"], item["origins"], matching
        ):
            score, start, end = best_match
            matches.append(
                (
                    item["item_no"],
                    item["item_id"],
                    score / (MATCH * len(item["words"])),
                    start,
                    end,
                )
            )
    return matches


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate benchmark items by text, keeping the smallest `item_id`, and compute their `words` and n-grams."""

    def parse(text: str) -> tuple:
        words = tokenize_words(text)
        return words, _ngram_hashes(words, matching.seed_words)

    parse_udf = make_row_udf(
        benchmark.sparkSession,
        parse,
        "struct<words: array<string>, grams: array<long>>",
    )
    texts = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    deduped = (
        texts.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("parsed", parse_udf("text"))
    )
    return deduped.select(
        F.monotonically_increasing_id().alias("item_no"), "item_id", "parsed.*"
    )


def _select_seeds(items: DataFrame, matching: MatchConfig, stage: Stage) -> DataFrame:
    """Select each item's rarest n-grams, ranked by how many items contain them and then by word frequency.

    Frequencies come from the benchmark, because a widely leaked item would look common in the corpus.
    Every minimum-length excerpt that can match also contributes its rarest n-gram, so each has at least one seed.
    """
    words = items.select("item_no", F.posexplode("words").alias("at", "word"))
    word_counts = stage(words.groupBy("word").count())
    ngram_window = (
        Window.partitionBy("item_no")
        .orderBy("at")
        .rowsBetween(0, matching.seed_words - 1)
    )
    log_freqs = words.join(word_counts, "word").withColumn(
        "usual", F.sum(F.log("count")).over(ngram_window)
    )

    ngrams = items.select(
        "item_no",
        F.size("grams").alias("n_grams"),
        F.posexplode("grams").alias("at", "gram"),
    )
    item_counts = stage(
        ngrams.groupBy("gram").agg(F.count_distinct("item_no").alias("n_items"))
    )
    rank = F.row_number().over(
        Window.partitionBy("item_no").orderBy("n_items", "usual", "at")
    )
    ranked = (
        ngrams.join(item_counts, "gram")
        .join(log_freqs, ["item_no", "at"])
        .withColumn("rank", rank)
    )
    max_rank = F.greatest(
        F.col("n_grams") * matching.seed_share, F.lit(matching.min_seeds)
    )

    overlap = matching.seed_words - 1
    seed = F.struct("rank", "gram", "at")
    min_words = F.least(
        F.ceil((F.col("n_grams") + overlap) * matching.min_similarity),
        F.lit(matching.excerpt_words),
    )
    width = F.greatest(min_words - overlap, F.lit(1)).cast("int")
    lookahead = F.collect_list(seed).over(
        Window.partitionBy("item_no")
        .orderBy("at")
        .rowsBetween(0, matching.excerpt_words)
    )
    rare_in_item = F.when(F.col("rank") <= max_rank, seed)
    rarest_in_excerpt = F.when(
        F.col("at") + width <= F.col("n_grams"),
        F.array_min(F.slice(lookahead, 1, width)),
    )
    seeds = ranked.select(
        "item_no",
        F.array_compact(F.array(rare_in_item, rarest_in_excerpt)).alias("seeds"),
    )
    return stage(
        seeds.select("item_no", F.inline("seeds"))
        .select("gram", "item_no", "at")
        .distinct()
    )


def _prefilter_ngrams(
    texts: DataFrame, seeds: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return `doc_key`, `place` and `gram` for document n-grams that pass a bitmap filter built from the seeds."""
    bit_index = F.col("gram").bitwiseAND(FILTER_BITS - 1)
    masks = seeds.groupBy(F.shiftright(bit_index, 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, gram & 63)) AS flags")
    )
    mask_table = masks.toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[mask_table["cell"].to_numpy()] = mask_table["flags"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def filter_ngrams(text: str) -> tuple:
        ngrams = _ngram_hashes(tokenize_words(text), matching.seed_words)
        positions = np.flatnonzero(
            broadcast_bitmap.value[(ngrams & FILTER_BITS - 1) >> 6] >> (ngrams & 63) & 1
        )
        return positions, ngrams[positions]

    filter_udf = make_row_udf(
        texts.sparkSession,
        filter_ngrams,
        "struct<place: array<long>, gram: array<long>>",
    )
    filtered = texts.withColumn("found", filter_udf("text")).select(
        "doc_key", "found.*"
    )
    return filtered.select("doc_key", F.inline(F.arrays_zip("place", "gram")))


def _batch_candidates(candidates: DataFrame) -> DataFrame:
    """Collect the candidate items of each `doc_key` into `candidates` arrays of at most `MAX_CANDIDATES_PER_BATCH`."""
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy("item_no"))
    return (
        candidates.withColumn("bundle", F.ceil(row_number / MAX_CANDIDATES_PER_BATCH))
        .groupBy("doc_key", "bundle")
        .agg(
            F.collect_list(F.struct("item_no", "item_id", "words", "origins")).alias(
                "candidates"
            )
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return a row for each matching pair of `doc_key` and benchmark item."""
    spark = docs.sparkSession
    texts = select_keyed_text(docs)
    match_udf = make_row_udf(
        spark, partial(_match_candidates, matching=matching), _MATCHES_SCHEMA
    )
    with scratch_tables(spark) as stage:
        items = stage(_prepare_benchmark_items(benchmark, matching))
        seeds = _select_seeds(items, matching, stage)
        hits = _prefilter_ngrams(texts, seeds, matching).join(seeds, "gram")
        candidates = stage(
            hits.groupBy("doc_key", "item_no").agg(
                F.expr("collect_set(place - at) AS origins")
            )
        )
        batches = _batch_candidates(candidates.join(items, "item_no"))
        candidate_docs = salted_join(
            texts, batches, ["doc_key"], ["doc_key"], "inner", salts=1
        )
        aligned = candidate_docs.withColumn("copies", match_udf("text", "candidates"))
        return checkpointed(aligned.select("doc_key", F.inline("copies")))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best benchmark match for every document.

    The match has an `item_id`, a `similarity` (1 for a verbatim copy, 0 for no match) and an aligned span from
    `first_word` to `end_word` (exclusive). `benchmark` has `item_id` and `text` and may be of any size: it is joined,
    and only a fixed-size filter is broadcast. Case, punctuation and whitespace are ignored.

    Items and documents that are null, empty or shorter than a seed never match. Items with identical text count
    once. Ties are broken by the smallest `item_id`. Duplicate rows get the same result.
    """
    sort_key = F.struct(
        -F.col("similarity"),
        F.col("item_id").isNull(),
        "item_id",
        "first_word",
        "end_word",
    )
    best_match = F.min_by(
        F.struct("item_id", "similarity", "first_word", "end_word"), sort_key
    )
    match_summary = (
        _find_matches(docs, benchmark, matching)
        .groupBy("doc_key")
        .agg(F.count_distinct("item_no").alias("n_items"), best_match.alias("best"))
    )
    return (
        select_keyed_text(docs)
        .join(match_summary, "doc_key", "left")
        .select(
            "doc_key.doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
            "best.first_word",
            "best.end_word",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated."""
    return exclude_documents(docs, _find_matches(docs, benchmark, matching))
