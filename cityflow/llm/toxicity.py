"""Score documents for toxicity with a weighted lexicon, and extend the lexicon from labelled documents."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.copy_groups import with_near_duplicate_groups
from cityflow.llm.documents import make_row_udf, text_or_empty
from cityflow.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from cityflow.llm.lexicon import Lexicon, folded, half_score_weight
from cityflow.llm.scratch import Stage, scratch_tables
from cityflow.operators.frames import create_literal_df

THRESHOLD = 0.3

# Maximum number of candidate terms evaluated together. The rest are deferred to the next iteration.
TERMS_PER_BATCH = 5000

# Minimum support (uncovered toxic documents containing the term) and lift (its rate in toxic documents over its
# rate in clean ones) for a term to be learned. Near-duplicates count as one document.
MIN_DOCUMENTS = 3
MIN_LIFT = 12

_STEM_LENGTHS = (3, 10)
_MAX_WORD_LENGTH = 64


def _word_stems(word: Column) -> Column:
    lengths = F.filter(
        F.sequence(*map(F.lit, _STEM_LENGTHS)), lambda length: length < F.length(word)
    )
    return F.transform(
        lengths, lambda length: F.concat(F.left(word, length), F.lit("*"))
    )


def _count_terms(examples_df: DataFrame, count_column: str) -> DataFrame:
    """Count the near-duplicate groups that contain each word. A stem's count is the sum over its words."""
    word = F.explode(F.array_distinct(F.split("plain", " "))).alias("word")
    singletons_df, duplicates_df = (
        examples_df.filter(condition).select("group", word)
        for condition in ("alone", "NOT alone")
    )
    word_counts_df = (
        singletons_df.union(duplicates_df.distinct())
        .filter(F.length("word").between(2, _MAX_WORD_LENGTH))
        .groupBy("word")
        .count()
    )
    terms_df = word_counts_df.withColumn(
        "term", F.explode(F.array_append(_word_stems(F.col("word")), F.col("word")))
    )
    return terms_df.groupBy("term").agg(F.sum("count").alias(count_column))


def _count_groups(examples_df: DataFrame) -> int:
    return examples_df.select("group").distinct().count()


def _select_candidate_terms(
    counts_df: DataFrame, n_toxic: float, n_clean: int, seen_terms: set[str]
) -> dict[str, float]:
    """Return the next batch of words and stems most associated with toxic examples, weighted between 0.5 and 1."""
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 1) / n_clean)
    eligible_df = counts_df.filter(
        (F.col("toxic") >= MIN_DOCUMENTS) & (lift >= MIN_LIFT)
    )
    # A stem with no more toxic matches than one of its words or longer stems would only risk false positives.
    redundant_stems_df = eligible_df.select(
        F.explode(_word_stems(F.translate("term", "*", ""))).alias("term"), "toxic"
    )
    seen_df = create_literal_df(
        counts_df.sparkSession, "term string", [(term,) for term in seen_terms]
    )
    candidates_df = eligible_df.join(
        redundant_stems_df, ["term", "toxic"], "left_anti"
    ).join(F.broadcast(seen_df), "term", "left_anti")
    weighted_df = candidates_df.withColumn("weight", lift / (lift + MIN_LIFT))
    top_terms_df = weighted_df.orderBy(
        (F.col("toxic") * F.col("weight")).desc(), "term"
    ).limit(TERMS_PER_BATCH)
    return {row.term: row.weight for row in top_terms_df.collect()}


def _missing_weight(plain: str, chosen: Lexicon) -> float:
    """Return the additional match weight needed for a toxic example to count as covered."""
    return 2 * half_score_weight(plain) - sum(
        chosen.terms[term] for _, term in chosen.matches(plain)
    )


def _select_covering_terms(
    toxic_df: DataFrame, candidates: dict[str, float], current_lexicon: Lexicon
) -> dict[str, float]:
    """Greedily select the candidates needed, in addition to `current_lexicon`, to cover the toxic examples.

    Benign words in a frequently quoted toxic text also have high lift. They are excluded because other terms
    already give that text a high score.
    """
    candidate_lexicon = Lexicon(candidates, current_lexicon.exceptions)
    terms = list(candidate_lexicon.terms)
    weights = np.array(list(candidate_lexicon.terms.values()))
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def match_candidates(plain: str) -> tuple:
        hits = Counter(
            term_to_id[term]
            for _, term in candidate_lexicon.matches(plain)
            if term not in current_lexicon.terms
        )
        return _missing_weight(plain, current_lexicon), list(hits), list(hits.values())

    match_udf = make_row_udf(
        toxic_df.sparkSession,
        match_candidates,
        "struct<wanted: double, terms: array<int>, hits: array<int>>",
    )
    table = (
        toxic_df.select("group", match_udf("plain").alias("found"))
        .select("group", "found.*")
        .toArrow()
    )
    doc_indices = pc.list_parent_indices(table["terms"]).to_numpy()
    term_ids, hits = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "hits")
    )
    group_ids = table["group"].to_numpy()
    missing_weights = table["wanted"].to_numpy().copy()
    selected_terms = {}
    while True:
        deduplicated_term_ids = np.unique(
            group_ids[doc_indices] * len(terms) + term_ids
        ) % len(terms)
        support = np.bincount(deduplicated_term_ids, minlength=len(terms))
        scores = np.where(support >= MIN_DOCUMENTS, support * weights**4, 0)
        if not scores.any():
            return selected_terms
        best_id = scores.argmax()
        selected_terms[terms[best_id]] = float(weights[best_id])
        missing_weights[doc_indices[term_ids == best_id]] -= (
            weights[best_id] * hits[term_ids == best_id]
        )
        is_uncovered = (term_ids != best_id) & (missing_weights[doc_indices] > 0)
        doc_indices, term_ids, hits = (
            doc_indices[is_uncovered],
            term_ids[is_uncovered],
            hits[is_uncovered],
        )


def _learn_toxic_terms(
    toxic_df: DataFrame, counts_df: DataFrame, n_clean: int, base: Lexicon, stage: Stage
) -> dict[str, float]:
    """Learn terms that cover the toxic examples, iterating on the uncovered examples until no candidates remain.

    Lift is recomputed in each iteration, so a common category of abuse cannot mask the terms of a rarer one.
    """
    learned_lexicon = Lexicon({}, base.exceptions)
    seen_terms = set()
    n_toxic = _count_groups(toxic_df)
    while (
        n_toxic
        and n_clean
        and (
            candidates := _select_candidate_terms(
                counts_df, n_toxic, n_clean, seen_terms
            )
        )
    ):
        seen_terms.update(candidates)
        if new_terms := _select_covering_terms(
            toxic_df, base.terms | candidates, learned_lexicon
        ):
            learned_lexicon = Lexicon(
                learned_lexicon.terms | new_terms, base.exceptions
            )
            missing_weight_udf = make_row_udf(
                toxic_df.sparkSession,
                partial(_missing_weight, chosen=learned_lexicon),
                "double",
            )
            toxic_df = stage(toxic_df.filter(missing_weight_udf("plain") > 0))
            frequent_terms_df = counts_df.filter(F.col("toxic") >= MIN_DOCUMENTS).drop(
                "toxic"
            )
            counts_df = stage(
                _count_terms(toxic_df, "toxic").join(frequent_terms_df, "term")
            )
            # With few examples any word has high lift. The lower bound requires more toxic groups than clean ones.
            n_toxic = min(n_toxic, max(_count_groups(toxic_df), n_clean / MIN_LIFT))
    return learned_lexicon.terms


def _find_exception_words(counts_df: DataFrame, terms: dict[str, float]) -> list[str]:
    """Return the words that match a selected stem but occur mostly in clean examples."""
    words_df = counts_df.filter(~F.col("term").endswith("*"))
    benign_df = words_df.filter(
        (F.col("clean") >= MIN_DOCUMENTS) & (F.col("clean") > 2 * F.col("toxic"))
    )
    exceptions_df = benign_df.filter(
        F.exists(_word_stems(F.col("term")), lambda stem: stem.isin(list(terms)))
    )
    return [row.term for row in exceptions_df.collect()]


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    base: Lexicon | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Return `base` (default: the English lexicon) extended with terms, weights and exceptions learned from labels.

    `labels_df` has `doc_id` and `label` (1 for toxic). Words are counted on the executors, over a random sample of at
    most `max_examples` labelled documents. Each group of exact or near-duplicate texts counts once. Nothing is added
    unless there are examples of both classes.
    """
    base = base or Lexicon()
    normalized_text = make_row_udf(docs_df.sparkSession, folded, "string")(
        "text"
    ).alias("plain")
    with scratch_tables(docs_df.sparkSession) as stage:
        texts_df = stage(
            sample_labelled_examples(docs_df, labels_df, max_examples)
            .select("label", normalized_text)
            .distinct()
        )
        examples_df = with_near_duplicate_groups(texts_df)
        toxic_df = examples_df.filter("label = 1")
        clean_df = examples_df.filter("label = 0")
        counts_df = stage(
            _count_terms(toxic_df, "toxic")
            .join(_count_terms(clean_df, "clean"), "term", "full")
            .fillna(0)
        )
        terms = _learn_toxic_terms(
            toxic_df, counts_df, _count_groups(clean_df), base, stage
        )
        return Lexicon(
            base.terms | terms,
            [*base.exceptions, *_find_exception_words(counts_df, terms)],
        )


def _toxicity_column(docs_df: DataFrame, lexicon: Lexicon | None) -> Column:
    schema = "struct<score: double, n_hits: int, terms: array<string>>"
    return make_row_udf(docs_df.sparkSession, (lexicon or Lexicon()).judge, schema)(
        text_or_empty()
    )


def score_toxicity(docs_df: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `n_hits` and the matched `terms` (normalized) for every document.

    Homoglyphs, leetspeak digits and invisible characters are normalized before the whole text is matched.
    No shuffle is needed. Null texts, empty texts and texts with no matches score 0. Duplicate rows get the same score.
    """
    scored_df = docs_df.select(
        F.col("doc_id").cast("long"),
        _toxicity_column(docs_df, lexicon).alias("verdict"),
    )
    return scored_df.select("doc_id", "verdict.*")


def drop_toxic(
    docs_df: DataFrame, lexicon: Lexicon | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose toxicity score is below `threshold`."""
    return docs_df.filter(_toxicity_column(docs_df, lexicon)["score"] < threshold)
