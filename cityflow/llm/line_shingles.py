"""DataFrame-native implementation of `LineSimilarity`: MinHash LSH, bit sketches and exact Jaccard similarity."""

import json
import random
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.documents import bind_once
from cityflow.llm.line_similarity import LineSimilarity

# Lines are shingled as UTF-32 because its fixed width allows constant-time access to any character.
_CHAR_BYTES = 4

# Number of 64-bit words in a line's bit sketch.
_SKETCH_WORDS = 32

# Number of bins probed individually before falling back to a full scan for a non-empty bin.
_INITIAL_ATTEMPTS = 8


def _sizes(similarity: LineSimilarity) -> list[int]:
    return sorted({similarity.short_shingle_chars, similarity.shingle_chars})


def shingle_hashes(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return `line_id`, `size` and `hash` for every shingle of each applicable size, including duplicates."""
    size, length, utf32, width = map(F.col, ("size", "length", "wide", "width"))
    applies = (length >= size) & (
        (size == similarity.shingle_chars) | (length <= similarity.short_line_chars)
    )
    return (
        lines.select("line_id", "line", F.length("line").alias("length"))
        .withColumn("size", F.explode(F.lit(_sizes(similarity))))
        .filter(applies)
        .withColumns({"wide": F.encode("line", "UTF-32"), "width": size * _CHAR_BYTES})
        .withColumn(
            "start",
            F.explode_outer(
                F.sequence(F.lit(1), F.length(utf32) - width + 1, F.lit(_CHAR_BYTES))
            ),
        )
        .withColumn(
            "hash",
            F.xxhash64(
                F.lit(similarity.seed), F.substring(utf32, F.col("start"), width)
            ),
        )
        .select("line_id", "size", "hash")
    )


def band_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return `line_id` and `buckets` (one hash per MinHash band), with one row per line and shingle size.

    Uses one-permutation hashing: each shingle hash is assigned to a bin, and the signature holds each bin's minimum.
    Empty bins are densified from the first non-empty bin in a per-bin random probe order (Shrivastava, 2017). The
    probability that two lines agree on a signature value equals their Jaccard similarity. With the defaults, the
    false negative rate at the threshold is about 0.05% for 200 shingles, 0.25% for 50, and 0.5% for 5.
    """
    num_bins = similarity.bands * similarity.rows
    rng = random.Random(similarity.seed)
    probe_orders = [
        sorted(rng.sample(range(num_bins), num_bins), key=lambda j: j != i)
        for i in range(num_bins)
    ]
    band_probes_json = json.dumps(
        [probe_orders[band :: similarity.bands] for band in range(similarity.bands)]
    )

    def hash_bands(minima: Column) -> Column:
        def densify_bin(probes: Column) -> Column:
            non_empty = F.filter(
                probes, lambda bin_index: minima[bin_index].isNotNull()
            )
            return F.coalesce(
                *(minima[probes[i]] for i in range(min(_INITIAL_ATTEMPTS, num_bins))),
                minima[non_empty[0]],
            )

        bands = F.from_json(F.lit(band_probes_json), "array<array<array<int>>>")
        return F.transform(
            bands,
            lambda band, band_index: F.xxhash64(
                band_index, F.transform(band, densify_bin)
            ),
        )

    binned_df = shingle_hashes(lines, similarity).withColumn(
        "bin", F.expr(f"int((hash & {(1 << 31) - 1}) % {num_bins})")
    )
    minima = F.array(
        *(F.expr(f"min(hash) FILTER (WHERE bin = {i})") for i in range(num_bins))
    )
    signatures_df = binned_df.groupBy("line_id", "size").agg(minima.alias("minima"))
    # The explode keeps the higher-order functions out of the aggregate, where they would prevent code generation.
    minima_df = signatures_df.select(
        "line_id", F.explode_outer(F.array("minima")).alias("minima")
    )
    return minima_df.select(
        "line_id", bind_once(F.col("minima"), hash_bands).alias("buckets")
    )


def sketches(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return `line_id` and `sketches`, a map from shingle size to bit sketch.

    Each sketch holds the shingle count (`shingles`), the number of set bits (`bits`) and the bitmap (`words`).
    """
    bits_df = shingle_hashes(lines, similarity).selectExpr(
        "line_id",
        "size",
        f"int((hash >>> 33) % {_SKETCH_WORDS}) AS word",
        "shiftleft(1L, int(hash & 63)) AS bit",
    )
    word_exprs = [
        f"coalesce(bit_or(bit) FILTER (WHERE word = {i}), 0L)"
        for i in range(_SKETCH_WORDS)
    ]
    bit_count_expr = " + ".join(f"bit_count({word_expr})" for word_expr in word_exprs)
    sketch = F.expr(
        f"struct(count(*) AS shingles, {bit_count_expr} AS bits, array({', '.join(word_exprs)}) AS words)"
    )
    sketches_df = bits_df.groupBy("line_id", "size").agg(sketch.alias("sketch"))
    sketch_by_size = F.map_from_entries(F.collect_list(F.struct("size", "sketch")))
    return sketches_df.groupBy("line_id").agg(sketch_by_size.alias("sketches"))


def _hopeful(first: Column, second: Column, threshold: float) -> Column:
    """Check whether the Jaccard upper bound from two sketches meets `threshold`. Null if either sketch is null.

    The bound holds despite hash collisions: a bit set in only one sketch implies at least one shingle unique to
    that line.
    """

    def can_meet_threshold(distance: Column) -> Column:
        min_collisions = F.least(
            *(sketch["shingles"] - sketch["bits"] for sketch in (first, second))
        )
        max_overlap = (first["bits"] + second["bits"] - distance) / 2 + min_collisions
        return max_overlap / (max_overlap + distance) >= threshold

    word_distances = F.zip_with(
        first["words"], second["words"], lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    return can_meet_threshold(F.abs(first["bits"] - second["bits"])) & F.aggregate(
        word_distances, F.lit(0), lambda acc, x: acc + x, can_meet_threshold
    )


def _is_similar(first: Column, second: Column, size: int, threshold: float) -> Column:
    """Check whether the Jaccard similarity of two lines' shingle sets meets `threshold`.

    A lower bound based on the total shingle count is checked first, which often avoids computing the union.
    """

    def meets_threshold(pair: Column) -> Column:
        total_size = F.size(pair[0]) + F.size(pair[1])
        union_size = F.size(F.array_union(pair[0], pair[1]))
        intersection_size = F.size(F.array_intersect(pair[0], pair[1]))
        return bind_once(
            intersection_size,
            lambda n: (n / total_size >= threshold) | (n / union_size >= threshold),
        )

    shingle_regex = F.lit(f"(?s)(?=(.{{{size}}})).")
    return bind_once(
        F.array(
            *(F.regexp_extract_all(line, shingle_regex) for line in (first, second))
        ),
        meets_threshold,
    )


def alike(first: Column, second: Column, similarity: LineSimilarity) -> Column:
    """Run the exact similarity check on two structs of `line` and `sketches`.

    Shingles are extracted only for pairs that pass the sketch prefilter.
    """

    def is_similar_at_size(size: int) -> Column:
        left, right = (side["sketches"][size] for side in (first, second))
        is_candidate = bind_once(
            F.array(left, right),
            lambda pair: _hopeful(pair[0], pair[1], similarity.threshold),
        )
        return F.when(
            is_candidate,
            _is_similar(first["line"], second["line"], size, similarity.threshold),
        ).otherwise(False)

    return reduce(or_, map(is_similar_at_size, _sizes(similarity)))
