"""Remove exact and near-duplicate lines across a corpus, using MinHash built only from DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.components import connected_components, relabel_nodes
from cityflow.llm.documents import bind_once, id_order, select_keyed_text
from cityflow.llm.line_shingles import alike, band_buckets, shingle_hashes, sketches
from cityflow.llm.line_similarity import LineSimilarity
from cityflow.llm.scratch import Stage, scratch_tables
from cityflow.storage.folders import checkpointed

# Approximate number of lines per side of a tile. A bucket's pairwise comparisons are split into such tiles.
TILE_LINES = 512

# Bucket size that is too large for a single task, and the expected number of sampled entries for such a bucket.
_PART_ENTRIES = 1 << 14
_SAMPLED_ENTRIES = 16

# Target number of lines per task when processing shingles.
_LINES_PER_TASK = 20_000


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with its count (`copies`) and the position of its `first` occurrence."""
    lines = select_keyed_text(docs).select(
        "doc_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    deduped = (
        lines.filter(_has_content(F.col("line")))
        .groupBy("line")
        .agg(
            F.min(F.struct(*id_order(), "line_no")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    return deduped.withColumn("line_id", F.monotonically_increasing_id())


def _repartition_by_line_id(lines: DataFrame) -> DataFrame:
    """Repartition by `line_id` so that per-line aggregations over shingles need no additional shuffle."""
    num_partitions = max(
        lines.count() // _LINES_PER_TASK,
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    return lines.select("line_id", "line").repartition(num_partitions, "line_id")


def _find_bucket_members(
    lines: DataFrame, similarity: LineSimilarity, stage: Stage
) -> DataFrame:
    """Return `bucket` and `line_id` for each LSH band in which a line collides with another.

    A bucket that occurs twice in a sample of the lines is known to be shared, so its entries are salted across all
    tasks rather than co-located. All other entries are counted. The sample affects partitioning, but not the result.
    """
    line_buckets = stage(band_buckets(_repartition_by_line_id(lines), similarity))
    bucket = F.explode_outer("buckets")
    sample = line_buckets.sample(
        min(_SAMPLED_ENTRIES / _PART_ENTRIES, 1.0), seed=0
    ).select(bucket.alias("known"))
    hot_buckets = stage(
        sample.groupBy("known").count().filter("count > 1").select("known")
    )
    entries = line_buckets.select("line_id", bucket.alias("bucket")).join(
        hot_buckets, F.col("bucket") == F.col("known"), "left"
    )
    partition_key = F.when(F.col("known").isNull(), F.col("bucket")).otherwise(
        F.xxhash64("bucket", "line_id")
    )
    return (
        entries.select(partition_key.alias("place"), "known", "line_id")
        .withColumn("entries", F.count("*").over(Window.partitionBy("place")))
        .filter("entries > 1 OR known IS NOT NULL")
        .select(F.coalesce("known", "place").alias("bucket"), "line_id")
    )


def _with_pivots(members: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    """Add each bucket's `pivot`, the line most likely to be the original: the most frequent, then the shortest."""
    scores = texts.select(
        "line_id", (F.col("copies") + 1 / F.length("line")).alias("merit")
    )
    pivots = (
        members.join(scores, "line_id")
        .groupBy("bucket")
        .agg(F.max_by("line_id", "merit").alias("pivot"))
    )
    return stage(members.join(stage(pivots), "bucket"))


def _link_to_pivots(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return edges (`a`, `b`) from each pivot to the similar lines in its bucket."""
    pairs = members.select("pivot", "line_id").toDF("a", "b").distinct()
    for side in pairs.columns:
        pairs = pairs.join(
            texts.select("line_id", F.struct("line", "sketches")).toDF(
                side, f"text_{side}"
            ),
            side,
        )
    return pairs.filter(alike(F.col("text_a"), F.col("text_b"), similarity)).select(
        "a", "b"
    )


def _filter_mixed_buckets(members: DataFrame, stage: Stage) -> DataFrame:
    """Return the members of buckets that contain multiple components.

    Adds the bucket's `size`, its `largest` component and the number of lines outside that component (`outsiders`).
    """
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max_by("component", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return stage(
        members.select("bucket", "line_id", "component").join(
            stage(bucket_stats.filter("outsiders > 0")), "bucket"
        )
    )


def _find_isolated_lines(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the lines with too many unshared shingles to reach the similarity threshold with any other line."""
    key_cols = ["line_id", "size"]
    shingles = shingle_hashes(_repartition_by_line_id(texts), similarity).distinct()
    totals = shingles.groupBy(key_cols).agg(F.count("*").alias("shingles"))
    frequencies = shingles.groupBy("size", "hash").agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("lines")
    )
    unshared = (
        frequencies.filter("lines = 1").groupBy(key_cols).count().join(totals, key_cols)
    )
    below_threshold = unshared.filter(
        (F.col("shingles") - F.col("count")) / F.col("shingles") < similarity.threshold
    )
    sketch_counts = texts.select("line_id", F.size("sketches").alias("count"))
    return (
        below_threshold.groupBy("line_id")
        .count()
        .join(sketch_counts, ["line_id", "count"])
        .select("line_id")
    )


def _spanning_forest(members: Column, similarity: LineSimilarity) -> Column:
    """Return a minimal set of edges (`a`, `b`) connecting components with similar lines. Requires two or more members.

    Each member is compared with earlier members it is not yet connected to, and matching components take its label.
    """

    def merge_components(labels: Column, i: Column) -> Column:
        def collect_labels(acc: Column, j: Column) -> Column:
            return (
                F.when(F.array_contains(acc, labels[j]), acc)
                .when(
                    alike(members[i], members[j], similarity),
                    F.array_append(acc, labels[j]),
                )
                .otherwise(acc)
            )

        def propagate_label(acc: Column) -> Column:
            return F.transform(
                labels,
                lambda label: F.when(F.array_contains(acc, label), acc[0]).otherwise(
                    label
                ),
            )

        return F.aggregate(
            F.sequence(F.lit(0), i - 1),
            F.array(labels[i]),
            collect_labels,
            propagate_label,
        )

    def build_edges(components: Column) -> Column:
        labels = F.aggregate(
            F.sequence(F.lit(1), F.size(members) - 1), components, merge_components
        )
        pairs = F.zip_with(
            components, labels, lambda a, b: F.struct(a.alias("a"), b.alias("b"))
        )
        return F.array_distinct(F.filter(pairs, lambda pair: pair["a"] != pair["b"]))

    return bind_once(members["component"], build_edges)


def _find_cross_component_links(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, stage: Stage
) -> DataFrame:
    """Return edges (`a`, `b`) between components that have similar lines in the same bucket.

    Buckets larger than one tile are first pruned of lines that share a passage but too few shingles to match. Each
    slice of the lines outside the largest component is then compared with each slice of the whole bucket. Each tile
    yields a spanning forest.
    """
    mixed = _filter_mixed_buckets(members, stage)
    oversized = mixed.filter(F.col("size") > TILE_LINES)
    if not oversized.isEmpty():
        pruned = oversized.join(
            _find_isolated_lines(
                texts.join(oversized, "line_id", "left_semi"), similarity
            ),
            "line_id",
            "left_anti",
        )
        mixed = _filter_mixed_buckets(
            stage(mixed.filter(F.col("size") <= TILE_LINES).unionByName(pruned)), stage
        )

    n_rows, n_cols = (
        F.ceil(F.col(count_col) / TILE_LINES) for count_col in ("outsiders", "size")
    )
    row, column = (
        F.pmod(F.xxhash64("line_id"), n_slices) for n_slices in (n_rows, n_cols)
    )
    col_tiles = F.sequence(column, n_rows * n_cols - 1, n_cols)
    row_tiles = F.sequence(row * n_cols, (row + 1) * n_cols - 1)
    tile_ids = F.when(F.col("component") == F.col("largest"), col_tiles).otherwise(
        F.array_union(col_tiles, row_tiles)
    )
    tiles = (
        mixed.join(texts, "line_id")
        .withColumn("tile", F.explode(tile_ids))
        .groupBy("bucket", "tile")
        .agg(F.collect_list(F.struct("component", "line", "sketches")).alias("members"))
        .filter(F.size("members") > 1)
    )
    return stage(tiles.select(F.inline(_spanning_forest(F.col("members"), similarity))))


def _find_components(
    lines: DataFrame, similarity: LineSimilarity, stage: Stage
) -> DataFrame:
    """Return `line_id`, `first` and `component` for each line that shares a bucket with another.

    The result is equivalent to verifying every pair in every bucket, but lines are first compared only with their
    buckets' pivots, which merges most of a large group in a linear number of comparisons.
    """
    members = stage(_find_bucket_members(lines, similarity, stage))
    candidates = stage(lines.join(members.select("line_id").distinct(), "line_id"))
    texts = candidates.join(
        stage(sketches(_repartition_by_line_id(candidates), similarity)), "line_id"
    )

    non_pivots = _with_pivots(members, candidates, stage).filter("line_id != pivot")
    pivot_components = connected_components(
        _link_to_pivots(non_pivots, texts, similarity), stage
    )
    labelled = stage(
        relabel_nodes(
            non_pivots.withColumn("component", F.col("line_id")),
            "component",
            pivot_components,
        )
    )
    merged = connected_components(
        _find_cross_component_links(labelled, texts, similarity, stage), stage
    )

    singletons = candidates.select(
        "line_id", "first", F.col("line_id").alias("component")
    )
    return stage(
        relabel_nodes(
            relabel_nodes(singletons, "component", pivot_components),
            "component",
            merged,
        )
    )


def _select_canonical_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return `doc_key` and `kept`, the numbers of the document's lines that are the first in their components."""
    with scratch_tables(docs.sparkSession) as stage:
        lines = stage(_distinct_lines(docs))
        components = _find_components(lines, similarity, stage)
        canonical = (
            components.groupBy("component")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        unmatched = lines.join(components, "line_id", "left_anti").select("first.*")
        retained_lines = (
            canonical.union(unmatched)
            .groupBy("doc_key")
            .agg(F.collect_list("line_no").alias("kept"))
        )
        return checkpointed(retained_lines)


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed`, `removed_lines` (zero-based) and the remaining `text` of every document.

    Lines are split on line feeds and compared without normalization. Identical or transitively similar lines form a
    connected component. Only its first line is kept, ordered by `doc_id` and then by position in the document.

    Blank lines are always kept, and lines shorter than a shingle only match exact duplicates. Null text counts as one
    blank line. A document with every line removed is returned with empty text. Rows with the same id and text are
    treated as the same document and get the same result.
    """
    joined = select_keyed_text(docs).join(
        _select_canonical_lines(docs, similarity), "doc_key", "left"
    )
    split_docs = joined.select(
        "doc_key.doc_id", "kept", F.split("text", "\n").alias("lines")
    )
    non_blank = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(_has_content(line), line_no))
    )
    annotated = split_docs.withColumn(
        "removed_lines", F.array_except(non_blank, F.coalesce("kept", F.array()))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    return annotated.select(
        "doc_id",
        F.size("lines").alias("n_lines"),
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        F.array_join(
            F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]),
            "\n",
        ).alias("text"),
    )
