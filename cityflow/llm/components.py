"""Distributed union-find using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.scratch import Stage

# Number of rounds that reuse one node ordering: enough to collapse a star graph regardless of its center's rank.
_ROUNDS_PER_ORDER = 3


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's parent as the node with the lowest seeded hash among itself and its neighbors."""

    def hash_node(node: Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    a, b = F.col("a"), F.col("b")
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"),
        F.when(hash_node(a) < hash_node(b), a).otherwise(b).alias("to"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("to", hash_node(F.col("to"))).alias("component")
    )


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` with their component IDs. Unlabeled nodes keep their own ID."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )


def connected_components(raw_edges: DataFrame, stage: Stage) -> DataFrame:
    """Return `node` and `component` for every non-isolated node. `raw_edges` has bigint columns `a` and `b`.

    Each component is identified by one of its nodes. Every round merges each node into a parent and contracts the
    graph to those parents. Random ordering shrinks the graph by a constant fraction, so even a path graph takes only
    O(log n) rounds. Path compression then runs from the last round back to the first. Neighbors are aggregated
    rather than collected into lists, and all joins are between materialized tables, so adaptive query execution
    can split partitions skewed by high-degree nodes.
    """
    edges = stage(_normalize_edges(raw_edges))
    parents_by_round = []
    while not edges.isEmpty():
        parents = stage(
            _choose_parents(edges, len(parents_by_round) // _ROUNDS_PER_ORDER)
        )
        parents_by_round.append(parents)
        edges = stage(
            _normalize_edges(
                relabel_nodes(relabel_nodes(edges, "a", parents), "b", parents)
            )
        )
    labels = (
        parents_by_round.pop() if parents_by_round else edges.toDF("node", "component")
    )
    for parents in reversed(parents_by_round):
        labels = stage(relabel_nodes(parents, "component", labels))
    return labels
