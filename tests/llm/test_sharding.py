from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cityflow.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_tuples

SOURCES = ["web"] * 700 + ["books"] * 240 + ["code"] * 49
ROWS = [
    *EDGE_CASE_ROWS,
    *((1000 + i, "the same text", source) for i, source in enumerate(SOURCES)),
]


def test_shards_are_balanced_and_stratified_with_contiguous_slots(spark):
    actual = collect_tuples(
        assign_shards(documents(spark, ROWS), 8, source=F.col("source")),
        "shard",
        "slot",
    )
    assert Counter(row[0] for row in actual) == Counter(row[0] for row in ROWS)
    shards = defaultdict(list)
    for _, source, shard, slot in actual:
        assert slot == len(shards[shard])
        shards[shard].append(source)
    assert list(shards) == list(range(8))
    for sources in shards.values():
        assert len(sources) == 125
        for sample in (sources, sources[:40]):
            for source, total in Counter(row[1] for row in actual).items():
                assert abs(sample.count(source) - total * len(sample) / len(ROWS)) < 2


def test_order_depends_on_seed_not_partitioning(spark):
    def collect_assignments(rows, num_partitions, seed):
        return collect_tuples(
            assign_shards(documents(spark, rows, num_partitions), 7, seed),
            "shard",
            "slot",
        )

    baseline = collect_assignments(ROWS, 5, 1)
    assert (
        baseline
        == collect_assignments(ROWS[::-1], 1, 1)
        != collect_assignments(ROWS, 5, 2)
    )
    assert set(Counter(row[1] for row in baseline).values()) == {142, 143}


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assignments = collect_tuples(assign_shards(documents(spark, ROWS[:3]), 8))
    assert len({shard for _, shard, _ in assignments}) == 3 and {
        slot for _, _, slot in assignments
    } == {0}
    assert collect_tuples(assign_shards(documents(spark, []), 8)) == []
