import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cityflow.llm.components import connected_components
from cityflow.llm.documents import explode_copies, with_canonical_keys
from cityflow.llm.ranks import rank_by_fraction
from cityflow.llm.scratch import scratch_tables
from cityflow.llm.tokenizer import DEFAULT_FILE, Encoder
from cityflow.storage.folders import get_shared_folder
from tests.llm.corpus import brute_force_components, generate_text
from tests.support import make_df, collect_tuples


def test_connected_components_of_chain_star_and_random_graphs(spark, stage):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(40)] + [
        (299, leaf) for leaf in range(100, 299)
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1100, 1200)) for _ in range(80)]
    actual = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(
            make_df(spark, "a bigint, b bigint", [*edges, (-5, -5)]), stage
        )
    ):
        actual[component].append(node)
    edge_set = set(map(frozenset, edges))
    expected = brute_force_components(
        list({node for edge in edges for node in edge}), lambda a, b: {a, b} in edge_set
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_rank_by_fraction_matches_full_sort(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([0.0, 1.0, rng.random()]), i)
        for i in range(500)
    ]
    df = make_df(spark, "kind int, luck double, number int", rows)
    expected = []
    for kind in (1, 2, 3):
        group = sorted(row for row in rows if row[0] == kind)
        expected += [(*row, rank, len(group)) for rank, row in enumerate(group)]
    assert (
        collect_tuples(
            rank_by_fraction(df, F.col("kind"), F.col("luck"), ["number"]),
            "kind",
            "rank",
        )
        == expected
    )


def test_explode_copies_handles_counts_above_array_size_limit(spark):
    sizes = (1, 65_536, 65_537, 140_000)
    exploded = explode_copies(
        make_df(spark, "doc_key int, copies bigint", list(enumerate(sizes)))
    )
    counts = exploded.groupBy("copies").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy") + 1
    )
    assert collect_tuples(counts, "copies") == [(size,) * 4 for size in sizes]


def test_explode_copies_distributes_one_row_across_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    exploded = explode_copies(
        make_df(spark, "doc_key int, copies bigint", [(1, 65_536 * 32 * cores)])
    )
    assert exploded.select(F.spark_partition_id()).distinct().count() >= cores


def test_canonical_keys_are_not_broadcast(spark, stage, capsys):
    members = spark.range(100).selectExpr(
        "struct(id AS doc_id) AS doc_key", "id DIV 2 AS pair", "1L AS copies"
    )
    with_canonical_keys(stage(members), "pair").explain()
    plan = capsys.readouterr().out
    assert "Join [pair" in plan and "Broadcast" not in plan


def test_scratch_tables_clean_up_files_and_leave_config_unchanged(spark):
    original_conf = spark.conf.getAll
    with scratch_tables(spark) as materialise:
        df = materialise(spark.range(5))
        scratch_dir = Path(urlparse(df.inputFiles()[0]).path).parents[1]
        assert df.count() == 5 and scratch_dir.name in get_shared_folder(spark).names()
    assert not scratch_dir.exists() and spark.conf.getAll == original_conf


def test_fast_encoder_matches_reference_tokenizer(tokenizer_dir, encode):
    encoder = Encoder((tokenizer_dir / DEFAULT_FILE).read_text(encoding="utf-8"))
    code_points = [*range(0x600), *range(0x2000, 0x2070), 0x1F600, 0x1E4D0]
    texts = [f"a{c}b {c}{c} 1{c}2  {c}'s{c}\n\n{c}" for c in map(chr, code_points)]
    texts += [
        "",
        "<|endoftext|>",
        "a <|endoftext|> b",
        generate_text(1, 2000),
        "=" * 5001,
        " " * 499_000 + "x",
        "ab" * 20_000,
    ]
    assert [
        text[:20] for text in texts if encoder.encode(text).tolist() != encode(text)
    ] == []


def test_fast_encoder_matches_reference_for_entire_vocabulary(tokenizer_dir, encode):
    tokenizer_json = (tokenizer_dir / DEFAULT_FILE).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    texts = tokenizer.decode_batch(
        [[token] for token in range(tokenizer.get_vocab_size())]
    )
    assert [
        text for text in texts if encoder.encode(text).tolist() != encode(text)
    ] == []


@pytest.mark.parametrize("text", ["Hello,  World", generate_text(3, 50)])
def test_encoder_falls_back_for_other_tokenizer_types(tokenizer_dir, text):
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8")
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert Encoder(tokenizer_json).encode(text).tolist() == expected
